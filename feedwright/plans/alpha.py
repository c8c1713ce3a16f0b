"""Queries that define, run and audit the random source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import alphanumeric
from feedwright.operators.alpha_audit import audit_runs
from feedwright.operators.records import as_alpha_records
from feedwright.operators.specs import validate_specs, filter_runnable_specs
from feedwright.sources.formats import DEFAULT_ROWS_PER_SECOND
from feedwright.sources.tables import read_table, read_tables
from feedwright.storage import VersionedFolder, make_scratch_path
from feedwright.streaming import generators
from feedwright.streaming.lifecycle import finish

SEED = 42
LENGTH = 5

_MAX_ROWS_PER_CORE_SECOND = 500_000
_MIN_TRIAL_RATE = 250_000


def random_alpha_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print as many random records as earlier runs emitted, and return all of them.

    The rate scales with the record count up to what the cores can sustain, which also limits the micro-batch size.
    """
    n_records = read_table(spark, data_dir, "alpha_records").count()
    work_dir = make_scratch_path(spark, "console")
    output_folder = VersionedFolder(
        spark, f"{work_dir}/printed", generators.NUMBERED_ALPHA_RECORD_SCHEMA
    )
    rows_per_second = min(
        max(n_records, DEFAULT_ROWS_PER_SECOND), _get_max_rows_per_second(spark)
    )
    generators.print_random_alpha(
        spark,
        f"{work_dir}/checkpoint",
        LENGTH,
        rows_per_second,
        n_records,
        output_folder,
    )
    return output_folder.read()


def random_alpha_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the records for all valid random source specs."""
    work_dir = make_scratch_path(spark, "spec-streams")
    runner = generators.SpecStreamRunner(spark, f"{work_dir}/output", SEED)
    finish(
        runner.start(
            read_table(spark, data_dir, "source_specs"), f"{work_dir}/checkpoint"
        )
    )
    return runner.read()


def random_alpha_load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file sink's sustained throughput, using the average string length of the requested records.

    The search starts at the rate that would deliver all requested records in one second, clamped between
    250,000 rows per second and the maximum rate the cores can generate.
    """
    runnable_df = filter_runnable_specs(read_table(spark, data_dir, "source_specs"))
    n_characters = F.sum(F.col("n_records").cast("double") * F.col("value_length"))
    total_records, avg_length = runnable_df.agg(
        F.sum("n_records"), F.try_divide(n_characters, F.sum("n_records"))
    ).first()
    sinks = {
        file_format: generators.make_file_sink(file_format)
        for file_format in ("json", "orc", "csv")
    }
    initial_rate = min(
        max(total_records or 0, _MIN_TRIAL_RATE), _get_max_rows_per_second(spark)
    )
    return generators.run_load_test(
        spark,
        make_scratch_path(spark, "load-test"),
        sinks,
        initial_rate,
        LENGTH if avg_length is None else round(avg_length),
    )


def named_format_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and output columns of each submitted spec."""
    validated_df = validate_specs(read_table(spark, data_dir, "source_specs"))
    return validated_df.select("spec_id", "verdict", "field_names", "value_length")


def typed_alpha_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random source's recorded output as typed records, with timestamps in epoch seconds."""
    records_df = read_table(spark, data_dir, "alpha_records")
    return as_alpha_records(
        records_df.withColumnsRenamed({"ts": "timestamp", "alpha": "value"})
    )


def random_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random string for each line, reproducible in any engine from the seed and line ID."""
    line_ids_df = read_table(spark, data_dir, "feed_lines").select("line_id").distinct()
    return line_ids_df.withColumn(
        "value", alphanumeric.random_alphanumeric(LENGTH, F.col("line_id"), SEED)
    )


def alpha_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recorded run for malformed values, duplicates and non-uniform character distribution."""
    return audit_runs(*read_tables(spark, data_dir, "alpha_records", "source_specs"))


def _get_max_rows_per_second(spark: SparkSession) -> int:
    return _MAX_ROWS_PER_CORE_SECOND * spark.sparkContext.defaultParallelism
