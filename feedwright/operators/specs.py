"""Validate submitted stream specs and generate records for those that use the random source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions.alphanumeric import counter_string
from feedwright.functions.text import ascii_lower
from feedwright.operators.spread import explode_range
from feedwright.sources.formats import (
    DEFAULT_ROWS_PER_SECOND,
    RANDOM_ALPHA,
    SOURCE_SCHEMAS,
)
from feedwright.sources.options import INTEGER_PATTERN

OK = "ok"


def validate_specs(specs_df: DataFrame) -> DataFrame:
    """Validate each spec without opening its stream, and add the result as a ``verdict`` column.

    The errors are ``unknown_format``, ``missing_len``, ``user_schema`` and ``bad_len``, checked in
    that order. ``field_names`` and ``value_length`` are populated only for specs that are ``ok``.
    """
    format_name = ascii_lower("source_format")
    len_option = F.col("len_option")
    length = F.when(
        len_option.rlike(rf"^{INTEGER_PATTERN}\z"), len_option.try_cast("int")
    )
    verdict = (
        F.when(
            format_name.isNull() | ~format_name.isin(*SOURCE_SCHEMAS), "unknown_format"
        )
        .when((format_name == RANDOM_ALPHA) & len_option.isNull(), "missing_len")
        .when(F.col("user_schema").isNotNull(), "user_schema")
        .when(
            (format_name == RANDOM_ALPHA) & (length.isNull() | (length < 0)), "bad_len"
        )
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    field_names = (
        F.when(format_name == name, F.lit(StructType.fromDDL(ddl).names))
        for name, ddl in SOURCE_SCHEMAS.items()
    )
    return specs_df.withColumn("verdict", verdict).withColumns(
        {
            "field_names": F.when(is_valid, F.coalesce(*field_names)),
            "value_length": F.when(is_valid & (format_name == RANDOM_ALPHA), length),
        }
    )


def filter_runnable_specs(specs_df: DataFrame) -> DataFrame:
    """Return the valid random source specs that request at least one record."""
    runnable_df = validate_specs(specs_df).filter(
        F.col("value_length").isNotNull() & (F.col("n_records") > 0)
    )
    return runnable_df.select("spec_id", "value_length", "started_at", "n_records")


def with_part_offset_range(
    runnable_df: DataFrame, part_index: int, n_parts: int
) -> DataFrame:
    """Split each spec's offsets into ``n_parts`` contiguous ranges and add ``first_seq`` and ``last_seq`` for one."""
    part_size = F.call_function("div", F.col("n_records") - 1, F.lit(n_parts)) + 1
    return runnable_df.withColumns(
        {
            "first_seq": part_size * part_index,
            "last_seq": F.least(part_size * (part_index + 1), F.col("n_records")) - 1,
        }
    )


def generate_records(ranges_df: DataFrame, seed: int) -> DataFrame:
    """Generate each spec's records from ``first_seq`` to ``last_seq`` inclusive, for ranges of any size.

    Records are deterministic given the seed, spec and offset. The timestamp is the time at which the
    source would have emitted the record at its default rate.
    """
    return explode_range(ranges_df, "first_seq", "last_seq", "seq").select(
        "spec_id",
        "seq",
        _get_record_timestamp().alias("timestamp"),
        counter_string(F.col("value_length"), F.xxhash64("spec_id", "seq"), seed).alias(
            "value"
        ),
    )


def _get_record_timestamp() -> Column:
    micros = F.unix_micros("started_at") + F.col("seq") * (
        1_000_000 // DEFAULT_ROWS_PER_SECOND
    )
    return F.timestamp_micros(micros - F.pmod(micros, 1_000_000))
