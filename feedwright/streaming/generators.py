"""Jobs built on the random source: console output, generation from multiple specs, and load testing."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.specs import (
    generate_records,
    with_part_offset_range,
    filter_runnable_specs,
)
from feedwright.schemas import ALPHA_RECORD_SCHEMA
from feedwright.sources.formats import (
    DEFAULT_ROWS_PER_SECOND,
    RANDOM_ALPHA,
    open_source,
)
from feedwright.sources.random_alpha import random_alpha
from feedwright.storage import VersionedFolder, get_qualified_uri, write_once
from feedwright.streaming.lifecycle import finish, for_each_batch
from feedwright.streaming.sinks import to_console, to_files

NUMBERED_ALPHA_RECORD_SCHEMA = f"seq BIGINT, {ALPHA_RECORD_SCHEMA}"
SPEC_RECORD_SCHEMA = f"spec_id BIGINT, {NUMBERED_ALPHA_RECORD_SCHEMA}"

# A callable that starts a query writing a stream under a new directory.
Sink = Callable[[DataFrame, str], StreamingQuery]

_LOAD_TEST_RESULT_SCHEMA = (
    "sink STRING, sustained_per_second BIGINT, sustained_batch_seconds DOUBLE, "
    "failed_per_second BIGINT, failed_batch_seconds DOUBLE, n_trials INT"
)
_POLL_SECONDS = 0.05
_CATCH_UP_SECONDS = 10


def print_random_alpha(
    spark: SparkSession,
    checkpoint: str,
    length: int = 5,
    rows_per_second: int = DEFAULT_ROWS_PER_SECOND,
    count: int | None = None,
    record: VersionedFolder | None = None,
    max_rows_per_batch: int | None = None,
) -> None:
    """Print the random source's schema and micro-batches until interrupted or ``count`` records are emitted.

    The source's start time and seed are stored with the checkpoint, so a restart resumes at the next
    offset. Micro-batches are capped at ``max_rows_per_batch``, which defaults to ten seconds of data. If set,
    ``record`` receives every record untruncated and must have the schema ``NUMBERED_ALPHA_RECORD_SCHEMA``.
    """
    now_df = spark.range(1).select(
        F.unix_millis(F.current_timestamp()).alias("started_ms")
    )
    started_ms = write_once(now_df, f"{checkpoint}/clock").first()["started_ms"]
    options = {
        "len": length,
        "rowsPerSecond": rows_per_second,
        "numRows": count,
        "includeOffset": True,
    }
    options["maxRowsPerBatch"] = (
        max_rows_per_batch or _CATCH_UP_SECONDS * rows_per_second
    )
    options["bookmark"] = get_qualified_uri(spark, f"{checkpoint}/bookmark")
    stream_df = open_source(
        spark, RANDOM_ALPHA, options | {"startedAt": started_ms, "seed": started_ms}
    )
    stream_df.printSchema()
    end_time = (
        math.inf if count is None else (started_ms + 1) / 1000 + count / rows_per_second
    )
    finish(
        to_console(stream_df, f"{checkpoint}/query", record=record), drain_at=end_time
    )


class SpecStreamRunner:
    """Generates records for all valid random source specs in parallel, without rate limiting.

    The specs are validated and persisted on the first run. Micro-batch ``k`` then generates the
    ``k``-th offset range of every spec, so each stream resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: int,
        rows_per_batch: int = 1_000_000_000,
    ) -> None:
        self._spark = spark
        self._path = path
        self._seed = seed
        self._rows_per_batch = rows_per_batch
        self._schedule = VersionedFolder(spark, f"{path}/schedule", "n_parts INT")
        self._records = VersionedFolder(spark, f"{path}/records", SPEC_RECORD_SCHEMA)

    def start(self, specs_df: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start a query that generates the remaining records and then terminates."""
        runnable_df = write_once(
            filter_runnable_specs(specs_df), f"{self._path}/definitions"
        )

        def generate_batch(trigger_df: DataFrame, batch_id: int) -> None:
            ranges_df = with_part_offset_range(
                runnable_df, batch_id, trigger_df.first()["n_parts"]
            )
            self._records.write(generate_records(ranges_df, self._seed), batch_id)

        return for_each_batch(
            self._ticks(runnable_df),
            generate_batch,
            self._records.path,
            checkpoint,
            available_now=True,
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def _ticks(self, runnable_df: DataFrame) -> DataFrame:
        """Return a stream that triggers one micro-batch per offset range, using one small schedule file for each."""
        if not self._schedule.finished():
            total_records = runnable_df.agg(F.sum("n_records")).first()[0] or 0
            n_parts = max(math.ceil(total_records / self._rows_per_batch), 2)
            schedule_df = self._spark.range(n_parts, numPartitions=n_parts)
            self._schedule.write(schedule_df.select(F.lit(n_parts).alias("n_parts")))
        reader = self._spark.readStream.schema(self._schedule.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self._schedule.finished()[0])


def make_file_sink(file_format: str) -> Sink:
    """Create a sink that appends files in ``file_format``."""
    return lambda stream_df, folder: to_files(
        stream_df, f"{folder}/files", f"{folder}/checkpoint", file_format
    )


def run_load_test(
    spark: SparkSession,
    path: str,
    sinks: Mapping[str, Sink],
    initial_rate: int,
    length: int = 5,
    interval_seconds: float = 0.5,
    measured_batches: int = 3,
) -> DataFrame:
    """Measure each sink's highest sustained rate of random records and the rate at which it falls behind.

    Each trial streams one trigger interval's worth of records per micro-batch. The first batch is discarded
    as warm-up. A rate is sustained if the median duration of the next ``measured_batches``, from planning to
    commit, is within the interval. ``sustained_per_second`` is null if even one row per batch takes longer.
    """

    def run_trial(sink_name: str, rate: int) -> float:
        stream_df = random_alpha(
            spark, length, math.ceil(rate * interval_seconds), start=datetime.now(UTC)
        )
        query = sinks[sink_name](stream_df, f"{path}/{sink_name}-{rate}")
        try:
            while len(
                query.recentProgress
            ) <= measured_batches and not query.awaitTermination(_POLL_SECONDS):
                pass
            return (
                median(
                    progress.batchDuration
                    for progress in query.recentProgress[1 : measured_batches + 1]
                )
                / 1000
            )
        finally:
            query.stop()

    rows = [
        (
            name,
            *find_max_sustained_rate(
                partial(run_trial, name), initial_rate, interval_seconds
            ),
        )
        for name in sinks
    ]
    return spark.createDataFrame(rows, _LOAD_TEST_RESULT_SCHEMA)


def find_max_sustained_rate(
    measure_batch_seconds: Callable[[int], float],
    initial_rate: int,
    interval_seconds: float,
) -> tuple[int | None, float | None, int, float, int]:
    """Return the highest sustained rate, its batch duration, the failed rate, its batch duration, and the trial count.

    The rate doubles until a trial fails. If the first trial fails, the rate is halved until one passes.
    The failed rate is at most twice the sustained rate.
    """
    seconds_by_rate: dict[int, float] = {}

    def is_sustained(rate: int) -> bool:
        if rate not in seconds_by_rate:
            seconds_by_rate[rate] = measure_batch_seconds(rate)
        return seconds_by_rate[rate] <= interval_seconds

    failed_rate = max(initial_rate, 1)
    while is_sustained(failed_rate):
        failed_rate *= 2
    while failed_rate > 1 and not is_sustained((failed_rate + 1) // 2):
        failed_rate = (failed_rate + 1) // 2
    sustained_rate = (failed_rate + 1) // 2 if failed_rate > 1 else None
    return (
        sustained_rate,
        seconds_by_rate.get(sustained_rate),
        failed_rate,
        seconds_by_rate[failed_rate],
        len(seconds_by_rate),
    )
