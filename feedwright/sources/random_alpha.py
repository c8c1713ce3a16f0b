"""A stream of random strings for load testing, generated in the JVM at a configurable rate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.alphanumeric import counter_string, random_alphanumeric
from feedwright.functions.clock import ingest_timestamp
from feedwright.sources.formats import DEFAULT_ROWS_PER_SECOND


def random_alpha(
    spark: SparkSession,
    length: int,
    rows_per_second: int = DEFAULT_ROWS_PER_SECOND,
    seed: int | None = None,
    start: datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return an unbounded stream of ``(timestamp, value)`` rows with random alphanumeric values.

    Rows are generated in real time by default. If ``start`` is set, a simulated clock is used instead:
    each micro-batch advances it by one second, without throttling. If ``seed`` is set, the values match
    those of the ``random_alpha`` format at the same offsets.
    """
    if start is None:
        reader = spark.readStream.format("rate").option(
            "rowsPerSecond", rows_per_second
        )
    else:
        reader = spark.readStream.format("rate-micro-batch").options(
            rowsPerBatch=rows_per_second,
            startTimestamp=int(start.timestamp() * 1000),
            advanceMillisPerBatch=1000,
        )
    rate_df = reader.option(
        "numPartitions", partitions or spark.sparkContext.defaultParallelism
    ).load()
    value = (
        random_alphanumeric(length)
        if seed is None
        else counter_string(length, F.col("value"), seed)
    )
    return rate_df.select(
        ingest_timestamp("timestamp").alias("timestamp"), value.alias("value")
    )
