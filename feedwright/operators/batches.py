"""Validate the offset ranges requested by micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.offsets import coalesce_position
from feedwright.operators.scan import max_before, with_running_aggregates


def audit_batch_contiguity(batches: DataFrame) -> DataFrame:
    """Check whether each batch starts at the high-water mark of the feed's earlier batches.

    ``verdict`` is ``invalid`` or ``empty`` for a range that reads nothing, and otherwise ``first``,
    ``ok``, ``gap`` or ``overlap``. ``n_offsets`` counts the offsets skipped or reprocessed.
    """
    start = F.col("start_seq")
    end = F.col("end_seq")
    high_water_mark = F.col("reached_seq")
    ranges = batches.select(
        "batch_id", "feed", coalesce_position("start_seq").alias("start_seq"), "end_seq"
    )
    with_high_water_mark = with_running_aggregates(
        ranges, ["feed"], ["batch_id"], reached_seq=max_before(F.when(end > start, end))
    )
    verdict = (
        F.when(end.isNull() | (end < start), "invalid")
        .when(end == start, "empty")
        .when(high_water_mark.isNull(), "first")
        .when(start > high_water_mark, "gap")
        .when(start < high_water_mark, "overlap")
        .otherwise("ok")
    )
    n_offsets = (
        F.when(F.col("verdict") == "gap", start - high_water_mark)
        .when(F.col("verdict") == "overlap", F.least(end, high_water_mark) - start)
        .otherwise(0)
    )
    return with_high_water_mark.withColumn("verdict", verdict).select(
        "batch_id", "feed", "reached_seq", "verdict", n_offsets.alias("n_offsets")
    )
