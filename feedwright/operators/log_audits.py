"""Log audits and backlog planning: offset gaps, reused offsets, batch ranges and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.offsets import (
    hash_payloads,
    get_latest_offsets,
    with_position,
)
from feedwright.operators.scan import count_before, max_before, with_running_aggregates
from feedwright.storage import materialize


def find_gaps(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between each feed's committed position and its latest offset."""
    offsets = with_running_aggregates(
        _get_uncommitted_offsets(log, positions),
        ["feed"],
        ["seq"],
        previous=max_before("seq"),
    )
    gap_start = F.coalesce("previous", "committed") + 1
    gap_end = F.col("seq") - 1
    return offsets.filter(gap_start <= gap_end).select(
        "feed",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("n_missing"),
    )


def plan_batches(
    log: DataFrame, positions: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Split each feed's backlog into contiguous ranges containing up to ``batch_size`` offsets each."""
    offsets = with_running_aggregates(
        _get_uncommitted_offsets(log, positions),
        ["feed"],
        ["seq"],
        place=count_before(),
        previous=max_before("seq"),
    )
    return offsets.groupBy(
        "feed", F.floor(F.col("place") / batch_size).alias("batch_no")
    ).agg(
        F.min(F.coalesce("previous", "committed")).alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.count("*").alias("n_offsets"),
    )


def find_reused_offsets(log: DataFrame) -> DataFrame:
    """Return offsets shared by multiple distinct records, for example after a source restarts from 0."""
    variants = (
        hash_payloads(log)
        .groupBy("feed", "seq", "ts", "text")
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        variants.groupBy("feed", "seq")
        .agg(
            F.count("*").alias("n_variants"),
            F.sum("n_rows").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("n_variants") > 1)
    )


def consumer_lag(log: DataFrame, positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag for each feed in the log, in offsets, records, bytes and age.

    The position is the greater of the stored position and the highest commit. Payloads are replaced by
    their hashes, and each feed's committed rows are collapsed into one before the final aggregation.
    """
    current_positions = materialize(
        get_latest_offsets(commits, positions).withColumnRenamed(
            "latest_seq", "committed"
        )
    )
    hashed_log = hash_payloads(log)
    pending_record = F.when(
        F.col("seq") > F.col("committed"), F.struct(*hashed_log.drop("feed").columns)
    )
    records = (
        with_position(hashed_log, current_positions)
        .groupBy("feed", "committed", pending_record.alias("waiting"))
        .agg(F.max("seq").alias("seq"))
    )
    return records.groupBy("feed", "committed").agg(
        F.max("seq").alias("latest_seq"),
        F.greatest(F.max("seq") - F.col("committed"), F.lit(0)).alias("lag_offsets"),
        F.count("waiting").alias("n_waiting"),
        F.coalesce(F.sum("waiting.n_bytes"), F.lit(0)).alias("n_bytes"),
        F.min("waiting.ts").alias("oldest_ts"),
    )


def _get_uncommitted_offsets(log: DataFrame, positions: DataFrame) -> DataFrame:
    return (
        with_position(log.select("feed", "seq"), positions)
        .filter(F.col("seq") > F.col("committed"))
        .distinct()
    )
