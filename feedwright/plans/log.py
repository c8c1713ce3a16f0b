"""Queries over the sequenced log, consumer positions and commit history."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs import consumer
from feedwright.jobs.rollback import Rollback
from feedwright.jobs.segment_consumer import SegmentConsumer, get_pending_segments
from feedwright.jobs.segments import SegmentedLog
from feedwright.operators import batches, chains, commits, log_audits, offsets
from feedwright.sources.tables import read_table, read_tables
from feedwright.storage import make_scratch_path
from feedwright.streaming.catch_up import CatchUpJob
from feedwright.streaming.lifecycle import drain_and_stop

REWIND_POINTS = [datetime(2024, 3, day, tzinfo=UTC) for day in range(1, 9)]
ROLLBACK_CUTOFF = datetime(2024, 3, 5, tzinfo=UTC)
EXPIRY_CUTOFF = datetime(2024, 3, 6, tzinfo=UTC)
REPLAYED_PERIOD = datetime(2024, 3, 3, tzinfo=UTC), datetime(2024, 3, 6, tzinfo=UTC)
CATCH_UP_BATCHES = 8


def assign_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based offsets to each feed's lines in arrival order."""
    lines_df = read_table(spark, data_dir, "feed_lines").drop("rsvp")
    return offsets.assign_offsets(lines_df).select("line_id", "feed", "seq")


def offset_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records in each recorded micro-batch's offset range."""
    return offsets.read_ranges(
        *read_tables(spark, data_dir, "feed_log", "feed_batches")
    )


def latest_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's high-water mark, even if all its records were trimmed."""
    return offsets.get_latest_offsets(
        *read_tables(spark, data_dir, "feed_log", "feed_positions")
    )


def offset_seek_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset from which to replay each feed for each midnight in ``REWIND_POINTS``."""
    return offsets.seek_by_time(read_table(spark, data_dir, "feed_log"), REWIND_POINTS)


def trim_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's uncommitted records to a new table and return it."""
    return consumer.trim_log(
        *read_tables(spark, data_dir, "feed_log", "feed_positions"),
        make_scratch_path(spark, "trimmed"),
    )


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with the newly arrived lines merged in, and return the appended rows."""
    tables = read_tables(spark, data_dir, "feed_log", "feed_positions", "feed_lines")
    return consumer.append_to_log(*tables, make_scratch_path(spark, "merged")).filter(
        F.col("line_id").isNotNull()
    )


def positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert consumer positions from the commit history, and return the action taken for each feed."""
    tables = read_tables(spark, data_dir, "feed_positions", "feed_commits")
    return consumer.update_positions(*tables, make_scratch_path(spark, "positions"))


def feed_consume_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every feed's new records, commit them, trim the log, and return a per-feed summary."""
    cycle = consumer.ConsumeCycle(spark, make_scratch_path(spark, "cycle"))
    return cycle.run(*read_tables(spark, data_dir, "feed_log", "feed_positions"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag for each feed."""
    return log_audits.consumer_lag(
        *read_tables(spark, data_dir, "feed_log", "feed_positions", "feed_commits")
    )


def log_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncommitted offset ranges that are missing from the log."""
    return log_audits.find_gaps(
        *read_tables(spark, data_dir, "feed_log", "feed_positions")
    )


def log_offset_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets assigned to more than one distinct record."""
    return log_audits.find_reused_offsets(read_table(spark, data_dir, "feed_log"))


def backlog_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed's backlog into batches of up to 100 offsets."""
    return log_audits.plan_batches(
        *read_tables(spark, data_dir, "feed_log", "feed_positions"), batch_size=100
    )


def audit_commit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commit, flagging those that are unreadable or out of order."""
    return commits.audit_commits(
        read_table(spark, data_dir, "feed_commits").drop("committed_at")
    )


def commit_overrun_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that were ahead of the log's latest offset at commit time."""
    return commits.find_commit_overruns(
        *read_tables(spark, data_dir, "feed_commits", "feed_log")
    )


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from record arrival to commit for each feed."""
    return commits.commit_latency(
        *read_tables(spark, data_dir, "feed_log", "feed_commits")
    )


def backlog_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak backlog of each feed."""
    return commits.backlog_peak(
        *read_tables(spark, data_dir, "feed_log", "feed_commits")
    )


def batch_tiling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each micro-batch's offset range is contiguous with the earlier ones."""
    return batches.audit_batch_contiguity(read_table(spark, data_dir, "feed_batches"))


def batch_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest offset reachable in each feed by replaying contiguous recorded micro-batches."""
    return chains.compute_chain_reach(read_table(spark, data_dir, "feed_batches"))


def log_segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log in segments, apply retention, and return the action taken for each segment."""
    return _build_segmented_log(spark, data_dir).retain(
        read_table(spark, data_dir, "feed_positions")
    )


def segment_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each recorded micro-batch's records from a segmented log, pruning files by offset range."""
    return _build_segmented_log(spark, data_dir).read_ranges(
        read_table(spark, data_dir, "feed_batches")
    )


def segment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the committed records from a segmented log and return the remaining backlog."""
    segmented_log = _build_segmented_log(spark, data_dir)
    segmented_log.retain(read_table(spark, data_dir, "feed_positions"))
    return segmented_log.read()


def segment_consume_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a segmented log's entire backlog in cycles, with a per-feed batch size of half the largest backlog."""
    segmented_log = _build_segmented_log(spark, data_dir)
    positions_df = read_table(spark, data_dir, "feed_positions")
    backlogs_df = (
        get_pending_segments(segmented_log, positions_df)
        .groupBy("feed")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    max_backlog = backlogs_df.agg(F.max("n_rows")).first()[0] or 1
    job = SegmentConsumer(
        spark,
        segmented_log,
        make_scratch_path(spark, "consumed"),
        rows_per_feed=(max_backlog + 1) // 2,
    )
    job.run(positions_df)
    return job.read()


def segment_period_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records received from 3 to 5 March 2024 from a segmented log, pruning files by time range."""
    return _build_segmented_log(spark, data_dir).read_period(*REPLAYED_PERIOD)


def segment_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire segments from before 6 March 2024, committed or not, and return the action taken for each segment."""
    return _build_segmented_log(spark, data_dir).expire(EXPIRY_CUTOFF)


def stream_log_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire backlog, processing one eighth of its entries per micro-batch."""
    work_dir = make_scratch_path(spark, "catch-up")
    job = CatchUpJob(spark, f"{work_dir}/output")
    if n_entries := job.queue.top_up(
        *read_tables(spark, data_dir, "feed_log", "feed_positions")
    ):
        drain_and_stop(
            job.start(f"{work_dir}/checkpoint", math.ceil(n_entries / CATCH_UP_BATCHES))
        )
        job.queue.free_committed()
    return job.read()


def feed_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the positions and archive to the start of 5 March 2024, and report what the log can replay."""
    rollback = Rollback(spark, make_scratch_path(spark, "rollback"), ROLLBACK_CUTOFF)
    rollback.run(
        *read_tables(
            spark, data_dir, "feed_commits", "archive_manifest", "archive_lines"
        )
    )
    return rollback.report(read_table(spark, data_dir, "feed_log"))


def _build_segmented_log(spark: SparkSession, data_dir: str) -> SegmentedLog:
    segmented_log = SegmentedLog(spark, make_scratch_path(spark, "segments"))
    segmented_log.append(read_table(spark, data_dir, "feed_log"))
    return segmented_log
