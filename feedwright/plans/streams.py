"""Stateful streaming jobs, each backfilled from a stored table over several micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.offsets import ARRIVAL_ORDER
from feedwright.sources.replay import replay_in_order, replay_table
from feedwright.storage import make_scratch_path
from feedwright.streaming import dedup, framing, log, monitors, retention, rsvps
from feedwright.streaming.lifecycle import finish


def stream_assign_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential offsets to each feed's lines in arrival order."""
    offsets_df = _run_ordered_backfill(
        log.OffsetAssigner, spark, data_dir, "feed_lines", ARRIVAL_ORDER
    )
    return offsets_df.select("line_id", "feed", "seq")


def stream_latest_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's high-water mark from a stream of log records."""
    return _run_backfill(log.LatestOffsets, replay_table(spark, data_dir, "feed_log"))


def stream_commit_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of commits to each feed's committed offset, rejecting invalid commits."""
    return _run_ordered_backfill(
        log.CommitGuard, spark, data_dir, "feed_commits", ["commit_no", "feed"]
    )


def stream_batch_commit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each planned batch to its commit within five minutes, or flag it as timed out."""
    streams = (
        replay_table(spark, data_dir, table)
        for table in ("feed_batches", "feed_commits")
    )
    return _run_backfill(log.CommitMatcher, *streams)


def stream_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a segmented log from record and commit streams, and return the retained backlog."""
    work_dir = make_scratch_path(spark, "retained-log")
    job = retention.RetainedLog(spark, f"{work_dir}/output")
    streams = (
        replay_table(spark, data_dir, table) for table in ("feed_log", "feed_commits")
    )
    finish(job.start(*streams, f"{work_dir}/checkpoint", available_now=True))
    job.tidy()
    return job.store.read()


def stream_chunk_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete lines from a stream of raw chunks."""
    return _run_backfill(
        framing.ChunkFramer, replay_table(spark, data_dir, "feed_chunks")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed's lines to an output directory, dropping keep-alives and duplicates."""
    deduplicated_df = _run_backfill(
        dedup.FirstDeliveries, replay_table(spark, data_dir, "feed_lines")
    )
    return deduplicated_df.select("feed", "rsvp", "line_id", "received_at")


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's lines, keep-alives and bytes in ten-minute tumbling windows."""
    return _run_backfill(
        monitors.Throughput, replay_table(spark, data_dir, "feed_lines")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's lines, starting a new session after a gap of more than 30 minutes."""
    return _run_backfill(monitors.Sessions, replay_table(spark, data_dir, "feed_lines"))


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each feed that is idle for over an hour, and clear it when the feed resumes."""
    return _run_backfill(
        monitors.StallAlerts, replay_table(spark, data_dir, "feed_lines")
    )


def stream_rsvp_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each RSVP into a table."""
    return _run_backfill(
        rsvps.CurrentRsvps, replay_table(spark, data_dir, "feed_lines")
    )


def stream_trending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-hour sliding windows in which an event received at least three "yes" responses."""
    return _run_backfill(
        rsvps.TrendingEvents, replay_table(spark, data_dir, "feed_lines")
    )


def _run_backfill(job_cls: type, *streams: DataFrame) -> DataFrame:
    """Run a job in a new scratch directory until it has drained ``streams``, and return its output."""
    spark = streams[0].sparkSession
    work_dir = make_scratch_path(spark, job_cls.__name__)
    job = job_cls(spark, f"{work_dir}/output")
    finish(job.start(*streams, f"{work_dir}/checkpoint", available_now=True))
    return job.read()


def _run_ordered_backfill(
    job_cls: type,
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Like ``_run_backfill``, but restart the job from its checkpoint for each range of the ``order_by`` columns."""
    work_dir = make_scratch_path(spark, job_cls.__name__)
    job = job_cls(spark, f"{work_dir}/output")
    for stream in replay_in_order(spark, data_dir, table, order_by):
        finish(job.start(stream, f"{work_dir}/checkpoint", available_now=True))
    return job.read()
