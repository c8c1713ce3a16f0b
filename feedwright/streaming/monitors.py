"""Streaming monitors for feed throughput, activity sessions and stalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.clock import HOUR_SECONDS, add_seconds
from feedwright.functions.text import byte_length, is_keep_alive
from feedwright.operators.health import (
    aggregate_activity_by_period,
    merge_sessions,
    find_outages_from_activity,
)
from feedwright.storage import UpsertTable
from feedwright.streaming.dedup import deduplicate_stream
from feedwright.streaming.sinks import to_table

_ACTIVITY_SCHEMA = (
    "feed STRING, period BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, n_lines BIGINT"
)


class Throughput:
    """Maintains a table of line, keep-alive and byte counts per feed and arrival-time window.

    By default every line is counted, however late it arrives. Set ``max_lateness``, such as ``"1 day"``,
    to add a watermark that lets Spark evict the state of older windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: str = "10 minutes",
        max_lateness: str | None = None,
    ) -> None:
        self._window = window
        self._max_lateness = max_lateness
        schema = "feed STRING, window_start TIMESTAMP, n_lines BIGINT, n_blank BIGINT, n_bytes BIGINT"
        self._table = UpsertTable(spark, path, schema, ["feed", "window_start"])

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        if self._max_lateness is not None:
            lines = lines.withWatermark("received_at", self._max_lateness)
        window_counts = lines.groupBy(
            "feed", F.window("received_at", self._window)
        ).agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_keep_alive("rsvp")).alias("n_blank"),
            F.sum(byte_length("rsvp")).alias("n_bytes"),
        )
        updates = window_counts.withColumn("window_start", F.col("window.start"))
        return to_table(updates, self._table, checkpoint, available_now)

    def read(self) -> DataFrame:
        return self._table.read()


class Sessions:
    """Sessionizes each feed's activity, splitting on gaps longer than ``max_gap_seconds``.

    ``session_window`` merges a feed in one task, and emits a session only after the watermark has passed
    it. This job instead maintains a summary per feed and period, and ``read`` merges adjacent
    periods. Open sessions are therefore visible immediately, and a late line can still merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap_seconds: int = 1_800,
        remember: str | None = None,
    ) -> None:
        self._max_gap_seconds = max_gap_seconds
        self._remember = remember
        self._activity = UpsertTable(spark, path, _ACTIVITY_SCHEMA, ["feed", "period"])

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        arrivals = deduplicate_stream(
            lines.select("line_id", "feed", "received_at"), ["line_id"], self._remember
        )
        return to_table(
            aggregate_activity_by_period(arrivals, self._max_gap_seconds),
            self._activity,
            checkpoint,
            available_now,
        )

    def read(self) -> DataFrame:
        return merge_sessions(self._activity.read(), self._max_gap_seconds)


class StallAlerts:
    """Raises an alert when a feed has been idle for too long, and clears it when the feed resumes.

    The job maintains each feed's first and last arrival time per period, and derives the alerts from that
    table. Lines may therefore arrive out of order: a late line shortens, splits or retracts the alert that
    it falls into. The current time is the latest arrival on any feed, so a replay produces the same alerts
    as the live run. Apply ``with_heartbeat`` to a live stream to detect when all feeds stall at once.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_silence_seconds: int = HOUR_SECONDS
    ) -> None:
        self._limit = max_silence_seconds
        self._activity = UpsertTable(spark, path, _ACTIVITY_SCHEMA, ["feed", "period"])

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        return to_table(
            aggregate_activity_by_period(lines, self._limit),
            self._activity,
            checkpoint,
            available_now,
        )

    def read(self) -> DataFrame:
        """Return all alerts so far. An alert is ``active`` until a new line clears it."""
        return (
            find_outages_from_activity(self._activity.read(), self._limit)
            .dropna(subset="feed")
            .select(
                "feed",
                "silent_from",
                add_seconds("silent_from", self._limit).alias("raised_at"),
                F.col("silent_until").alias("cleared_at"),
                F.col("ongoing").alias("active"),
            )
        )


def with_heartbeat(lines: DataFrame) -> DataFrame:
    """Add a heartbeat row with a null feed every second, so that a monitor's event time keeps advancing."""
    heartbeats = (
        lines.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return lines.unionByName(
        heartbeats.select(F.col("timestamp").alias("received_at")),
        allowMissingColumns=True,
    )
