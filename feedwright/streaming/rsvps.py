"""RSVP tables maintained from a stream of raw lines, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.rsvps import (
    VERSION_ORDER,
    get_latest_versions,
    parse_rsvps,
    is_yes_response,
)
from feedwright.storage import UpsertTable
from feedwright.streaming.dedup import deduplicate_stream
from feedwright.streaming.lifecycle import for_each_batch
from feedwright.streaming.sinks import to_table


class CurrentRsvps:
    """Maintains a table with the latest version of each RSVP.

    The upsert keeps the latest version regardless of which micro-batch delivered it, so the job needs
    no streaming state and tolerates late versions and replays.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "rsvp_id BIGINT, modified_at TIMESTAMP, line_id BIGINT, "
            "response STRING, guests BIGINT, member_id BIGINT, event_id BIGINT"
        )
        self._table = UpsertTable(
            spark, path, schema, ["rsvp_id"], newest_by=VERSION_ORDER
        )

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        return for_each_batch(
            lines, self.apply, self._table.path, checkpoint, available_now
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        fields = ["response", "guests", "member_id", "event_id"]
        self._table.upsert(
            get_latest_versions(parse_rsvps(lines, fields), *fields), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


class TrendingEvents:
    """Maintains a table of the sliding windows in which an event received at least ``min_rsvps`` yes responses.

    Each RSVP is counted once per window, by event time; a later cancellation does not decrement
    the count. Counts only increase, so a window is never removed from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_rsvps: int = 3,
        window: str = "1 hour",
        slide: str = "15 minutes",
        remember: str | None = None,
    ) -> None:
        self._min_rsvps = min_rsvps
        self._window = window
        self._slide = slide
        self._remember = remember
        schema = "event_id BIGINT, window_start TIMESTAMP, n_rsvps BIGINT"
        self._table = UpsertTable(spark, path, schema, ["event_id", "window_start"])

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        window = F.window("modified_at", self._window, self._slide)
        yes_responses = (
            parse_rsvps(lines, ["response", "event_id"])
            .filter(is_yes_response() & F.col("event_id").isNotNull())
            .select("event_id", "rsvp_id", window.start.alias("window_start"))
        )
        counts = (
            deduplicate_stream(yes_responses, yes_responses.columns, self._remember)
            .groupBy("event_id", "window_start")
            .agg(F.count("*").alias("n_rsvps"))
        )
        return to_table(
            counts.filter(F.col("n_rsvps") >= self._min_rsvps),
            self._table,
            checkpoint,
            available_now,
        )

    def read(self) -> DataFrame:
        return self._table.read()
