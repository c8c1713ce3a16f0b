"""Maintain a feed log's offsets, high watermarks and consumer positions from record and commit streams.

A stateful function would process all of a feed's rows in one task. These jobs instead run the batch
operators, which distribute a skewed feed across the cluster, on each micro-batch, and store one row
per feed in a table. Every write is tagged with the batch ID, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.clock import period_index
from feedwright.operators.commits import audit_commits, match_commits
from feedwright.operators.offsets import ARRIVAL_ORDER, INITIAL_POSITION, assign_offsets
from feedwright.operators.spread import lookup_join
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.storage import UpsertTable, VersionedFolder, materialize
from feedwright.streaming.lifecycle import for_each_batch
from feedwright.streaming.sinks import to_table

_NUMBERED_LINES_SCHEMA = f"{TABLE_SCHEMAS['feed_lines']}, seq BIGINT"
_WATERMARKS_SCHEMA = "feed STRING, latest_seq BIGINT, last_place STRUCT<untimed: BOOLEAN, received_at: TIMESTAMP, line_id: BIGINT>"
_VALIDATED_COMMITS_SCHEMA = (
    f"{TABLE_SCHEMAS['feed_commits']}, prev_seq BIGINT, in_order BOOLEAN"
)
_POSITIONS_SCHEMA = f"{TABLE_SCHEMAS['feed_positions']}, n_accepted BIGINT, n_rejected BIGINT, first_rejected_no BIGINT, last_place BIGINT"
_MATCHES_SCHEMA = (
    "batch_id BIGINT, feed STRING, committed_at TIMESTAMP, timed_out BOOLEAN"
)


class OffsetAssigner:
    """Assigns contiguous offsets to each feed's lines, across micro-batches and restarts.

    If the micro-batches follow arrival order, the offsets match those of ``assign_offsets``. A
    late-arriving line gets the feed's next offset, and duplicates are dropped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._numbered = VersionedFolder(
            spark, f"{path}/numbered", _NUMBERED_LINES_SCHEMA
        )
        self._marks = UpsertTable(spark, f"{path}/marks", _WATERMARKS_SCHEMA, ["feed"])

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        return for_each_batch(
            lines, self.apply, self._numbered.path, checkpoint, available_now
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        watermarks = _read_feed_state(self._marks, lines, batch_id)
        sort_key = F.struct(
            F.col("received_at").isNull().alias("untimed"), *ARRIVAL_ORDER
        )
        new_lines = _filter_unprocessed(
            lines,
            "line_id",
            sort_key,
            watermarks,
            lambda: self._numbered.read_before(batch_id),
        )
        self._numbered.write(assign_offsets(new_lines, watermarks), batch_id)
        numbered_lines = self._numbered.read([batch_id])
        updates = numbered_lines.select(
            "feed", F.col("seq").alias("latest_seq"), sort_key.alias("last_place")
        )
        self._marks.upsert(
            _merge_per_feed(watermarks, updates, latest_seq=F.max, last_place=F.max),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all processed lines, each with its offset in ``seq``."""
        return self._numbered.read()


class LatestOffsets:
    """Maintains a table of each feed's highest offset and the latest record timestamp at that offset."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(
            spark, path, "feed STRING, latest_seq BIGINT, latest_ts TIMESTAMP", ["feed"]
        )

    def start(
        self, log: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        latest = F.max(
            F.struct(F.col("seq").alias("latest_seq"), F.col("ts").alias("latest_ts"))
        )
        watermarks = (
            log.filter(F.col("seq") > INITIAL_POSITION)
            .groupBy("feed")
            .agg(latest.alias("mark"))
        )
        return to_table(
            watermarks.select("feed", "mark.*"), self._table, checkpoint, available_now
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CommitGuard:
    """Applies commits to a positions table and quarantines those that are malformed or out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._judged = VersionedFolder(
            spark, f"{path}/commits", _VALIDATED_COMMITS_SCHEMA
        )
        self._positions = UpsertTable(
            spark, f"{path}/positions", _POSITIONS_SCHEMA, ["feed"]
        )

    def start(
        self, commits: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        return for_each_batch(
            commits, self.apply, self._judged.path, checkpoint, available_now
        )

    def apply(self, commits: DataFrame, batch_id: int) -> None:
        positions = _read_feed_state(self._positions, commits, batch_id)
        sort_key = F.col("commit_no")
        new_commits = _filter_unprocessed(
            commits,
            "commit_no",
            sort_key,
            positions,
            lambda: self._judged.read_before(batch_id),
        )
        self._judged.write(audit_commits(new_commits, positions), batch_id)
        is_accepted = F.col("in_order")
        updates = self._judged.read([batch_id]).select(
            "feed",
            F.greatest("seq", "prev_seq").alias("committed"),
            is_accepted.cast("long").alias("n_accepted"),
            (~is_accepted).cast("long").alias("n_rejected"),
            F.when(~is_accepted, F.col("commit_no")).alias("first_rejected_no"),
            sort_key.alias("last_place"),
        )
        aggregates = {
            "committed": F.max,
            "n_accepted": F.sum,
            "n_rejected": F.sum,
            "first_rejected_no": F.min,
        }
        self._positions.upsert(
            _merge_per_feed(positions, updates, **aggregates, last_place=F.max),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return each feed's position, with its accepted and rejected commit counts."""
        return self._positions.read().drop("last_place")

    def quarantine(self) -> DataFrame:
        """Return the rejected commits, each with the feed's position at that time in ``prev_seq``."""
        return self._judged.read().filter(~F.col("in_order")).drop("in_order")


class CommitMatcher:
    """Matches a stream of planned batches to a stream of commits, regardless of which stream is ahead.

    A stream-stream join would match every retry of a batch to every duplicate of its commit, and
    needs a watermark that drops late rows. Here Spark's keyed state holds the distinct events for each
    offset and period of ``within_seconds``, together with the commits of the next period. A
    micro-batch reads and rematches only the keys that it updates, regardless of the history's size.
    A batch is reported as ``timed_out`` until its commit arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = 300
    ) -> None:
        self._within_seconds = within_seconds
        self._matches = UpsertTable(
            spark, f"{path}/matches", _MATCHES_SCHEMA, ["batch_id"]
        )

    def start(
        self,
        batches: DataFrame,
        commits: DataFrame,
        checkpoint: str,
        available_now: bool = False,
    ) -> StreamingQuery:
        period = period_index("at", self._within_seconds)
        batch_events = batches.select(
            "feed",
            F.col("end_seq").alias("seq"),
            F.col("planned_at").alias("at"),
            "batch_id",
        )
        commit_events = commits.select("feed", "seq", F.col("committed_at").alias("at"))
        events = batch_events.withColumn("period", period).unionByName(
            commit_events.withColumn("period", F.explode(F.array(period - 1, period))),
            allowMissingColumns=True,
        )
        grouped_events = (
            events.dropna(subset=["seq", "at"])
            .groupBy("feed", "seq", "period")
            .agg(F.collect_set(F.struct("at", "batch_id")).alias("events"))
        )
        return for_each_batch(
            grouped_events, self.apply, self._matches.path, checkpoint, available_now
        )

    def apply(self, grouped_events: DataFrame, batch_id: int) -> None:
        has_batch = F.exists("events", lambda event: event.batch_id.isNotNull())
        events = materialize(
            grouped_events.filter(has_batch).select("feed", "seq", F.inline("events"))
        )
        self._matches.upsert(match_commits(events, self._within_seconds), batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()


def _read_feed_state(
    table: UpsertTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read ``table`` as it was before this micro-batch, filtered to the feeds in ``batch_df``."""
    return materialize(
        table.read(before=batch_id).join(
            batch_df.select("feed").distinct(), "feed", "left_semi"
        )
    )


def _filter_unprocessed(
    batch_df: DataFrame,
    key: str,
    sort_key: Column,
    feed_state: DataFrame,
    read_processed: Callable[[], DataFrame],
) -> DataFrame:
    """Return the rows whose ``feed`` and ``key`` did not appear in an earlier micro-batch.

    A row whose ``sort_key`` is greater than its feed's ``last_place`` is guaranteed to be new. Only
    the remaining rows, which are duplicates or late, are anti-joined against the earlier output, within
    their key range. This needs no per-row state, and an in-order stream never reads its history.
    """
    joined_df = lookup_join(batch_df, feed_state.select("feed", "last_place"), ["feed"])
    is_possible_duplicate = F.coalesce(sort_key <= F.col("last_place"), F.lit(False))
    min_key, max_key = (
        joined_df.filter(is_possible_duplicate).agg(F.min(key), F.max(key)).first()
    )
    if min_key is None:
        return batch_df
    processed_keys = (
        read_processed()
        .filter(F.col(key).between(min_key, max_key))
        .select("feed", key)
    )
    late_df = materialize(
        joined_df.filter(is_possible_duplicate)
        .distinct()
        .join(processed_keys, ["feed", key], "left_anti")
    )
    return (
        joined_df.filter(~is_possible_duplicate)
        .unionByName(late_df)
        .select(*batch_df.columns)
    )


def _merge_per_feed(
    feed_state: DataFrame, updates: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Merge ``feed_state`` and ``updates`` into one row per feed, applying each column's aggregate."""
    agg_exprs = (aggregate(name).alias(name) for name, aggregate in aggregates.items())
    return feed_state.unionByName(updates).groupBy("feed").agg(*agg_exprs)
