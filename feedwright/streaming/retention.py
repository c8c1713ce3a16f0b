"""Retain only a log's uncommitted backlog while its records and consumer commits stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.jobs.segments import TARGET_FILE_BYTES, SegmentedLog
from feedwright.operators.offsets import INITIAL_POSITION, trim_committed
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.storage import UpsertTable
from feedwright.streaming.lifecycle import for_each_batch


class RetainedLog:
    """Appends records to a segmented ``store`` exactly once, and deletes them after they are committed.

    A feed's position is its highest committed offset, so malformed or out-of-order commits have no effect.
    Either stream may be ahead: a record that is already committed when it arrives is never written.

    Every ``tidy_every`` micro-batches, committed records are trimmed and small files are compacted, so the
    files and the index grow with the backlog rather than with the age of the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tidy_every: int = 16,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        if tidy_every < 1:
            raise ValueError(f"tidy_every must be at least 1, got {tidy_every}")
        self.store = SegmentedLog(spark, f"{path}/log", file_bytes)
        self._tidy_every = tidy_every
        self._positions = UpsertTable(
            spark,
            f"{path}/positions",
            TABLE_SCHEMAS["feed_positions"],
            ["feed"],
            ["committed"],
        )

    def start(
        self,
        log: DataFrame,
        commits: DataFrame,
        checkpoint: str,
        available_now: bool = False,
    ) -> StreamingQuery:
        valid_commits = commits.filter(F.col("seq") > INITIAL_POSITION).select(
            "feed", F.col("seq").alias("committed")
        )
        events = log.select("feed", "seq", "ts", "payload").unionByName(
            valid_commits, allowMissingColumns=True
        )
        return for_each_batch(
            events, self.apply, self._positions.path, checkpoint, available_now
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, persisting positions first so that only durable commits can drop records."""
        is_commit = F.col("committed").isNotNull()
        batch_positions = (
            events.filter(is_commit)
            .groupBy("feed")
            .agg(F.max("committed").alias("committed"))
        )
        self._positions.upsert(batch_positions, batch_id)
        records = events.filter(~is_commit).drop("committed")
        self.store.append(
            trim_committed(records, self._positions.read(before=batch_id + 1)), batch_id
        )
        if (batch_id + 1) % self._tidy_every == 0:
            self._tidy(self._positions.read(before=batch_id + 1))

    def tidy(self) -> None:
        """Trim committed records and compact small files. Call this only while the query is stopped."""
        self._tidy(self.positions())

    def positions(self) -> DataFrame:
        """Return ``feed`` and ``committed`` for each feed that has a valid commit."""
        return self._positions.read()

    def read(self) -> DataFrame:
        """Return the current backlog, excluding committed records that have not been trimmed yet."""
        return trim_committed(self.store.read(), self.positions())

    def _tidy(self, positions: DataFrame) -> None:
        self.store.retain(positions, free=False)
        self.store.compact()
