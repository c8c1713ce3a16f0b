"""A consumer that processes the log backlog in bounded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.schemas import TABLE_SCHEMAS
from feedwright.sources.backlog import BacklogQueue
from feedwright.storage import UpsertTable, VersionedFolder
from feedwright.streaming.lifecycle import drain_and_stop, for_each_batch


class CatchUpJob:
    """Appends the backlog to a directory in micro-batches, committing offsets after each write.

    A micro-batch interrupted before its commit is replayed with the same records and written exactly once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.queue = BacklogQueue(spark, f"{path}/queue")
        self._delivered = VersionedFolder(
            spark, f"{path}/delivered", f"batch_no BIGINT, {TABLE_SCHEMAS['feed_log']}"
        )
        self._positions = UpsertTable(
            spark, f"{path}/positions", TABLE_SCHEMAS["feed_positions"], ["feed"]
        )

    def run(
        self,
        log_df: DataFrame,
        positions: DataFrame,
        checkpoint: str,
        max_entries_per_batch: int,
    ) -> None:
        """Deliver all undelivered log entries past the offsets in ``positions``, then stop."""
        if self.queue.top_up(log_df, positions):
            drain_and_stop(self.start(checkpoint, max_entries_per_batch))
            self.queue.free_committed()

    def start(self, checkpoint: str, max_entries_per_batch: int) -> StreamingQuery:
        """Start a query that delivers existing and new ``queue`` entries until stopped."""
        entries_df = self.queue.stream(max_entries_per_batch)
        return for_each_batch(
            entries_df,
            self.apply,
            self._delivered.path,
            checkpoint,
            available_now=False,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliver(batch_df, batch_id)
        self.commit(batch_id)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self._delivered.write(
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("long")), batch_id
        )

    def commit(self, batch_id: int) -> None:
        """Commit the batch's offsets. They are derived from the written files, so they never get ahead of the data."""
        written_df = self._delivered.read([batch_id])
        self._positions.upsert(
            written_df.groupBy("feed").agg(F.max("seq").alias("committed")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the delivered rows, each with the ``batch_no`` of its micro-batch."""
        return self._delivered.read()

    def positions(self) -> DataFrame:
        """Return the committed offset of each feed that has delivered rows."""
        return self._positions.read()
