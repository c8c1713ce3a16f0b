"""Consume a segmented log in bounded cycles, each reading only the files with each feed's next pending records.

A cycle plans one offset range per feed using only the index, delivers those records, commits the end offsets
and trims the log. A lagging consumer therefore neither processes its whole backlog at once nor rewrites it,
and a high-volume feed does not starve the low-volume ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.segments import SegmentedLog
from feedwright.operators import offsets
from feedwright.operators.scan import with_running_aggregates, sum_before
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.storage import (
    UpsertTable,
    VersionedFolder,
    create_empty_table,
    materialize,
)

_POSITIONS_SCHEMA = TABLE_SCHEMAS["feed_positions"]


class SegmentConsumer:
    """Delivers the backlog of ``store`` to ``path`` exactly once. It trims the store, so it must be the only consumer.

    A cycle reads each feed's segments in order until it reaches ``rows_per_feed`` rows. Segments are never split,
    so it may exceed the limit by less than one segment. The ranges are persisted first, so a rerun after a crash
    delivers the same ranges. A late record at or below an already delivered offset is trimmed without delivery.
    """

    def __init__(
        self, spark: SparkSession, store: SegmentedLog, path: str, rows_per_feed: int
    ) -> None:
        if rows_per_feed < 1:
            raise ValueError(f"rows_per_feed must be at least 1, got {rows_per_feed}")
        self._spark = spark
        self._store = store
        self._rows_per_feed = rows_per_feed
        self._ranges = VersionedFolder(
            spark, f"{path}/ranges", "feed STRING, start_seq BIGINT, end_seq BIGINT"
        )
        self._delivered = VersionedFolder(
            spark, f"{path}/delivered", TABLE_SCHEMAS["feed_log"]
        )
        # Version n holds the starting positions of cycle n.
        self._positions = UpsertTable(
            spark, f"{path}/positions", _POSITIONS_SCHEMA, ["feed"]
        )

    def run(self, start: DataFrame | None = None, max_cycles: int | None = None) -> int:
        """Run until the backlog is empty or ``max_cycles`` is reached, and return the number of cycles run.

        Only the first run uses the positions in ``start``; later runs resume from the last commit.
        """
        self._positions.upsert(
            (
                create_empty_table(self._spark, _POSITIONS_SCHEMA)
                if start is None
                else start
            ),
            0,
        )
        first_cycle = self._positions.next_version() - 1
        n_cycles = 0
        while (max_cycles is None or n_cycles < max_cycles) and self._plan(
            first_cycle + n_cycles
        ):
            self._deliver_and_commit(first_cycle + n_cycles)
            n_cycles += 1
            self._store.retain(self._positions.read(before=first_cycle + n_cycles + 1))
        if n_cycles == 0:
            # The previous run may have stopped after committing but before trimming.
            self._store.retain(self.positions())
        return n_cycles

    def read(self) -> DataFrame:
        """Return the delivered records with their zero-based ``cycle_no``."""
        folders = self._delivered.finished().values()
        return self._delivered.read_folders(folders).withColumnRenamed(
            "version", "cycle_no"
        )

    def positions(self) -> DataFrame:
        """Return ``feed`` and ``committed`` as of the last commit."""
        return self._positions.read()

    def latest_offsets(self) -> DataFrame:
        """Return each feed's high-water mark, even if all its records are trimmed. Reads no log data files."""
        end_offsets = self._store.index().select("feed", F.col("last_seq").alias("seq"))
        return offsets.get_latest_offsets(end_offsets, self.positions())

    def _plan(self, cycle_no: int) -> bool:
        """Persist the cycle's offset ranges unless they already exist. Return False if no records are pending."""
        if self._ranges.finished([cycle_no]):
            return True
        pending = get_pending_segments(
            self._store, self._positions.read(before=cycle_no + 1)
        )
        if pending.isEmpty():
            return False
        cumulative = with_running_aggregates(
            pending, ["feed"], ["last_seq"], n_ahead=sum_before("n_rows")
        )
        selected_by_feed = cumulative.filter(
            F.col("n_ahead") < self._rows_per_feed
        ).groupBy("feed")
        ranges = selected_by_feed.agg(
            F.min("committed").alias("start_seq"), F.max("last_seq").alias("end_seq")
        )
        return self._ranges.write(ranges, cycle_no)

    def _deliver_and_commit(self, cycle_no: int) -> None:
        ranges = materialize(self._ranges.read([cycle_no]))
        if not self._delivered.finished([cycle_no]):
            self._delivered.write(self._store.read_range_per_feed(ranges), cycle_no)
        self._positions.upsert(
            ranges.withColumnRenamed("end_seq", "committed"), cycle_no + 1
        )


def get_pending_segments(store: SegmentedLog, positions: DataFrame) -> DataFrame:
    """Return ``feed, committed, last_seq, n_rows`` for each segment that contains uncommitted records."""
    segments = store.segments().select("feed", "last_seq", "n_rows")
    return offsets.with_position(segments, positions).filter(
        F.col("last_seq") > F.col("committed")
    )
