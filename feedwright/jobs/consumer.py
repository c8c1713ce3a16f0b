"""Consumer jobs: deliver records, commit offsets, trim the log and append to it.

Each job leaves its inputs unchanged and writes new tables under the given path. Reruns with the same
path do not duplicate rows: a table is fully overwritten, and an interrupted cycle is resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import byte_length
from feedwright.operators.commits import advance_positions
from feedwright.operators.offsets import append_lines, coalesce_position, trim_committed
from feedwright.operators.spread import lookup_join
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.storage import VersionedFolder, publish

_RANGES_SCHEMA = "feed STRING, start_seq BIGINT, end_seq BIGINT"


def trim_log(log: DataFrame, positions: DataFrame, output_path: str) -> DataFrame:
    """Apply retention: write the uncommitted records as a new log, and return it.

    This rewrites the whole backlog. Use ``segments.SegmentedLog`` for a log that is trimmed often.
    """
    return publish(trim_committed(log, positions), output_path)


def append_to_log(
    log: DataFrame, positions: DataFrame, lines: DataFrame, output_path: str
) -> DataFrame:
    """Write and return a new log with all existing records plus the lines not already in it."""
    return publish(append_lines(log, positions, lines), output_path)


def update_positions(
    positions: DataFrame, commits: DataFrame, output_path: str
) -> DataFrame:
    """Write and return a new positions table that also records each feed's previous position."""
    return publish(advance_positions(positions, commits), output_path)


class ConsumeCycle:
    """A single consumer cycle over all feeds, run as four sequential, checkpointed steps.

    The offset ``ranges`` are persisted first, so a resumed cycle delivers the same records even if
    the log has grown since. Records are ``delivered`` before the ``positions`` are committed, and the
    ``trimmed_log`` is written last. Pass the ``outcome`` to the next cycle, which needs a new path.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ranges = VersionedFolder(spark, f"{path}/ranges", _RANGES_SCHEMA)
        self.delivered = VersionedFolder(
            spark, f"{path}/delivered", TABLE_SCHEMAS["feed_log"]
        )
        self.positions = VersionedFolder(
            spark, f"{path}/positions", TABLE_SCHEMAS["feed_positions"]
        )
        self.trimmed_log = VersionedFolder(
            spark, f"{path}/log", TABLE_SCHEMAS["feed_log"]
        )
        self._dropped = VersionedFolder(
            spark, f"{path}/dropped", "feed STRING, n_trimmed BIGINT"
        )

    def run(self, log: DataFrame, positions: DataFrame) -> DataFrame:
        """Run the remaining steps and return the report."""
        self.fix_ranges(log, positions)
        self.deliver(log)
        self.commit()
        self.trim(log)
        return self.report()

    def fix_ranges(self, log: DataFrame, positions: DataFrame) -> None:
        start_seq = coalesce_position(F.max("committed"))
        self.ranges.write(
            log.select("feed", "seq")
            .unionByName(
                positions.select("feed", "committed"), allowMissingColumns=True
            )
            .groupBy("feed")
            .agg(
                start_seq.alias("start_seq"),
                F.greatest(start_seq, F.max("seq")).alias("end_seq"),
            )
        )

    def deliver(self, log: DataFrame) -> None:
        joined = lookup_join(log, self._after(self.ranges), ["feed"], "inner")
        self.delivered.write(
            joined.filter(
                (F.col("seq") > F.col("start_seq")) & (F.col("seq") <= F.col("end_seq"))
            )
        )

    def commit(self) -> None:
        self._after(self.delivered)
        self.positions.write(
            self.ranges.read().withColumnRenamed("end_seq", "committed")
        )

    def trim(self, log: DataFrame) -> None:
        positions = self._after(self.positions)
        if not self.trimmed_log.finished():
            offsets = lookup_join(
                log.select("feed", "seq"), positions, ["feed"], "inner"
            )
            trim_counts = offsets.groupBy("feed").agg(
                F.count_if(F.col("seq") <= F.col("committed")).alias("n_trimmed")
            )
            self._dropped.write(trim_counts, self._dropped.next_version())
            self.trimmed_log.write(trim_committed(log, positions))

    def outcome(self) -> tuple[DataFrame, DataFrame]:
        """Return the trimmed log and the committed positions produced by this cycle."""
        return self._after(self.trimmed_log), self.positions.read()

    def report(self) -> DataFrame:
        """Return each feed's offset range, delivered record and byte counts, and trimmed row count."""
        delivery_stats = (
            self.delivered.read()
            .groupBy("feed")
            .agg(
                F.count("*").alias("n_delivered"),
                F.sum(byte_length("payload")).alias("n_bytes"),
            )
        )
        trim_counts = self._dropped.read([self._dropped.next_version() - 1])
        feed_stats = (
            self.ranges.read()
            .join(delivery_stats, "feed", "left")
            .join(trim_counts, "feed", "left")
        )
        return feed_stats.fillna(0, ["n_delivered", "n_bytes", "n_trimmed"])

    @staticmethod
    def _after(step: VersionedFolder) -> DataFrame:
        """Read the output of a prerequisite step, raising if it has not finished."""
        if not step.finished():
            raise RuntimeError(f"the step that writes {step.path} has not finished")
        return step.read()
