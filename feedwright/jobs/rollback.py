"""Roll back all feeds to a point in time, for example after a bad consumer release."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.offsets import INITIAL_POSITION
from feedwright.operators.spread import lookup_join
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.storage import VersionedFolder, write_once


class Rollback:
    """Restores each feed's position as of a cutoff, and removes archive files listed after it from the manifest.

    The inputs are not modified. The rollback plan is persisted first, as ``ranges`` and ``withdrawn_files``.
    Those files' lines are backed up to ``withdrawn_lines`` before the new ``manifest`` excludes them. The
    ``positions`` are written last, so no consumer replays records that are still in the manifest. Each step
    is written only once: rerun the job with the same path to resume it.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff: datetime) -> None:
        self._spark = spark
        self._path = path
        self._cutoff = F.lit(cutoff)
        self.ranges = VersionedFolder(
            spark, f"{path}/ranges", "feed STRING, from_seq BIGINT, to_seq BIGINT"
        )
        self.withdrawn_files = VersionedFolder(
            spark, f"{path}/withdrawn_files", TABLE_SCHEMAS["archive_manifest"]
        )
        self.withdrawn_lines = VersionedFolder(
            spark, f"{path}/withdrawn_lines", TABLE_SCHEMAS["archive_lines"]
        )
        self.manifest = VersionedFolder(
            spark, f"{path}/manifest", TABLE_SCHEMAS["archive_manifest"]
        )
        self.positions = VersionedFolder(
            spark, f"{path}/positions", TABLE_SCHEMAS["feed_positions"]
        )

    def run(
        self, commits: DataFrame, manifest: DataFrame, archive_lines: DataFrame
    ) -> None:
        """Run the remaining steps. Commits with a null timestamp are rolled back; files with one are kept."""
        saved_cutoff = write_once(
            self._spark.range(1).select(self._cutoff.alias("cutoff")),
            f"{self._path}/cutoff",
        )
        if saved_cutoff.filter(F.col("cutoff") == self._cutoff).isEmpty():
            raise ValueError(f"{self._path} holds a rollback to another time")
        self.ranges.write(self._ranges(commits, manifest))
        self.withdrawn_files.write(
            manifest.filter(F.col("listed_at") > self._cutoff).dropDuplicates(
                ["file_id"]
            )
        )
        withdrawn_ids = self.withdrawn_files.read().select("file_id")
        self.withdrawn_lines.write(
            lookup_join(archive_lines, withdrawn_ids, ["file_id"], "left_semi")
        )
        self.manifest.write(
            lookup_join(manifest, withdrawn_ids, ["file_id"], "left_anti")
        )
        self.positions.write(
            self.ranges.read().withColumnRenamed("to_seq", "committed")
        )

    def replayable(self, log: DataFrame) -> DataFrame:
        """Return the previously committed rows of ``log`` that must be replayed after the rollback."""
        joined = lookup_join(
            log, self.ranges.read().filter("from_seq > to_seq"), ["feed"], "inner"
        )
        return joined.filter("seq > to_seq AND seq <= from_seq").select(*log.columns)

    def report(self, log: DataFrame) -> DataFrame:
        """Return each feed's old and new position and its counts of withdrawn files and lines.

        Also counts how many of the rolled-back offsets are present in ``log`` and how many are missing.
        """
        line_counts = (
            self.withdrawn_lines.read()
            .groupBy("file_id")
            .agg(F.count_distinct("line_no").alias("n_lines"))
        )
        files_by_feed = (
            self.withdrawn_files.read()
            .join(line_counts, "file_id", "left")
            .groupBy("feed")
        )
        file_stats = files_by_feed.agg(
            F.count("*").alias("n_files"), F.sum("n_lines").alias("n_lines")
        )
        offsets_by_feed = self.replayable(log.select("feed", "seq")).groupBy("feed")
        replay_counts = offsets_by_feed.agg(
            F.count_distinct("seq").alias("n_replayable")
        )
        feed_stats = (
            self.ranges.read()
            .join(file_stats, "feed", "left")
            .join(replay_counts, "feed", "left")
            .fillna(0)
        )
        return feed_stats.withColumn(
            "n_missing",
            F.try_subtract(F.col("from_seq") - F.col("n_replayable"), "to_seq"),
        )

    def _ranges(self, commits: DataFrame, manifest: DataFrame) -> DataFrame:
        def max_position(seq: Column) -> Column:
            return F.greatest(F.max(seq), F.lit(INITIAL_POSITION))

        seq_until_cutoff = F.when(F.col("committed_at") <= self._cutoff, F.col("seq"))
        by_feed = commits.unionByName(
            manifest.select("feed"), allowMissingColumns=True
        ).groupBy("feed")
        return by_feed.agg(
            max_position(F.col("seq")).alias("from_seq"),
            max_position(seq_until_cutoff).alias("to_seq"),
        )
