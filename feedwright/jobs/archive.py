"""Jobs that rewrite the archive. Each makes a single pass and quarantines invalid lines in the same write.

The output is partitioned by ``verdict``: ``verdict=ok`` contains the valid records, and the other
partitions form the quarantine, which preserves each line's raw text in ``json_line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.file_formats import JSON, ORC
from feedwright.functions.clock import DAY_SECONDS, utc_date
from feedwright.functions.text import byte_length
from feedwright.operators.archive import (
    OK,
    heal,
    filter_manifest_lines,
    repair_timestamps,
    get_quarantine_text,
    validate_lines,
)
from feedwright.storage import VersionedFolder, glob_paths, materialize, publish

_VALIDATED_SCHEMA = "file_id BIGINT, line_no BIGINT, feed STRING, timestamp TIMESTAMP, rsvp STRING, json_line STRING, verdict STRING"


def load_archive(lines: DataFrame, output: str) -> DataFrame:
    """Write the archive lines as a typed Parquet table and return it, including quarantined rows."""
    return publish(_validate_archive_lines(lines), output, partition_by=["verdict"])


def repair_archive(lines: DataFrame, output: str) -> DataFrame:
    """Write the archive as new JSON Lines files with corrected timestamps and return it, including quarantined rows."""
    return publish(
        repair_timestamps(_validate_archive_lines(lines)), output, ["verdict"], JSON
    )


def backfill_archive(
    log: DataFrame, lines: DataFrame, manifest: DataFrame, output: str
) -> DataFrame:
    """Backfill the archive from the log, write it as new JSON Lines files, and return all written rows.

    Invalid lines are quarantined, and excess copies of archived records go to ``verdict=surplus``.
    Files not listed in the manifest are ignored.
    """
    validated_df = materialize(
        repair_timestamps(
            _validate_archive_lines(filter_manifest_lines(lines, manifest))
        ).drop("repaired")
    )
    backfilled_df = heal(log, validated_df.filter(F.col("verdict") == OK), manifest)
    output_df = backfilled_df.unionByName(
        validated_df.filter(F.col("verdict") != OK), allowMissingColumns=True
    )
    return publish(output_df, output, ["verdict"], JSON)


class CompactedStore:
    """Archive records compacted into a few large ORC files per UTC day of their corrected timestamps.

    Each compaction writes a new version, and each day is read from the latest version containing it.
    A rerun therefore replaces its days atomically, and readers never see duplicate or partial days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._runs = VersionedFolder(
            spark, path, f"{_VALIDATED_SCHEMA}, day DATE", ORC, ["verdict", "day"]
        )

    def compact(self, lines: DataFrame, manifest: DataFrame) -> None:
        """Compact the records of the files in ``manifest``. ``lines`` must be complete for every day it covers.

        The rebalance hint coalesces small days into one task and splits large ones, so file sizes are close to
        ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
        """
        records_df = repair_timestamps(
            _validate_archive_lines(filter_manifest_lines(lines, manifest))
        ).withColumn("day", utc_date("timestamp"))
        sorted_df = records_df.hint("rebalance", "day").sortWithinPartitions(
            "verdict", "day", "feed", "timestamp"
        )
        self._runs.write(sorted_df, self._runs.next_version())

    def records(self) -> DataFrame:
        latest_dir_by_day = {
            partition_dir.rsplit("/", 1)[1]: partition_dir
            for _, version_dir in sorted(self._runs.finished().items())
            for partition_dir in glob_paths(
                self._spark, version_dir, f"verdict={OK}/day=*"
            )
        }
        stored_df = self._runs.read_folders(latest_dir_by_day.values())
        return stored_df.select(
            "day", "feed", _align_to_partition_date("timestamp", "day"), "rsvp"
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid lines across all compactions."""
        invalid_df = self._runs.read().filter(F.col("verdict") != OK)
        return invalid_df.select(
            "file_id", "line_no", "feed", "verdict", "json_line"
        ).distinct()

    def summary(self) -> DataFrame:
        """Return the record count, size in bytes and time range for each day and feed."""
        return (
            self.records()
            .groupBy("day", "feed")
            .agg(
                F.count("*").alias("n_records"),
                F.sum(byte_length("rsvp")).alias("n_bytes"),
                F.min("timestamp").alias("first_ts"),
                F.max("timestamp").alias("last_ts"),
            )
        )


def _align_to_partition_date(timestamp_col: str, day_col: str) -> Column:
    """Shift a timestamp back to its partition date.

    ORC's hybrid calendar skips ten days in October 1582 and moves timestamps in that gap forward.
    The partition value keeps the correct date.
    """
    offset_days = F.datediff(utc_date(timestamp_col), day_col).cast("long")
    return F.timestamp_micros(
        F.unix_micros(timestamp_col) - offset_days * DAY_SECONDS * 1_000_000
    ).alias(timestamp_col)


def _validate_archive_lines(lines: DataFrame) -> DataFrame:
    return validate_lines(lines).withColumn("json_line", get_quarantine_text())
