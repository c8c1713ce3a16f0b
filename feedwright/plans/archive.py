"""Queries over the archive of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.archive import (
    CompactedStore,
    backfill_archive,
    load_archive,
    repair_archive,
)
from feedwright.operators import archive
from feedwright.sources.tables import ensure_min_partitions, read_table, read_tables
from feedwright.storage import make_scratch_path


def archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line as a typed record, or with the reason it was quarantined."""
    archive_df = load_archive(
        _lines(spark, data_dir), make_scratch_path(spark, "archive")
    )
    return archive_df.select("file_id", "line_no", "verdict", "timestamp", "rsvp")


def archive_timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive with its January 1970 timestamps corrected, and return the valid records."""
    repaired_df = repair_archive(
        _lines(spark, data_dir), make_scratch_path(spark, "repaired")
    )
    return repaired_df.filter(F.col("verdict") == archive.OK).select(
        "file_id", "line_no", "timestamp", "rsvp", "repaired"
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as complete, orphaned by a failed attempt, or listed in the manifest but missing."""
    return archive.audit_files(
        *read_tables(spark, data_dir, "archive_lines", "archive_manifest")
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files in the manifest into ORC by day, and summarise the store by day and feed."""
    store = CompactedStore(spark, make_scratch_path(spark, "compacted"))
    store.compact(
        _lines(spark, data_dir), read_table(spark, data_dir, "archive_manifest")
    )
    return store.summary()


def archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log records that are missing from the archive or duplicated in it."""
    log_df, manifest_df = read_tables(spark, data_dir, "feed_log", "archive_manifest")
    return archive.reconcile_archive(log_df, _lines(spark, data_dir), manifest_df)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing archive records from the log, and exclude excess duplicates."""
    log_df, manifest_df = read_tables(spark, data_dir, "feed_log", "archive_manifest")
    backfilled_df = backfill_archive(
        log_df, _lines(spark, data_dir), manifest_df, make_scratch_path(spark, "healed")
    )
    return backfilled_df.filter(F.col("verdict") == archive.OK).select(
        "feed", "timestamp", "rsvp", "restored"
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "archive_lines"))
