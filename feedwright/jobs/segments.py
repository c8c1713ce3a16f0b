"""Segmented log storage that uses file pruning for range reads and retention.

A *segment* is the rows of one feed within 256 consecutive offsets. Segments are range-partitioned by feed and
segment number into evenly sized Parquet files: a large feed spans several files with consecutive offset
ranges, while small feeds share a file. An index table records the offset and arrival time bounds of each
segment in each file. Reads and retention join against this index, and only the names of the selected files
are collected to the driver.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import byte_length
from feedwright.operators import offsets
from feedwright.operators.scan import max_before, with_running_aggregates
from feedwright.operators.spread import lookup_join
from feedwright.schemas import TABLE_SCHEMAS, enforce_schema
from feedwright.session import default_settings
from feedwright.storage import (
    PARQUET_SETTINGS,
    VersionedFolder,
    create_empty_table,
    get_file_system,
    glob_paths,
    escape_glob,
    materialize,
)

SEGMENT_BITS = 8
TARGET_FILE_BYTES = 128 << 20

_LOG_SCHEMA = TABLE_SCHEMAS["feed_log"]
_SEGMENT_KEYS = ["feed", "segment_no"]
_INDEX_SCHEMA = (
    "file STRING, feed STRING, segment_no BIGINT, first_seq BIGINT, last_seq BIGINT, n_rows BIGINT, n_bytes BIGINT, "
    "first_ts TIMESTAMP, last_ts TIMESTAMP"
)
_ROW_OVERHEAD_BYTES = 32
_MIN_FILE_BYTES = 64 << 10
_FILES_PER_CORE = 3
# Low bits of an index version, used for non-streaming changes. The higher bits count the appended micro-batches.
_CHANGE_BITS = 32


class SegmentedLog:
    """A log stored under ``path`` as data ``files`` and a versioned ``index``. Supports one writer at a time.

    Files are immutable, and each change writes its data files before publishing a new index version. An
    interrupted change therefore leaves the log unchanged and is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        self._spark = spark
        self._files = f"{path}/files"
        self._file_bytes = target_file_bytes
        self._index = VersionedFolder(spark, f"{path}/index", _INDEX_SCHEMA)
        self._own_folders: set[str] = set()
        self._version: int | None = None

    def index(self) -> DataFrame:
        """Return the current index, with one row per (file, segment) pair."""
        return self._index.read([self._latest()])

    def segments(self) -> DataFrame:
        """Return ``first_seq, last_seq, n_rows`` and ``last_ts`` for each segment, aggregated across files."""
        aggs = {
            "first_seq": F.min,
            "last_seq": F.max,
            "n_rows": F.sum,
            "last_ts": F.max,
        }
        return (
            self.index()
            .groupBy(*_SEGMENT_KEYS)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        )

    def append(self, log: DataFrame, batch_id: int | None = None) -> None:
        """Append all rows of ``log`` unchanged, in new files.

        Streaming callers pass each micro-batch's zero-based ``batch_id``. Replaying a batch is a no-op,
        even if its rows have since been trimmed, and skipping a batch raises an error.
        """
        latest_version = self._latest()
        version = (
            latest_version + 1 if batch_id is None else batch_id + 1 << _CHANGE_BITS
        )
        if version > _next_batch_version(latest_version):
            raise ValueError(f"the log lacks a micro-batch before number {batch_id}")
        if version > latest_version:
            self._publish(
                self.index().unionByName(self._write(enforce_schema(log, _LOG_SCHEMA))),
                version,
            )

    def adopt(self, table_path: str) -> None:
        """Register the files of an existing Parquet table in place, without reading their payloads.

        This suits a log whose files are already clustered by time or offset. Adopted files are never modified,
        compacted or deleted, and must exist while the index references them. Each file must physically contain
        all log columns. Files already in the index are skipped, but those dropped by retention would be re-added.
        """
        files = set(
            self._spark.read.schema(_LOG_SCHEMA)
            .parquet(escape_glob(table_path))
            .inputFiles()
        )
        indexed_paths = set(map(self._location, _collect_file_names(self.index())))
        if new_files := sorted(
            file for file in files if self._location(file) not in indexed_paths
        ):
            enforce_schema(
                self._spark.read.parquet(escape_glob(self._location(new_files[0]))),
                _LOG_SCHEMA,
            )
            entries = _build_index_entries(
                self._read_files(new_files), F.col("_metadata.file_path")
            )
            self._publish(
                self.index().unionByName(entries, allowMissingColumns=True),
                self._latest() + 1,
            )

    def read(self) -> DataFrame:
        return self._read_files(_collect_file_names(self.index()))

    def read_range(self, feed: str, start: int | None, end: int) -> DataFrame:
        """Return one feed's rows with offsets in ``(start, end]``, reading only the overlapping files."""
        start = offsets.INITIAL_POSITION if start is None else start
        overlaps = (
            (F.col("feed") == feed)
            & (F.col("last_seq") > start)
            & (F.col("first_seq") <= end)
        )
        rows = self._read_files(
            _collect_file_names(self.index().filter(overlaps)) if start < end else []
        )
        return offsets.read_range(rows.filter(F.col("feed") == feed), start, end)

    def read_ranges(self, requests: DataFrame) -> DataFrame:
        """Apply ``offsets.read_ranges`` to any number of requests, reading only the overlapping files."""
        return offsets.read_ranges(
            self._read_files(
                _collect_file_names(_find_overlapping_entries(self.index(), requests))
            ),
            requests,
        )

    def read_range_per_feed(self, ranges: DataFrame) -> DataFrame:
        """Return the rows in each feed's single range ``(start_seq, end_seq]``, reading only the overlapping files.

        Unlike ``read_ranges``, this uses a lookup join, so no records are shuffled if the ranges can be broadcast.
        """
        ranges = materialize(ranges)
        start = offsets.coalesce_position("start_seq")
        end = F.col("end_seq")
        entries = lookup_join(self.index(), ranges, ["feed"], "inner")
        overlapping = entries.filter(
            (F.col("last_seq") > start) & (F.col("first_seq") <= end) & (start < end)
        )
        rows = self._read_files(_collect_file_names(overlapping))
        in_range = (F.col("seq") > start) & (F.col("seq") <= end)
        return (
            lookup_join(rows, ranges, ["feed"], "inner")
            .filter(in_range)
            .select(*rows.columns)
        )

    def read_period(
        self, since: datetime, until: datetime, feed: str | None = None
    ) -> DataFrame:
        """Return the rows that arrived in ``[since, until)``, for one feed or all. Null timestamps are excluded.

        Timestamps need not increase with offsets. A file is read only if one of its segments has a time
        range that overlaps the period, or has no timestamps in the index.
        """
        feed_filter = F.lit(True) if feed is None else F.col("feed") == feed
        overlaps = F.coalesce(
            (F.col("last_ts") >= since) & (F.col("first_ts") < until), F.lit(True)
        )
        rows = self._read_files(
            _collect_file_names(self.index().filter(feed_filter & overlaps))
            if since < until
            else []
        )
        return rows.filter(feed_filter & (F.col("ts") >= since) & (F.col("ts") < until))

    def retain(self, positions: DataFrame, free: bool = True) -> DataFrame:
        """Remove the rows at or below each feed's position, and return a report on every pre-existing segment.

        Fully committed files are dropped without being read, and files with no committed rows are untouched. Only
        partially committed files are rewritten. Pass ``free=False`` while other readers may still use the old files.
        """
        old_index = self.index()
        file_flags = (
            offsets.with_position(old_index, positions)
            .groupBy("file")
            .agg(
                F.bool_or(F.col("first_seq") <= F.col("committed")).alias(
                    "has_committed"
                ),
                F.bool_or(F.col("last_seq") > F.col("committed")).alias("has_backlog"),
            )
        )
        affected_files = materialize(file_flags.filter("has_committed"))
        if not affected_files.isEmpty():
            new_index = lookup_join(old_index, affected_files, ["file"], "left_anti")
            if files_to_rewrite := _collect_file_names(
                affected_files.filter("has_backlog")
            ):
                new_index = new_index.unionByName(
                    self._write(
                        offsets.trim_committed(
                            self._read_files(files_to_rewrite), positions
                        )
                    )
                )
            self._publish(new_index, self._latest() + 1)
        if free:
            self.free()
        return _diff_segments(old_index, self.index())

    def expire(self, cutoff: datetime, free: bool = True) -> DataFrame:
        """Remove each feed's leading segments whose latest arrival time is before ``cutoff``, committed or not.

        This bounds the log size when its consumer has stalled. Expiry is determined from the index alone. The first
        segment that is newer or has no timestamps is kept along with all later ones, so no offset gap is created.
        Returns the same report as ``retain``.
        """
        is_expired = F.coalesce(F.col("last_ts") < cutoff, F.lit(False))
        trim_seq = F.coalesce(
            F.min(F.when(~is_expired, F.col("first_seq"))) - 1, F.max("last_seq")
        )
        return self.retain(
            materialize(
                self.segments().groupBy("feed").agg(trim_seq.alias("committed"))
            ),
            free,
        )

    def compact(self, free: bool = True) -> int:
        """Compact the files smaller than half the target size, and return the number of files merged.

        Frequent appends create many small files, each with a few rows from many feeds. Rows are unchanged, and
        other files are not read. Pass ``free=False`` while other readers may still use the old files.
        """
        old_index = self.index()
        file_sizes = old_index.groupBy("file").agg(F.sum("n_bytes").alias("n_bytes"))
        small_files = materialize(
            file_sizes.filter(2 * F.col("n_bytes") < self._file_bytes).select("file")
        )
        if len(file_names := _collect_file_names(small_files)) > 1:
            new_entries = self._write(self._read_files(file_names), files_per_core=0)
            self._publish(
                lookup_join(old_index, small_files, ["file"], "left_anti").unionByName(
                    new_entries
                ),
                self._latest() + 1,
            )
        if free:
            self.free()
        return len(file_names) if len(file_names) > 1 else 0

    def free(self) -> list[str]:
        """Delete the unreferenced files written by this instance, and return the paths of other unreferenced files.

        Those are orphans from earlier runs. They are never read again, so a storage lifecycle policy may remove them.
        """
        referenced_files = set(_collect_file_names(self.index()))
        orphan_paths = []
        for folder in self._own_folders - {
            name.partition("/")[0] for name in referenced_files
        }:
            fs, hadoop_path = get_file_system(self._spark, f"{self._files}/{folder}")
            fs.delete(hadoop_path, True)
            self._own_folders.remove(folder)
        for path in glob_paths(self._spark, self._files, "*/part-*"):
            folder, name = path.split("/")[-2:]
            if f"{folder}/{name}" in referenced_files:
                continue
            if folder in self._own_folders:
                fs, hadoop_path = get_file_system(self._spark, path)
                fs.delete(hadoop_path, False)
            else:
                orphan_paths.append(path)
        return orphan_paths

    def _latest(self) -> int:
        """Return the latest index version.

        Only the first call lists all versions; later calls check just the two possible successors.
        """
        if self._version is None:
            self._version = self._index.next_version() - 1
        while newer_versions := self._index.finished(
            [self._version + 1, _next_batch_version(self._version)]
        ):
            self._version = max(newer_versions)
        return self._version

    def _write(
        self, log: DataFrame, files_per_core: int = _FILES_PER_CORE
    ) -> DataFrame:
        """Write rows to a new folder, and return index entries built by reading the files back.

        A segment stays in one file unless it exceeds the target file size, in which case it is split by input partition.
        """
        rows = _with_segment_no(log)
        row_bytes = byte_length("payload") + _ROW_OVERHEAD_BYTES
        size_aggs = F.sum(row_bytes).alias("n_bytes"), F.avg(row_bytes).alias(
            "row_bytes"
        )
        segment_sizes = materialize(rows.groupBy(*_SEGMENT_KEYS).agg(*size_aggs))
        total_bytes, max_segment_bytes = segment_sizes.agg(
            F.sum("n_bytes"), F.max("n_bytes")
        ).first()
        if total_bytes is None:
            return create_empty_table(self._spark, _INDEX_SCHEMA)
        partition_cols = list(_SEGMENT_KEYS)
        if max_segment_bytes > self._file_bytes:
            rows = lookup_join(
                rows,
                segment_sizes.filter(F.col("n_bytes") > self._file_bytes),
                _SEGMENT_KEYS,
            )
            rows = rows.withColumn(
                "share", F.when(F.col("n_bytes").isNotNull(), F.spark_partition_id())
            )
            partition_cols.append("share")
        min_partitions = min(
            files_per_core * self._spark.sparkContext.defaultParallelism,
            total_bytes // _MIN_FILE_BYTES,
        )
        partitioned = rows.repartitionByRange(
            max(math.ceil(total_bytes / self._file_bytes), min_partitions),
            *partition_cols,
        )
        self._own_folders.add(folder := uuid.uuid4().hex)
        with default_settings(self._spark, PARQUET_SETTINGS):
            partitioned.select(*log.columns).sortWithinPartitions(
                "feed", "seq"
            ).write.parquet(f"{self._files}/{folder}")
        entries = _build_index_entries(
            self._read_files([folder]),
            F.concat(F.lit(f"{folder}/"), "_metadata.file_name"),
        )
        entry_bytes = F.ceil(F.col("n_rows") * F.col("row_bytes")).alias("n_bytes")
        return entries.join(segment_sizes, _SEGMENT_KEYS, "left").select(
            *entries.columns, entry_bytes
        )

    def _publish(self, index: DataFrame, version: int) -> None:
        """Write a new index version, sorted by feed so that index lookups also benefit from data skipping."""
        self._index.write(
            index.repartitionByRange(*_SEGMENT_KEYS).sortWithinPartitions(
                *_SEGMENT_KEYS
            ),
            version,
        )

    def _read_files(self, names: list[str]) -> DataFrame:
        if not names:
            return create_empty_table(self._spark, _LOG_SCHEMA)
        return self._spark.read.schema(_LOG_SCHEMA).parquet(
            *(escape_glob(self._location(name)) for name in names)
        )

    def _location(self, name: str) -> str:
        """Resolve an indexed file name to a path. Adopted files are indexed by URI, others relative to ``files``."""
        return (
            unquote(name.replace(":///", ":/", 1))
            if ":" in name
            else f"{self._files}/{name}"
        )


def _next_batch_version(version: int) -> int:
    return (max(version, 0) >> _CHANGE_BITS) + 1 << _CHANGE_BITS


def _build_index_entries(log: DataFrame, file_col: Column) -> DataFrame:
    return (
        _with_segment_no(log.withColumn("file", file_col))
        .groupBy("file", *_SEGMENT_KEYS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _with_segment_no(log: DataFrame) -> DataFrame:
    return log.withColumn("segment_no", F.shiftright("seq", SEGMENT_BITS))


def _collect_file_names(entries: DataFrame) -> list[str]:
    return sorted(name for (name,) in entries.select("file").distinct().collect())


def _find_overlapping_entries(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the index entries whose offsets overlap any request, using a sweep line instead of a range join.

    Entries (by last offset) and requests (by start offset) are sorted together. An entry overlaps if the
    maximum end offset of the preceding requests is at least its first offset.
    """
    ranges = requests.withColumn("at", offsets.coalesce_position("start_seq")).filter(
        F.col("end_seq") > F.col("at")
    )
    max_ends = ranges.groupBy("feed", "at").agg(F.max("end_seq").alias("end_seq"))
    sweep_points = index.withColumn("at", F.col("last_seq")).unionByName(
        max_ends, allowMissingColumns=True
    )
    with_max_end = with_running_aggregates(
        sweep_points, ["feed"], ["at", "file"], reach=max_before("end_seq")
    )
    return with_max_end.filter(F.col("reach") >= F.col("first_seq"))


def _diff_segments(old_index: DataFrame, new_index: DataFrame) -> DataFrame:
    combined = old_index.select(
        *_SEGMENT_KEYS, F.col("n_rows").alias("n_before")
    ).unionByName(new_index, allowMissingColumns=True)
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
    n_removed = F.sum("n_before") - n_rows
    return combined.groupBy(*_SEGMENT_KEYS).agg(
        F.when(n_rows == 0, "dropped")
        .when(n_removed == 0, "kept")
        .otherwise("cut")
        .alias("action"),
        n_removed.alias("n_removed"),
        n_rows.alias("n_rows"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
