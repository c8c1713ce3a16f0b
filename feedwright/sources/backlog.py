"""The ``feed_backlog`` format: a replayable streaming source with backpressure over a sequenced log's backlog.

Tracking one offset per feed would make driver state grow with the number of feeds. Instead, the backlog is
range-partitioned and sorted into a queue of files with a single shuffle, and its *entries*, the distinct
(feed, offset) pairs, are numbered consecutively in that order. The stream offset is a single entry number,
and each task reads only the part of a file that its micro-batch covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.operators.offsets import trim_committed
from feedwright.schemas import TABLE_SCHEMAS, enforce_schema
from feedwright.session import register_modules_by_value
from feedwright.sources.options import FixedSchemaSource
from feedwright.sources.shared_folder import OffsetCheckpoint, SharedFolder
from feedwright.storage import UpsertTable, VersionedFolder, get_qualified_uri

register_modules_by_value(__name__)

FEED_BACKLOG = "feed_backlog"

# Manifest that lists each queued file with its half-open range of entry numbers, [start, end).
_CONTENTS_METADATA_FILE = "_contents"
_COMMITTED_METADATA_FILE = "_committed"
_EMPTY_QUEUE_METADATA = {"n_loads": 0, "n_entries": 0, "files": []}
_ROWS_PER_BATCH = 4_096


class BacklogQueue:
    """File-backed queue at ``path``. It serves a single checkpoint and can be appended to while that stream runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = SharedFolder(get_qualified_uri(spark, path))
        self._loads = VersionedFolder(spark, f"{path}/loads", TABLE_SCHEMAS["feed_log"])
        self._marks = UpsertTable(
            spark, f"{path}/marks", TABLE_SCHEMAS["feed_positions"], ["feed"]
        )
        self._own_files: dict[str, int] = {}

    def top_up(self, log: DataFrame, positions: DataFrame) -> int:
        """Enqueue rows past each feed's committed and already queued offsets, and return the cumulative entry count.

        If a call is interrupted, the next call completes it.
        """
        manifest = self._folder.read_note(
            _CONTENTS_METADATA_FILE, _EMPTY_QUEUE_METADATA
        )
        load_id = manifest["n_loads"]
        n_entries = manifest["n_entries"]
        n_committed = self.free_committed()
        files = [file for file in manifest["files"] if file[-1] > n_committed]
        if load_id:
            all_positions = positions.select("feed", "committed").unionByName(
                self._marks.read(before=load_id)
            )
            positions = all_positions.groupBy("feed").agg(
                F.max("committed").alias("committed")
            )
        # Use the input partition ID as the last range key, so a heavily skewed entry is split across several files.
        backlog = trim_committed(
            enforce_schema(log, TABLE_SCHEMAS["feed_log"]), positions
        ).withColumn("share", F.spark_partition_id())
        sorted_df = backlog.repartitionByRange(
            "feed", "seq", "share"
        ).sortWithinPartitions("feed", "seq")
        owns_files = self._loads.write(sorted_df, load_id)

        load_df = self._loads.read([load_id])
        entry_key = F.struct("feed", "seq")
        prev_max_key = None
        self._marks.upsert(
            load_df.groupBy("feed").agg(F.max("seq").alias("committed")), load_id
        )
        file_stats = load_df.withColumn(
            "file", F.substring_index(F.input_file_name(), "/", -4)
        ).groupBy("file")
        file_stats = file_stats.agg(
            F.min(entry_key).alias("first"),
            F.max(entry_key).alias("last"),
            F.count_distinct(entry_key),
        )
        for name, min_key, max_key, n_file_entries in file_stats.orderBy(
            "first", "last"
        ).collect():
            file_start = n_entries - (min_key == prev_max_key)
            n_entries = file_start + n_file_entries
            prev_max_key = max_key
            files.append([name, file_start, n_entries])
            if owns_files:
                self._own_files[name] = n_entries
        self._folder.write_note(
            _CONTENTS_METADATA_FILE,
            {"n_loads": load_id + 1, "n_entries": n_entries, "files": files},
        )
        return n_entries

    def free_committed(self) -> int:
        """Delete the fully committed files written by this instance, and return the stream's committed offset."""
        n_committed = self._folder.read_note(_COMMITTED_METADATA_FILE, 0)
        for name in [
            name
            for name, file_end in self._own_files.items()
            if file_end <= n_committed
        ]:
            self._folder.system.delete_file(self._folder.path(name))
            del self._own_files[name]
        return n_committed

    def stream(self, max_entries_per_batch: int) -> DataFrame:
        self._spark.dataSource.register(BacklogSource)
        reader = self._spark.readStream.format(FEED_BACKLOG).option(
            "maxEntriesPerBatch", max_entries_per_batch
        )
        return reader.load(self._folder.uri)


class BacklogSource(FixedSchemaSource):
    """Streaming source that reads the ``BacklogQueue`` at ``path``, ordered by feed and then by offset.

    As long as enough entries are queued, every micro-batch, including the first after a restart, contains
    exactly ``maxEntriesPerBatch`` entries with all their rows. The limit can be changed between runs.
    """

    columns = TABLE_SCHEMAS["feed_log"]

    @classmethod
    def name(cls) -> str:
        return FEED_BACKLOG

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        self._limit = self._integer("maxEntriesPerBatch", None, least=1)
        if self._limit is None or "path" not in options:
            raise ValueError(
                f"{FEED_BACKLOG} needs the options 'path' and 'maxEntriesPerBatch'"
            )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        self._refuse_user_schema()
        return _BacklogReader(
            SharedFolder(self.options["path"]), self._limit, to_arrow_schema(schema)
        )


class _BacklogReader(DataSourceStreamReader):
    def __init__(self, folder: SharedFolder, limit: int, schema: pa.Schema) -> None:
        self._folder = folder
        self._limit = limit
        self._schema = schema
        self._bookmark = OffsetCheckpoint(folder, {"next": 0})

    def initialOffset(self) -> dict:
        return self._bookmark.first

    def latestOffset(self) -> dict:
        return {
            "next": min(
                self._bookmark.planned["next"] + self._limit,
                self._contents()["n_entries"],
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._bookmark.move(start, end)
        return [
            InputPartition((name, start["next"] - file_start, end["next"] - file_start))
            for name, file_start, file_end in self._contents()["files"]
            if file_start < end["next"] and file_end > start["next"]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        name, *entry_range = partition.value
        options = {
            "filesystem": self._folder.system,
            "coerce_int96_timestamp_unit": "us",
        }
        with pq.ParquetFile(
            self._folder.path(name), read_dictionary=["feed"], **options
        ) as file:
            start_row, end_row = np.searchsorted(
                _dense_rank_keys(file.read(["feed", "seq"], use_threads=False)),
                entry_range,
            )
            group_bounds = np.cumsum(
                [
                    0,
                    *(
                        file.metadata.row_group(i).num_rows
                        for i in range(file.num_row_groups)
                    ),
                ]
            )
            row_groups = np.flatnonzero(
                (group_bounds[:-1] < end_row) & (group_bounds[1:] > start_row)
            ).tolist()
            row_offset = group_bounds[row_groups[0]]
            for batch in file.iter_batches(
                _ROWS_PER_BATCH, row_groups, use_threads=False
            ):
                if row_offset + batch.num_rows > start_row:
                    yield batch[
                        max(start_row - row_offset, 0) : end_row - row_offset
                    ].cast(self._schema)
                if (row_offset := row_offset + batch.num_rows) >= end_row:
                    return

    def commit(self, end: dict) -> None:
        self._folder.write_note(_COMMITTED_METADATA_FILE, end["next"])

    def _contents(self) -> dict:
        return self._folder.read_note(_CONTENTS_METADATA_FILE, _EMPTY_QUEUE_METADATA)


def _dense_rank_keys(keys: pa.Table) -> np.ndarray:
    """Return the zero-based dense rank of each row's (feed, seq) key. The input must be sorted by that key."""
    feeds = keys["feed"].combine_chunks().indices
    offsets = keys["seq"].combine_chunks()
    is_new_key = pc.or_(
        pc.not_equal(feeds[1:], feeds[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
    )
    return np.concatenate([[0], np.cumsum(is_new_key)])
