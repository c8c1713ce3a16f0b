"""Replay a stored table as a stream of micro-batches, to backfill a streaming job from history."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.schemas import TABLE_SCHEMAS
from feedwright.sources.tables import read_table, stream_table, get_table_path
from feedwright.storage import get_file_system, escape_glob, make_scratch_path

_MIN_FILE_BYTES = 256 << 10
_MAX_FILE_BYTES = 128 << 20
_MAX_FILES_PER_CORE = 4


def replay_table(
    spark: SparkSession, data_dir: str, table: str, min_batches: int = 3
) -> DataFrame:
    """Stream all rows of a table, unchanged, in ``min_batches`` or more micro-batches of bounded size.

    Files are streamed in place, in no particular order. A table with fewer than ``min_batches`` files
    is first repartitioned into a scratch directory.
    """
    path = get_table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < min_batches:
        n_files = min_batches * _choose_file_count(
            spark, _get_size_bytes(spark, path) / min_batches
        )
        path = make_scratch_path(spark, f"replay-{table}")
        df.repartition(n_files).write.parquet(path)
    files_per_batch = min(
        n_files // min_batches,
        _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return stream_table(spark, path, table, max_files_per_batch=files_per_batch)


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_by: Sequence[str],
    min_batches: int = 3,
) -> Iterator[DataFrame]:
    """Replay a table one ``order_by`` range at a time (ascending, nulls last), yielding the stream for each.

    Drain the stream with ``available_now`` before advancing, so that each range is exactly one micro-batch.
    Ranges are written once as numbered partition directories, then moved into the source directory while the
    query is idle. Ordering therefore does not rely on file modification times, and also holds on object stores.
    """
    n_bytes = _get_size_bytes(spark, get_table_path(data_dir, table))
    staging_path = make_scratch_path(spark, f"replay-{table}")
    max_batch_bytes = (
        _MAX_FILE_BYTES * _MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    n_batches = max(min_batches, math.ceil(n_bytes / max_batch_bytes))
    files_per_batch = _choose_file_count(spark, n_bytes / n_batches)
    partitioned_df = _repartition_by_range(
        read_table(spark, data_dir, table), n_batches * files_per_batch, order_by
    )
    partitioned_df.withColumn(
        "_range", F.floor(F.spark_partition_id() / files_per_batch)
    ).write.partitionBy("_range").parquet(staging_path)

    fs, source_dir = get_file_system(spark, f"{staging_path}/released")
    fs.mkdirs(source_dir)
    stream = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    stream = stream.parquet(escape_glob(source_dir.toString()))
    for range_id in range(n_batches):
        range_dir = source_dir.getParent().suffix(f"/_range={range_id}")
        if fs.exists(range_dir) and not fs.rename(
            range_dir, source_dir.suffix(f"/{range_id}")
        ):
            raise OSError(f"could not release {range_dir.toString()}")
        yield stream


def _get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _choose_file_count(spark: SparkSession, n_bytes: float) -> int:
    """Return a file count that uses the available cores while avoiding small or oversized files."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _MIN_FILE_BYTES)
    )
    return max(target_parallelism, math.ceil(n_bytes / _MAX_FILE_BYTES), 1)


def _repartition_by_range(
    df: DataFrame, n_partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition evenly by ``order_by``, splitting large groups of duplicate keys to avoid skew.

    Ties are broken by a row's position in its input split, which is stable across task retries.
    """
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(
        n_partitions, *(F.asc_nulls_last(name) for name in order_by), "_place"
    ).drop("_place")
