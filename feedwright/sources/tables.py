"""Batch and streaming readers for Parquet tables with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedwright.schemas import TABLE_SCHEMAS, enforce_schema, reject_user_schema
from feedwright.storage import get_file_system


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, raising an error if a column is missing or has the wrong type."""
    return enforce_schema(
        spark.read.parquet(get_table_path(data_dir, table_name)),
        TABLE_SCHEMAS[table_name],
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions.

    Use this before expensive per-row work. Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism)
    )


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    *,
    max_files_per_batch: int | None = None,
    schema: object = None,
) -> DataFrame:
    """Stream the Parquet file or directory at ``path`` using the schema of ``table_name``.

    The schema is fixed, so a user-specified ``schema`` is rejected. Existing files are validated
    up front, since Spark would read a missing column as nulls.
    """
    reject_user_schema(schema)
    _validate_stored_schema(spark, path, TABLE_SCHEMAS[table_name])
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(_to_streaming_path(spark, path))


def _validate_stored_schema(spark: SparkSession, path: str, schema: str) -> None:
    try:
        enforce_schema(spark.read.parquet(path), schema)
    except AnalysisException as exc:
        is_empty_dir = exc.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty_dir:
            raise


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to an exact-match glob, since Spark only streams directories and globs."""
    fs, hadoop_path = get_file_system(spark, path)
    if fs.isFile(hadoop_path):
        return f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return path
