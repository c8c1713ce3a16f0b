"""Streaming sinks for files, the console and upsert tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.file_formats import get_file_format
from feedwright.storage import UpsertTable, VersionedFolder
from feedwright.streaming.lifecycle import for_each_batch, start


def to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    file_format: str = "json",
    available_now: bool = False,
    every_seconds: float = 0,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a directory of ``json``, ``orc``, ``csv`` or ``parquet`` files.

    ``every_seconds`` is the processing-time trigger interval; a longer interval produces fewer files.
    """
    format_spec = get_file_format(file_format)
    writer = (
        format_spec.encode(stream)
        .writeStream.format(format_spec.name)
        .options(path=path, **format_spec.options)
    )
    writer = writer.partitionBy(*partition_by).trigger(
        processingTime=f"{int(every_seconds * 1000)} milliseconds"
    )
    return start(stream.sparkSession, writer, path, checkpoint, available_now)


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str = "json"
) -> DataFrame:
    """Read the files that ``to_files`` has committed to ``path``, ignoring those from interrupted batches."""
    return get_file_format(file_format).read(spark, [path], schema)


def to_console(
    stream: DataFrame,
    checkpoint: str,
    num_rows: int = 20,
    truncate: bool = True,
    record: VersionedFolder | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Print the first ``num_rows`` of each micro-batch, and write the full batch to ``record`` if given.

    Spark's built-in console sink collects the whole micro-batch to the driver to print a few rows. This
    sink collects only the rows that it prints.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        if record is not None:
            record.write(batch_df, batch_id)
            batch_df = record.read([batch_id])
        print(f"Batch {batch_id}")
        batch_df.show(num_rows, truncate)

    return for_each_batch(
        stream, print_batch, record and record.path, checkpoint, available_now
    )


def to_table(
    updates: DataFrame, table: UpsertTable, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The table already has this batch, but Spark commits its state store only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(updates, upsert_batch, table.path, checkpoint, available_now)
