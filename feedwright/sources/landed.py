"""Stream feed lines from text files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.clock import ingest_timestamp
from feedwright.functions.text import decode_utf8


def read_landing_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream one ``(timestamp, rsvp)`` row per line, using the micro-batch time truncated to the second.

    This is the replayable way to ingest a feed: each file is read once, even across restarts, and large
    files are split across tasks. Lines end with LF, CR or CRLF, and malformed UTF-8 is replaced.
    Files must appear atomically, for example by being moved into the directory.
    """
    reader = spark.readStream
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.text(path).select(
        ingest_timestamp().alias("timestamp"), decode_utf8(F.col("value")).alias("rsvp")
    )
