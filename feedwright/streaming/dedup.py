"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.text import fingerprint, is_keep_alive
from feedwright.schemas import TABLE_SCHEMAS
from feedwright.session import register_modules_by_value
from feedwright.streaming.sinks import read_files, to_files

register_modules_by_value(__name__)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], remember: str | None = None
) -> DataFrame:
    """Keep the first row for each key, across micro-batches and restarts.

    Keys stay in state indefinitely, or for at least the processing-time interval ``remember``, such as
    ``"7 days"``, which bounds the state without treating any row as late. Spark's streaming
    ``dropDuplicates`` shuffles all rows with the same key to one task, so each Arrow batch is
    deduplicated before the shuffle. Only the key columns are sent to Python for that step.
    """
    prefiltered_df = stream_df.filter(
        F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()(F.struct(*keys))
    )
    if remember is None:
        return prefiltered_df.dropDuplicates(list(keys))
    watermarked_df = prefiltered_df.withColumn(
        "_seen_at", F.current_timestamp()
    ).withWatermark("_seen_at", remember)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_seen_at")


class FirstDeliveries:
    """Appends lines to a directory, dropping keep-alives and deduplicating by feed and text.

    The state stores a hash of each line rather than its full text.
    """

    def __init__(
        self, spark: SparkSession, path: str, remember: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._remember = remember

    def start(
        self, lines_df: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        hashed_df = lines_df.filter(~is_keep_alive("rsvp")).withColumn(
            "_text", fingerprint("rsvp")
        )
        deduplicated_df = deduplicate_stream(
            hashed_df, ["feed", "_text"], self._remember
        ).drop("_text")
        return to_files(
            deduplicated_df, self._path, checkpoint, "parquet", available_now
        )

    def read(self) -> DataFrame:
        return read_files(
            self._spark, self._path, TABLE_SCHEMAS["feed_lines"], "parquet"
        )


def _is_first_in_batch(keys: pa.Array) -> pa.Array:
    indexed_keys = pa.Table.from_struct_array(keys).append_column(
        "_row", pa.array(np.arange(len(keys)))
    )
    first_indices = indexed_keys.group_by(keys.type.names, use_threads=False).aggregate(
        [("_row", "min")]
    )["_row_min"]
    return pa.array(np.isin(np.arange(len(keys)), first_indices.to_numpy()))
