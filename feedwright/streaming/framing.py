"""Reassemble a stream of raw chunks, which may arrive out of order, into lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)

from feedwright.functions.line_bytes import split_chunk_into_lines
from feedwright.functions.text import decode_utf8
from feedwright.session import register_modules_by_value
from feedwright.streaming.sinks import read_files, to_files

register_modules_by_value(__name__)

_CURSOR_SCHEMA = "next_chunk_no BIGINT, next_line_no BIGINT, tail BINARY, after_cr BOOLEAN, n_early BIGINT, n_parts BIGINT"
_MAX_TAIL_BYTES = 64 << 10
_MAX_BYTES_PER_BATCH = 4 << 20


class ChunkFramer:
    """Appends each line to a directory exactly once, as soon as its terminator and all preceding bytes arrive.

    Pending data is buffered in Spark's keyed state, per connection: a ``cursor``, a map of out-of-order
    chunks (``early``), and the leading ``parts`` of a long incomplete line. A micro-batch reads and writes
    only the state entries affected by its own chunks. A task holds a few megabytes plus one line in memory
    at a time, regardless of how much data a connection sends or has buffered.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._lines = spark, f"{path}/lines"

    def start(
        self, chunks_df: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        chunk_col = F.coalesce("chunk", F.lit(b"")).alias("chunk")
        valid_chunks_df = chunks_df.where(F.col("chunk_no") >= 0).select(
            "connection_id", "chunk_no", chunk_col
        )
        framed_df = valid_chunks_df.groupBy("connection_id").transformWithStateInPandas(
            _FramingProcessor(),
            "connection_id BIGINT, line_no BIGINT, rsvp BINARY",
            "append",
            "none",
        )
        lines_df = framed_df.withColumn("rsvp", decode_utf8(F.col("rsvp")))
        return to_files(lines_df, self._lines, checkpoint, "parquet", available_now)

    def read(self) -> DataFrame:
        """Return the lines written so far."""
        return read_files(
            self._spark,
            self._lines,
            "connection_id BIGINT, line_no BIGINT, rsvp STRING",
            "parquet",
        )

    def cursors(self, checkpoint: str) -> DataFrame:
        """Return each connection's state: next chunk and line numbers, incomplete line tail, and buffer counts."""
        state_df = (
            self._spark.read.format("statestore")
            .option("stateVarName", "cursor")
            .load(checkpoint)
        )
        return state_df.select("key.connection_id", "value.*")


@dataclass
class _FramingCursor:
    next_chunk_no: int = 0
    next_line_no: int = 0
    tail: bytes = b""
    after_cr: bool = False
    n_early: int = 0
    n_parts: int = 0


class _FramingProcessor(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._cursor = handle.getValueState("cursor", _CURSOR_SCHEMA)
        self._early = handle.getMapState("early", "chunk_no BIGINT", "chunk BINARY")
        self._parts = handle.getMapState("parts", "part_no BIGINT", "part BINARY")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        cursor = _FramingCursor(*self._cursor.get() or ())
        for chunks_pdf in rows:
            unprocessed_pdf = chunks_pdf[chunks_pdf["chunk_no"] >= cursor.next_chunk_no]
            incoming_chunks = dict(
                zip(
                    unprocessed_pdf["chunk_no"].tolist(),
                    unprocessed_pdf["chunk"].tolist(),
                )
            )
            while ready_chunks := self._take_next(cursor, incoming_chunks):
                if lines := self._cut(cursor, b"".join(ready_chunks)):
                    line_numbers = range(
                        cursor.next_line_no - len(lines), cursor.next_line_no
                    )
                    yield pd.DataFrame(
                        {
                            "connection_id": key[0],
                            "line_no": line_numbers,
                            "rsvp": lines,
                        }
                    )
            may_be_duplicate = cursor.n_early > 0
            for chunk_no, chunk in incoming_chunks.items():
                if not (may_be_duplicate and self._early.containsKey((chunk_no,))):
                    self._early.updateValue((chunk_no,), (chunk,))
                    cursor.n_early += 1
        self._cursor.update(astuple(cursor))

    def _take_next(
        self, cursor: _FramingCursor, incoming_chunks: dict[int, bytes]
    ) -> list[bytes]:
        """Pop the next size-bounded run of consecutive chunks from the state or from ``incoming_chunks``."""
        ready_chunks, n_bytes = [], 0
        while n_bytes < _MAX_BYTES_PER_BATCH:
            chunk = incoming_chunks.pop(cursor.next_chunk_no, None)
            if cursor.n_early and (
                buffered := self._early.getValue((cursor.next_chunk_no,))
            ):
                self._early.removeKey((cursor.next_chunk_no,))
                chunk, cursor.n_early = buffered[0], cursor.n_early - 1
            if chunk is None:
                break
            ready_chunks.append(chunk)
            cursor.next_chunk_no, n_bytes = (
                cursor.next_chunk_no + 1,
                n_bytes + len(chunk) + 1,
            )
        return ready_chunks

    def _cut(self, cursor: _FramingCursor, data: bytes) -> list[bytes]:
        """Return the lines completed by ``data``. A long tail moves to map state to avoid rewriting it repeatedly."""
        lines, tail, cursor.after_cr = split_chunk_into_lines(data, cursor.after_cr)
        if lines:
            parts = [
                self._parts.getValue((part_no,))[0] for part_no in range(cursor.n_parts)
            ]
            if parts:
                self._parts.clear()
            lines[0], cursor.tail, cursor.n_parts = (
                b"".join([*parts, cursor.tail, lines[0]]),
                b"",
                0,
            )
        cursor.tail, cursor.next_line_no = bytes(
            cursor.tail
        ) + tail, cursor.next_line_no + len(lines)
        if len(cursor.tail) > _MAX_TAIL_BYTES:
            self._parts.updateValue((cursor.n_parts,), (cursor.tail,))
            cursor.tail, cursor.n_parts = b"", cursor.n_parts + 1
        return lines
