"""Concurrent HTTP feed reader with line framing, retries and error reporting.

``stream_endpoints`` is the shared reader. It runs in executor tasks for both ``fetch_feeds`` and
``receivers``. It keeps healthy connections open until stopped, and emits a row for every failed attempt.
Long lines are emitted incrementally as numbered fragments, so the reader never buffers them in full.
"""

from __future__ import annotations

import codecs
import contextlib
import os
import socket
import stat
import threading
import time
import urllib.request
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.line_bytes import split_chunk_into_lines
from feedwright.session import register_modules_by_value, get_shuffle_partitions
from feedwright.storage import materialize

register_modules_by_value(__name__)

# Each row is a line, a line fragment, or a failed attempt with its ``error`` (``gave_up`` marks the final attempt).
# ``connection`` is the attempt's start time in nanoseconds, and ``fragment_no`` is null for unfragmented lines.
RECEIVED_SCHEMA = (
    "feed STRING, timestamp TIMESTAMP, url STRING, connection BIGINT, error STRING, gave_up BOOLEAN, "
    "line_no BIGINT, fragment_no BIGINT, ends_line BOOLEAN, rsvp STRING"
)
RECEIVED_ARROW_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "url": pa.string(),
        "connection": pa.int64(),
        "error": pa.string(),
        "gave_up": pa.bool_(),
        "line_no": pa.int64(),
        "fragment_no": pa.int64(),
        "ends_line": pa.bool_(),
        "rsvp": pa.string(),
    }
)
NO_RECOVERY_WARNING = (
    "A live feed cannot be recovered: lines sent while no connection is open are lost."
)

_READ_BYTES = 64 << 10
_BUFFERED_READS = 256
_POLL_SECONDS = 0.05
_DISCONNECT_TIMEOUT_SECONDS = 1.0
_MAX_BACKOFF_EXPONENT = 6


@dataclass(frozen=True)
class Listening:
    """Connection and retry settings for HTTP feeds.

    Failed requests are retried with exponential backoff, from ``retry_seconds`` up to 64 times that.
    Retries stop only on HTTP 410, or after ``max_failures`` consecutive failures without a new line. An
    ``endless`` feed also reconnects when its response body ends. A finite feed is complete at that point;
    if it has to be retried, the leading lines that were already received are skipped.

    ``connections`` limits the concurrent connections per task, each in its own thread. ``opener`` has the
    signature of ``urllib.request.urlopen``; override it to add authentication. The default also opens
    ``file:`` URLs, so only accept endpoints from trusted sources. ``clock`` is called after every read.
    A partial line is emitted as a fragment whenever ``fragment_bytes`` of it have been buffered.
    """

    endless: bool = True
    timeout_seconds: float = 30.0
    retry_seconds: float = 1.0
    max_failures: int | None = None
    connections: int = 64
    fragment_bytes: int = 256 << 10
    opener: Callable[..., BinaryIO] = urllib.request.urlopen
    clock: Callable[[], float | None] = time.time

    def __post_init__(self) -> None:
        if not self.endless and self.max_failures is None:
            raise ValueError(
                "finite bodies need max_failures, or a dead endpoint would be tried for ever"
            )


def fetch_feeds(endpoints_df: DataFrame, listening: Listening) -> DataFrame:
    """Eagerly fetch the finite response body of each ``(feed, url)`` once, on the executors.

    Returns ``feed, timestamp, rsvp, url, error, gave_up``, with one row per complete line or failed
    attempt. This is a batch job, so task retries do not produce duplicate rows.
    """
    if listening.endless:
        raise ValueError(
            "an endless feed never finishes a task; use streaming.live.LiveCapture"
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                received
                for received in stream_endpoints(extract_endpoints(batch), listening)
                if received.num_rows
            )

    partitioned_df = endpoints_df.select("feed", "url").repartition(
        get_shuffle_partitions(endpoints_df.sparkSession), "feed", "url"
    )
    lines_df = reassemble_fragments(
        materialize(partitioned_df.mapInArrow(fetch_partition, RECEIVED_SCHEMA))
    )
    return lines_df.select("feed", "timestamp", "rsvp", "url", "error", "gave_up")


def reassemble_fragments(received_df: DataFrame) -> DataFrame:
    """Concatenate fragments into complete lines and drop truncated lines. Only fragment rows are shuffled."""
    grouped_fragments = received_df.filter(F.col("fragment_no").isNotNull()).groupBy(
        "feed", "url", "connection", "line_no"
    )
    reassembled_df = grouped_fragments.agg(
        F.max_by("timestamp", "fragment_no").alias("timestamp"),
        F.bool_or("ends_line").alias("ends_line"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("fragment_no", "rsvp"))).rsvp, ""
        ).alias("rsvp"),
    )
    return received_df.filter(F.col("fragment_no").isNull()).unionByName(
        reassembled_df.filter("ends_line"), allowMissingColumns=True
    )


def extract_endpoints(batch: pa.RecordBatch | pa.Table) -> list[tuple[str, str]]:
    return list(zip(batch["feed"].to_pylist(), batch["url"].to_pylist()))


def stream_endpoints(
    endpoints: Sequence[tuple[str, str]],
    listening: Listening,
    should_stop: Callable[[], bool] = lambda: False,
) -> Iterator[pa.RecordBatch]:
    """Yield a possibly empty batch of rows received from the ``(feed, url)`` endpoints about 20 times a second.

    Stops when all endpoints finish or ``should_stop`` returns true, then closes all connections, including
    idle ones, and flushes the remaining rows. The bounded buffer provides backpressure: if the consumer
    falls behind, reads pause and TCP flow control throttles the senders.
    """
    if listening.endless and len(endpoints) > listening.connections:
        raise ValueError(
            f"{len(endpoints)} endless feeds cannot share {listening.connections} connections"
        )
    buffer = _ReceiveBuffer()
    pending_endpoints = list(reversed(endpoints))

    def run_worker() -> None:
        try:
            while not buffer.stopped.is_set() and (
                endpoint := _pop_endpoint(pending_endpoints)
            ):
                for rows in _read_endpoint_with_retries(*endpoint, listening, buffer):
                    buffer.put(rows)
        except Exception as error:
            buffer.put(error)

    threads = [
        threading.Thread(target=run_worker, daemon=True)
        for _ in endpoints[: listening.connections]
    ]
    try:
        for thread in threads:
            thread.start()
        while not should_stop() and any(thread.is_alive() for thread in threads):
            yield buffer.take(_POLL_SECONDS)
    finally:
        buffer.stop()
    deadline = time.monotonic() + _DISCONNECT_TIMEOUT_SECONDS
    for thread in threads:
        thread.join(max(deadline - time.monotonic(), 0))
    yield buffer.take(0)


class _ReceiveBuffer:
    """Bounded buffer between the reader threads and their consumer, which also coordinates shutdown."""

    def __init__(self) -> None:
        self.stopped = threading.Event()
        self._changed = threading.Condition()
        self._reads: list[list[tuple] | Exception] = []
        self._sockets: set[socket.socket] = set()

    def put(self, item: list[tuple] | Exception) -> None:
        """Enqueue an item, then block while the buffer is full. Enqueuing first avoids losing rows on shutdown."""
        with self._changed:
            self._reads.append(item)
            if len(self._reads) == _BUFFERED_READS // 2:
                self._changed.notify_all()
            self._changed.wait_for(
                lambda: len(self._reads) < _BUFFERED_READS or self.stopped.is_set()
            )

    def take(self, seconds: float) -> pa.RecordBatch:
        with self._changed:
            self._changed.wait_for(
                lambda: len(self._reads) >= _BUFFERED_READS // 2, seconds
            )
            items, self._reads = self._reads, []
            self._changed.notify_all()
        rows = []
        for item in items:
            if isinstance(item, Exception):
                raise item
            rows += item
        return pa.record_batch(
            [
                [row[col_index] for row in rows]
                for col_index in range(len(RECEIVED_ARROW_SCHEMA))
            ],
            schema=RECEIVED_ARROW_SCHEMA,
        )

    def stop(self) -> None:
        with self._changed:
            self.stopped.set()
            self._changed.notify_all()
            for sock in self._sockets:
                with contextlib.suppress(OSError):
                    sock.shutdown(socket.SHUT_RDWR)

    @contextlib.contextmanager
    def interruptible(self, response: BinaryIO) -> Iterator[None]:
        """Register the response's socket for shutdown by ``stop``. Closing the response would block on a pending read."""
        sock = _get_response_socket(response)
        if sock is None:
            yield
            return
        with self._changed:
            self._sockets.add(sock)
        try:
            yield
        finally:
            with self._changed, sock:
                self._sockets.remove(sock)


def _get_response_socket(response: BinaryIO) -> socket.socket | None:
    with contextlib.suppress(AttributeError, OSError):
        if stat.S_ISSOCK(os.fstat(response.fileno()).st_mode):
            return socket.socket(fileno=os.dup(response.fileno()))
    return None


def _pop_endpoint(pending_endpoints: list[tuple[str, str]]) -> tuple[str, str] | None:
    with contextlib.suppress(IndexError):
        return pending_endpoints.pop()
    return None


def _read_endpoint_with_retries(
    feed: str, url: str, listening: Listening, buffer: _ReceiveBuffer
) -> Iterator[list[tuple]]:
    """Yield rows from one endpoint, reconnecting with exponential backoff as needed."""
    failures = 0
    seen_checksums = None if listening.endless else array("I")
    while not buffer.stopped.is_set():
        connection_id = time.time_ns()
        try:
            for timestamp_micros, records in _read_body(
                url,
                listening,
                buffer,
                parser := _ResponseBodyParser(listening, seen_checksums),
            ):
                failures = 0 if parser.has_new_line else failures
                yield [
                    (feed, timestamp_micros, url, connection_id, None, None, *record)
                    for record in records
                ]
            if not listening.endless:
                return
        except (OSError, HTTPException, ValueError) as error:
            if buffer.stopped.is_set():
                return
            failures += 1
            gave_up = (
                failures == listening.max_failures
                or getattr(error, "code", None) == HTTPStatus.GONE
            )
            message = f"{type(error).__name__}: {error}"
            yield [
                (
                    feed,
                    _get_receive_time_micros(listening),
                    url,
                    connection_id,
                    message,
                    gave_up,
                    None,
                    None,
                    None,
                    None,
                )
            ]
            if gave_up:
                return
        buffer.stopped.wait(
            listening.retry_seconds
            * 2 ** min(max(failures - 1, 0), _MAX_BACKOFF_EXPONENT)
        )


def _read_body(
    url: str, listening: Listening, buffer: _ReceiveBuffer, parser: _ResponseBodyParser
) -> Iterator[tuple[int | None, list[tuple]]]:
    """Yield each chunk's receive time and parsed records. Error pages and truncated lines never produce complete lines."""
    with listening.opener(
        url, timeout=listening.timeout_seconds
    ) as response, buffer.interruptible(response):
        status, timestamp_micros = getattr(response, "status", None), None
        if status is not None and not 200 <= status <= 299:
            raise HTTPError(url, status, "no success", None, None)
        while not buffer.stopped.is_set() and (chunk := response.read1(_READ_BYTES)):
            timestamp_micros = _get_receive_time_micros(listening)
            if records := parser.add(chunk):
                yield timestamp_micros, records
        if buffer.stopped.is_set():
            return
        if getattr(response, "length", None):
            raise HTTPException("the body ended before its announced length")
        if records := parser.end():
            yield timestamp_micros, records


class _ResponseBodyParser:
    """Incrementally parses one response body into ``(line_no, fragment_no, ends_line, text)`` records.

    ``seen_checksums`` holds a checksum for each line of a finite body received in earlier attempts. Matching
    leading lines are skipped as duplicates; for a fragmented line, only the final fragment is withheld.
    """

    def __init__(self, listening: Listening, seen_checksums: array | None) -> None:
        self.has_new_line = False
        self._fragment_bytes = listening.fragment_bytes
        self._heard = seen_checksums
        self._unfinished = bytearray()
        self._after_cr = False
        self._line_no = self._n_fragments = self._checksum = 0
        self._decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def add(self, chunk: bytes) -> list[tuple]:
        lines, tail, self._after_cr = split_chunk_into_lines(chunk, self._after_cr)
        if lines:
            lines[0], self._unfinished = self._unfinished + lines[0], bytearray()
        records = [record for line in lines if (record := self._finish(line))]
        self._unfinished += tail
        if len(self._unfinished) >= self._fragment_bytes:
            records.append(
                (
                    self._line_no,
                    self._n_fragments,
                    False,
                    self._decoder.decode(self._unfinished),
                )
            )
            self._checksum = zlib.crc32(self._unfinished, self._checksum)
            self._n_fragments, self._unfinished = self._n_fragments + 1, bytearray()
        return records

    def end(self) -> list[tuple]:
        """Flush the last line on a clean EOF, even if it has no terminator."""
        return self.add(b"\n") if self._unfinished or self._n_fragments else []

    def _finish(self, remainder: bytes) -> tuple | None:
        line_no = self._line_no
        fragment_no = self._n_fragments or None
        checksum = self._checksum
        text = (
            self._decoder.decode(remainder, final=True)
            if fragment_no
            else remainder.decode(errors="replace")
        )
        self._line_no, self._n_fragments, self._checksum = line_no + 1, 0, 0
        if self._heard is not None:
            checksum = zlib.crc32(remainder, checksum)
            if line_no < len(self._heard) and self._heard[line_no] == checksum:
                return None
            self._heard[line_no:] = array("I", [checksum])
        self.has_new_line = True
        return line_no, fragment_no, True, text


def _get_receive_time_micros(listening: Listening) -> int | None:
    now = listening.clock()
    return None if now is None else int(now // 1) * 1_000_000
