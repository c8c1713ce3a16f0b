"""Compare lines reassembled from chunks against a Python reference that decodes each full body."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import count, takewhile
from feedwright.plans import streams
from tests.support import (
    timestamp_at,
    collect_multiset,
    session_settings,
    read_table_rows,
)


def expected_lines(chunks: list[dict], with_tail: bool) -> Counter:
    chunks_by_connection = defaultdict(dict)
    for chunk in chunks:
        chunks_by_connection[chunk["connection_id"]][chunk["chunk_no"]] = chunk
    lines = Counter()
    for connection_id, chunks_by_no in chunks_by_connection.items():
        contiguous_chunks = [
            chunks_by_no[chunk_no]
            for chunk_no in takewhile(chunks_by_no.__contains__, count())
        ]
        body = b"".join(chunk["chunk"] or b"" for chunk in contiguous_chunks)
        byte_timestamps = [
            chunk["received_at"]
            for chunk in contiguous_chunks
            for _ in chunk["chunk"] or b""
        ]
        for line_no, match in enumerate(
            re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", body)
        ):
            if match[2] or (with_tail and match[1]):
                received_at = byte_timestamps[min(match.start(2), len(body) - 1)]
                truncated_timestamp = received_at and received_at.replace(microsecond=0)
                lines[
                    connection_id,
                    line_no,
                    truncated_timestamp,
                    match[1].decode(errors="replace"),
                ] += 1
    return lines


def expected_stream_lines(chunks: list[dict]) -> Counter:
    return Counter(
        (connection_id, line_no, text)
        for connection_id, line_no, _, text in expected_lines(chunks, with_tail=False)
    )


def test_stream_framing_emits_terminated_lines(spark, tables_dir):
    expected = expected_stream_lines(read_table_rows(tables_dir, "feed_chunks"))
    assert collect_multiset(streams.stream_chunk_framing(spark, tables_dir)) == expected


def test_stream_framing_handles_many_partitions_with_few_connections(spark, odd_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_multiset(streams.stream_chunk_framing(spark, odd_dir))
    assert actual == expected_stream_lines(read_table_rows(odd_dir, "feed_chunks"))
