"""Tests for the live HTTP source, using ``file:`` URLs and fake responses so that no test opens a port."""

from __future__ import annotations

import io
import socket
import threading
import time
from collections import Counter
from contextlib import contextmanager
from http.client import HTTPResponse, IncompleteRead
from types import SimpleNamespace
from urllib.error import URLError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.sources.http import Listening, fetch_feeds, stream_endpoints
from tests.support import collect_multiset, create_df

ENDPOINTS_SCHEMA = "feed STRING, url STRING"


def response(*reads, status=200, length=None) -> SimpleNamespace:
    """Build a fake response whose ``read1`` returns each item of ``reads`` in order, raising any exceptions."""
    remaining = iter(reads)

    def read1(size: int) -> bytes:
        data = next(remaining, b"")
        if isinstance(data, Exception):
            raise data
        return data

    return SimpleNamespace(status=status, length=length, read1=read1)


def make_fake_opener(responses):
    remaining = iter(responses)

    @contextmanager
    def opener(url: str, timeout: float):
        next_response = next(remaining, response(status=410))
        if isinstance(next_response, Exception):
            raise next_response
        yield next_response

    return opener


def collect_listener_rows(responses, **overrides) -> list[dict]:
    config = Listening(
        **{"retry_seconds": 0, "max_failures": 8, "opener": make_fake_opener(responses)}
        | overrides
    )
    return [
        row
        for batch in stream_endpoints([("f", "unused")], config)
        for row in batch.to_pylist()
    ]


def hear(responses, **overrides) -> list[str]:
    return [
        row["rsvp"]
        for row in collect_listener_rows(responses, **overrides)
        if row["error"] is None
    ]


def test_lines_are_reassembled_across_read_boundaries():
    fake_response = response(
        b"a\r", b"\nb\xc3", b"\xa9\r", b"\r\n\xff\n\xe2\x80\xa8", b"last"
    )
    assert hear([fake_response], endless=False) == [
        "a",
        "bé",
        "",
        "\ufffd",
        "\u2028last",
    ]


def test_trailing_terminator_adds_no_extra_line():
    assert hear([response(b"a\r"), response(b"\r"), response(b"b\n"), response()]) == [
        "a",
        "",
        "b",
    ]


def test_errors_trigger_reconnect_and_are_not_ingested():
    responses = [
        URLError("refused"),
        response(b"<html>resting</html>\n", status=503),
        response(b"one\ntorn", IncompleteRead(b"")),
        response(b"two\n", TimeoutError()),
        response(b"three\nshort", length=9),
        response(b"four\n"),
    ]
    assert hear(responses, endless=False) == ["one", "two", "three", "four"]


def test_line_is_emitted_when_connection_resets_between_cr_and_lf():
    assert hear(
        [response(b"a\r", ConnectionResetError()), response(b"b\r", b"\n", b"\n")]
    ) == ["a", "b", ""]


def test_refetching_finite_body_skips_already_emitted_lines():
    responses = [
        response(b"a\na\nb\nc", TimeoutError()),
        response(b"a\n", TimeoutError()),
        response(b"a\na", b"\nb\nc\na"),
    ]
    assert hear(responses, endless=False) == ["a", "a", "b", "c", "a"]
    changed_responses = [response(b"a\nb\n", TimeoutError()), response(b"a\nnew\nb\n")]
    assert hear(changed_responses, endless=False) == ["a", "b", "new", "b"]


def test_each_failure_emits_error_row_and_last_sets_gave_up():
    rows = collect_listener_rows(
        [
            URLError("refused"),
            response(status=503),
            URLError("refused"),
            response(b"x\n"),
        ],
        max_failures=3,
    )
    assert [(row["rsvp"], row["gave_up"]) for row in rows] == [
        (None, False),
        (None, False),
        (None, True),
    ]
    assert "503" in rows[1]["error"] and rows[1]["url"] == "unused"


def test_unbounded_feed_retries_until_http_410():
    assert hear(
        [URLError("refused")] * 100 + [response(b"back\n")], max_failures=None
    ) == ["back"]


def test_unexpected_opener_exception_propagates():
    with pytest.raises(KeyError):
        hear([KeyError("token")])


def test_threads_are_bounded_and_released():
    baseline_threads = threading.active_count()
    thread_counts = []

    @contextmanager
    def opener(url: str, timeout: float):
        thread_counts.append(threading.active_count())
        time.sleep(0.002)
        yield response(url.encode())

    endpoints = [("f", str(i)) for i in range(300)]
    batches = stream_endpoints(
        endpoints,
        Listening(endless=False, max_failures=1, connections=5, opener=opener),
    )
    assert sorted(
        int(line) for batch in batches for line in batch["rsvp"].to_pylist()
    ) == list(range(300))
    assert (
        max(thread_counts) <= baseline_threads + 5
        and threading.active_count() <= baseline_threads
    )
    with pytest.raises(ValueError, match="cannot share"):
        next(stream_endpoints(endpoints, Listening(connections=5)))


# ASCII letters, line terminators, and synthetic partial UTF-8 sequences.
BYTE_FRAGMENTS_STRATEGY = st.sampled_from(
    b"a bc \r \n \xc3 \xa9 \xe2\x82 \xed\xa0 \xf0\x9f\x98 \x80".split(b" ")
)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.lists(BYTE_FRAGMENTS_STRATEGY, min_size=1, max_size=4).map(b"".join),
        max_size=30,
    ),
    st.integers(1, 5),
)
def test_fragments_concatenate_to_original_lines(reads, fragment_bytes):
    fragments_by_line = {}
    for row in collect_listener_rows(
        [response(*reads)], endless=False, fragment_bytes=fragment_bytes
    ):
        assert (row["fragment_no"] or 0) == len(
            fragments_by_line.setdefault(row["line_no"], [])
        )
        fragments_by_line[row["line_no"]].append(row["rsvp"])
    expected = [line.decode(errors="replace") for line in b"".join(reads).splitlines()]
    assert list(map("".join, fragments_by_line.values())) == expected


def test_stop_closes_idle_chunked_connection_immediately():
    client_socket, server_socket = socket.socketpair()
    server_socket.sendall(
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\none\r\n5\r\n\ntorn\r\n"
    )
    server_socket.settimeout(5)

    def opener(url: str, timeout: float) -> HTTPResponse:
        http_response = HTTPResponse(client_socket)
        http_response.begin()
        return http_response

    baseline_threads, rows = threading.active_count(), []
    with client_socket, server_socket:
        for batch in stream_endpoints(
            [("f", "unused")], Listening(opener=opener), should_stop=lambda: bool(rows)
        ):
            rows += batch.to_pylist()
        assert [row["rsvp"] for row in rows] == ["one"]
        assert (
            server_socket.recv(1) == b""
            and threading.active_count() <= baseline_threads
        )


def test_slow_consumer_applies_backpressure_and_stop_drains_buffered_lines():
    sent, received = [], []

    def read1(size: int) -> bytes:
        sent.append(str(len(sent)))
        return f"{sent[-1]}\n".encode()

    config = Listening(opener=make_fake_opener([SimpleNamespace(read1=read1)]))
    for batch in stream_endpoints(
        [("f", "unused")], config, should_stop=lambda: len(received) > 600
    ):
        received += batch["rsvp"].to_pylist()
        time.sleep(0.1)
        assert len(sent) - len(received) <= 300
    assert received == sent


def test_fetch_reads_each_endpoint_once_and_reports_failed_endpoint(spark, tmp_path):
    for feed in "abcdefg":
        (tmp_path / feed).write_text(f"{feed}1\n{feed}2")
    endpoints_df = create_df(
        spark,
        ENDPOINTS_SCHEMA,
        [(feed, (tmp_path / feed).as_uri()) for feed in "abcdefgh"],
    )
    fetched_df = fetch_feeds(
        endpoints_df, Listening(endless=False, max_failures=1)
    ).select("feed", "rsvp", "gave_up")
    assert collect_multiset(fetched_df) == Counter(
        [(feed, f"{feed}{i}", None) for feed in "abcdefg" for i in (1, 2)]
        + [("h", None, True)]
    )


def test_fetch_reassembles_fragmented_lines_without_duplicates_on_retry(spark):
    long_line, attempts = "é" * 5_000, []

    @contextmanager
    def opener(url: str, timeout: float):
        """Yield a fake response that is truncated in its second long line, then complete on retry."""
        attempts.append(url)
        body = io.BytesIO(
            f"a\n{long_line}\nb\n{long_line}!".encode()[: 15_000 * len(attempts)]
        )
        yield SimpleNamespace(
            read1=lambda _: body.read(333 * len(attempts)), length=2 - len(attempts)
        )

    config = Listening(
        endless=False,
        max_failures=3,
        retry_seconds=0,
        fragment_bytes=1_000,
        opener=opener,
    )
    fetched_df = fetch_feeds(
        create_df(spark, ENDPOINTS_SCHEMA, [("f", "unused")]), config
    )
    assert collect_multiset(fetched_df.select("rsvp")) == Counter(
        [("a",), (long_line,), ("b",), (None,), (f"{long_line}!",)]
    )
