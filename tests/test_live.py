"""Tests for receivers, the landing folder, the rsvp_feed source and live capture, using synthetic feeds."""

from __future__ import annotations

import json
import os
import random
import time
import tracemalloc
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import chain, repeat
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from feedwright.schemas import RSVP_RECORD_SCHEMA, SchemaError
from feedwright.sources.formats import register_sources
from feedwright.sources.http import RECEIVED_ARROW_SCHEMA, Listening, stream_endpoints
from feedwright.sources.landing import (
    STOP_MARKER_FILE,
    SegmentWriter,
    Segment,
    LandingWatcher,
    plan_next_offsets,
    list_segments,
)
from feedwright.sources.receivers import ReceiverManager, Receiving
from feedwright.sources.rsvp_feed import RsvpFeedReader
from feedwright.sources.shared_folder import SharedFolder
from feedwright.streaming.lifecycle import drain_and_stop, finish, for_each_batch
from feedwright.streaming.live import LiveCapture
from feedwright.streaming.sinks import read_files, to_files
from feedwright.streaming.twins import ReplicaDeduplicator, find_overlap
from tests.support import collect_multiset, create_df
from tests.test_http import ENDPOINTS_SCHEMA, make_fake_opener, response


def make_clock_feed_opener(crash_file: str = ""):
    """Return an opener whose feed emits a wall-clock tick number every 10 ms. Ticks are lost while disconnected.

    If ``crash_file`` exists, exactly one reader claims it by renaming it and then kills its own process.
    """

    @contextmanager
    def opener(url: str, timeout: float):
        next_tick = int(time.time() * 100)

        def read1(size: int) -> bytes:
            nonlocal next_tick
            time.sleep(0.03)
            with suppress(FileNotFoundError):
                os.rename(crash_file, f"{crash_file}.blown")
                os._exit(1)
            first_tick, next_tick = next_tick, int(time.time() * 100)
            return "".join(
                f"{tick}\n" for tick in range(first_tick, next_tick)
            ).encode()

        yield SimpleNamespace(status=200, read1=read1)

    return opener


def assert_consecutive(lines: list[str], at_least: int) -> None:
    numbers = sorted(map(int, lines))
    assert len(numbers) >= at_least and numbers == list(
        range(numbers[0], numbers[0] + len(numbers))
    )


def wait_until(condition, seconds: float = 90) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "it did not happen in time"
        time.sleep(0.1)


def write_lines(writer: SegmentWriter, *lines: str) -> None:
    writer.roll(
        [
            pa.RecordBatch.from_pylist(
                [{"feed": "f", "rsvp": line} for line in lines], RECEIVED_ARROW_SCHEMA
            )
        ],
        0,
    )


def read_lines_between(reader: RsvpFeedReader, start: dict, end: dict) -> list[str]:
    batches = chain.from_iterable(map(reader.read, reader.partitions(start, end)))
    return [line for batch in batches for line in batch["rsvp"].to_pylist()]


def test_file_listing_stays_bounded_and_restarts_lose_no_segments(tmp_path):
    landing = SharedFolder(str(tmp_path))
    receivers = ReceiverManager(landing, Listening())
    reader = RsvpFeedReader(landing, ["rsvp"])
    writers = [SegmentWriter(receivers.folder.create()) for _ in range(5)]
    start = reader.initialOffset()
    delivered, file_counts, offset_sizes = [], [], []
    for trigger in range(200):
        for i, writer in enumerate(writers):
            write_lines(writer, str(5 * trigger + i))
        file_counts.append(len(landing.files()))
        end = reader.latestOffset()
        reader.commit(start)
        receivers.free_committed()
        delivered += (lines := read_lines_between(reader, start, end))
        if trigger % 7 == 0:
            reader = RsvpFeedReader(landing, ["rsvp"])
            assert trigger % 2 or read_lines_between(reader, start, end) == lines
        start = end
        offset_sizes = [*offset_sizes, len(json.dumps(end))]
    assert sorted(map(int, delivered)) == list(range(1_000))
    assert (
        max(file_counts) == file_counts[2] == 12
        and max(offset_sizes) < min(offset_sizes) + 20
    )


def test_offsets_advance_by_age_and_size_without_skipping_missing_segments():
    segments = [
        Segment(1, "a", 0, 60),
        Segment(2, "b", 1, 9),
        Segment(3, "c", 0, 500),
        Segment(4, "a", 1, 60),
    ]
    segments.append(Segment(5, "d", 0, 1))
    assert (first_offsets := plan_next_offsets(segments, {}, max_lane_bytes=100)) == {
        "a": 1,
        "c": 1,
    }
    assert plan_next_offsets(
        [segments[1], *segments[3:]], first_offsets, max_lane_bytes=100
    ) == {"a": 2, "c": 1, "d": 1}


def test_segments_from_crashed_run_are_delivered_and_not_listed_again(
    tmp_path, monkeypatch
):
    landing = SharedFolder(str(tmp_path))
    write_lines(SegmentWriter((landing / "crashed").create()), "last words")
    (landing / "crashed").write_note(STOP_MARKER_FILE, True)
    watcher = LandingWatcher(landing, grace_seconds=0)
    offsets = plan_next_offsets(watcher.new_segments({}), {}, 1)
    assert list(offsets.values()) == [1] and watcher.new_segments(offsets) == []
    monkeypatch.delattr(SharedFolder, "files")
    assert watcher.new_segments(offsets) == []


def test_landing_folder_rejects_a_different_checkpoint(tmp_path):
    landing = SharedFolder(str(tmp_path))
    writer = SegmentWriter((landing / "run").create())
    reader = RsvpFeedReader(landing, ["rsvp"])
    write_lines(writer, "one")
    assert read_lines_between(
        reader, reader.initialOffset(), reader.latestOffset()
    ) == ["one"]
    write_lines(writer, "two")
    other_reader = RsvpFeedReader(landing, ["rsvp"])
    with pytest.raises(ValueError, match="another checkpoint"):
        other_reader.partitions(
            other_reader.initialOffset(), other_reader.latestOffset()
        )


def test_very_long_line_is_reassembled_with_bounded_receiver_memory(spark, tmp_path):
    run_dir = (SharedFolder(str(tmp_path / "output/landing")) / "crashed-run").create()
    chunk, n_chunks = "aé".encode() * 20_000, 600

    def read1(size: int) -> bytes:
        time.sleep(0.002)
        return next(reads)

    reads = chain(
        [b"short\nx\xc3"], repeat(chunk[2:] + chunk[:2], n_chunks), [b"\xa9", b""]
    )
    responses = [
        response(chunk * 9, TimeoutError()),
        SimpleNamespace(read1=read1),
        response(chunk * 9, TimeoutError()),
    ]
    tracemalloc.start()
    try:
        SegmentWriter(run_dir).roll(
            stream_endpoints(
                [("f", "unused")],
                Listening(retry_seconds=0, opener=make_fake_opener(responses)),
            ),
            60,
        )
        assert tracemalloc.get_traced_memory()[1] < len(chunk) * n_chunks / 4
    finally:
        tracemalloc.stop()
    assert len(run_dir.files()) == len(list_segments(run_dir)) == 3

    capture = LiveCapture(spark, str(tmp_path / "output"))
    capture.run(create_df(spark, ENDPOINTS_SCHEMA, []), str(tmp_path / "checkpoint"))
    assert sorted(capture.records().toArrow()["rsvp"].to_pylist()) == [
        "short",
        "xé" + chunk.decode() * n_chunks,
    ]
    assert (
        capture.failures().count() == 3
        and len(list_segments(run_dir)) == 3
        and run_dir.holds(STOP_MARKER_FILE)
    )


def test_source_keeps_one_executor_connection_open_until_query_stops(spark, tmp_path):
    os.mkfifo(pipe := tmp_path / "feed")
    register_sources(spark)
    output, checkpoint = str(tmp_path / "output"), tmp_path / "checkpoint"
    query = to_files(
        spark.readStream.format("rsvp_feed").option("urls", pipe.as_uri()).load(),
        output,
        str(checkpoint),
    )
    started_at, n_sent, tracker = time.time(), 0, spark.sparkContext.statusTracker()
    with open(pipe, "r+b", buffering=0) as feed:

        def send_line_and_check_commit() -> bool:
            nonlocal n_sent
            n_sent += bool(feed.write(f"{n_sent}\n".encode()))
            return (checkpoint / "commits/3").exists()

        try:
            wait_until(send_line_and_check_commit)
            wait_until(
                lambda: read_files(spark, output, RSVP_RECORD_SCHEMA).count() == n_sent
            )
            assert tracker.getActiveJobsIds()
        finally:
            query.stop()
        wait_until(lambda: not tracker.getActiveJobsIds())
    rows = collect_multiset(read_files(spark, output, RSVP_RECORD_SCHEMA))
    assert sorted(int(line) for _, line in rows) == list(range(n_sent))
    assert all(
        ts.microsecond == 0 and started_at - 1 < ts.timestamp() <= time.time()
        for ts, _ in rows
    )


def test_source_replays_uncommitted_micro_batch_after_restart(spark, tmp_path):
    body_file, seen_batches = tmp_path / "body", []

    def fail_once(batch_df, batch_id: int) -> None:
        seen_batches.append((batch_id, [row.rsvp for row in batch_df.collect()]))
        assert len(seen_batches) > 1, "a crash before the commit"

    def start_query():
        stream = (
            spark.readStream.format("rsvp_feed")
            .options(urls=body_file.as_uri(), endless=False)
            .load()
        )
        return for_each_batch(
            stream, fail_once, None, str(tmp_path / "checkpoint"), available_now=False
        )

    register_sources(spark)
    body_file.write_text("one\ntwo\n")
    with pytest.raises(PySparkException, match="a crash before the commit"):
        finish(start_query())
    body_file.write_text("three\n")
    drain_and_stop(start_query())
    assert seen_batches == [(0, ["one", "two"]), (0, ["one", "two"]), (1, ["three"])]


@pytest.mark.parametrize("twins", [False, True])
def test_capture_has_no_gaps_or_duplicates_even_if_a_replica_crashes(
    spark, tmp_path, caplog, twins
):
    endpoints = create_df(
        spark, ENDPOINTS_SCHEMA, [(feed, "unused") for feed in "abca"]
    )
    crash_file = tmp_path / "fuse"
    connection_config = Listening(
        connections=2 + twins, opener=make_clock_feed_opener(str(crash_file))
    )
    capture = LiveCapture(
        spark,
        str(tmp_path / "out put"),
        connection_config,
        Receiving(roll_seconds=0.5, twins=twins),
    )
    landing = SharedFolder(str(tmp_path / "out put/landing"))

    def is_committed(n_writers: int) -> bool:
        return (
            future.done()
            or sum(n > 2 for n in landing.read_note("_committed", {}).values())
            == n_writers
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            capture.run, endpoints, str(tmp_path / "checkpoint"), seconds=180
        )
        try:
            wait_until(lambda: is_committed(2))
            if twins:
                crash_file.touch()
                wait_until(lambda: is_committed(3))
            wait_until(
                lambda: future.done() or (tmp_path / "checkpoint/commits/4").exists()
            )
            wait_until(
                lambda: all(segment.number > 2 for segment in list_segments(landing))
            )
        finally:
            stopped_at = time.time()
            capture.stop()
        future.result()
    records = capture.records().collect()
    for feed in "abc":
        assert_consecutive(
            [row.rsvp for row in records if row.feed == feed], at_least=100
        )
    assert max(int(row.rsvp) for row in records) > 100 * (stopped_at - 1)
    assert capture.failures().isEmpty() and not list_segments(landing)
    assert not spark.streams.active and "cannot be recovered" in caplog.text


def test_capture_rejects_insufficient_cores_and_user_specified_schema(spark, tmp_path):
    endpoints = create_df(
        spark, ENDPOINTS_SCHEMA, [(str(i), "unused") for i in range(9)]
    )
    capture = LiveCapture(spark, str(tmp_path / "output"), Listening(connections=2))
    with pytest.raises(ValueError, match="no core"):
        capture.run(endpoints, str(tmp_path / "checkpoint"))
    with pytest.raises(SchemaError):
        LiveCapture(spark, str(tmp_path / "output"), schema=RSVP_RECORD_SCHEMA)


def test_find_overlap_returns_longest_match_across_all_shifts():
    rng = np.random.default_rng(0)
    for _ in range(500):
        left, right = (rng.integers(0, 2, rng.integers(1, 12)) for _ in range(2))
        shifts = (
            (left[max(shift, 0) :], right[max(-shift, 0) :])
            for shift in range(-len(right), len(left))
        )
        longest = max(
            min(map(len, pair)) for pair in shifts if all(a == b for a, b in zip(*pair))
        )
        left_slice, right_slice = find_overlap(left, right)
        assert (
            left[left_slice].tolist() == right[right_slice].tolist()
            and len(left[left_slice]) == longest
        )


@pytest.mark.parametrize("seed", range(20))
def test_alternating_replica_outages_emit_each_line_once_despite_repeated_payloads(
    seed,
):
    rng = random.Random(seed)
    sessions = [[], []]
    start = 0
    sent = np.array([rng.randrange(3) if i % 3 else 1_000 + i for i in range(2_400)])
    for connection in range(10):
        end = start + rng.randint(80, 240)
        sessions[connection % 2].append((start * 10**9, start, end))
        start = end - rng.randint(3, 36)
    state, emitted, prev_offsets = None, [], [0, 0]
    for now in range(0, end + 100, 15):
        deduplicator = ReplicaDeduplicator(state)
        offsets = [max(prev, now - rng.randrange(40)) for prev in prev_offsets]
        for replica in rng.sample(range(2), 2):
            for connection, first, last in sessions[replica]:
                if len(
                    lines := sent[
                        max(first, prev_offsets[replica]) : min(last, offsets[replica])
                    ]
                ):
                    emitted += lines[
                        deduplicator.hear(connection, replica, lines)
                    ].tolist()
        state, prev_offsets = deduplicator.save(), offsets
    assert Counter(emitted) == Counter(sent[:end].tolist())


def test_deduplicator_state_stays_bounded_when_replicas_are_in_sync():
    state = None
    for start in range(0, 5_000, 100):
        deduplicator = ReplicaDeduplicator(state)
        assert deduplicator.hear(1, 0, np.arange(start, start + 100) % 7).all()
        assert not deduplicator.hear(2, 1, np.arange(start, start + 100) % 7).any()
        state = deduplicator.save()
    assert [len(flags) for flags in state[3]] == [16, 16]


@pytest.mark.parametrize("batch_size", [1, 50])
def test_replicas_resync_after_different_first_lines_and_a_skipped_line(batch_size):
    replica_streams = [
        np.array([-1, *range(300)]),
        np.array([-2, *range(120), *range(121, 300)]),
    ]
    state, emitted = None, Counter()
    for start in range(0, 300, batch_size):
        deduplicator = ReplicaDeduplicator(state)
        for replica, lines in enumerate(
            stream[start : start + batch_size] for stream in replica_streams
        ):
            emitted.update(lines[deduplicator.hear(replica, replica, lines)].tolist())
        state = deduplicator.save()
    assert emitted.keys() == set(range(-2, 300)) and max(map(len, state[3])) < 20
    assert {line for line, count in emitted.items() if count > 1} <= {
        0,
        1,
        2,
        121,
        122,
        123,
    }
