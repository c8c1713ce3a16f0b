"""Tests for stateful streaming jobs under restarts, crashes, late data and duplicates."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from feedwright.plans import streams, streams_sql
from feedwright.sources.tables import stream_table
from feedwright.streaming.dedup import FirstDeliveries
from feedwright.streaming.framing import ChunkFramer
from feedwright.streaming.lifecycle import finish
from feedwright.streaming.log import (
    CommitGuard,
    CommitMatcher,
    LatestOffsets,
    OffsetAssigner,
)
from feedwright.streaming.monitors import (
    Sessions,
    StallAlerts,
    Throughput,
    with_heartbeat,
)
from feedwright.streaming.rsvps import CurrentRsvps, TrendingEvents
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    delete_last_checkpoint_commit,
    write_input_file,
    collect_multiset,
    run_until,
    read_table_rows,
)
from tests.test_framing import expected_stream_lines


def run_with_restarts(
    spark,
    base_dir: Path,
    job_type,
    batches: list[dict[str, list[tuple]]],
    crash: bool = True,
    **options,
):
    """Run a new job instance per input batch. If ``crash`` is set, simulate a crash before the first run's last commit."""
    tables = sorted({table for batch in batches for table in batch})
    for batch_index, batch in enumerate(batches):
        for table in tables:
            write_input_file(base_dir / table, table, batch.get(table, []))
        job = job_type(spark, str(base_dir / "output"), **options)
        inputs = [stream_table(spark, str(base_dir / table), table) for table in tables]
        finish(job.start(*inputs, str(base_dir / "checkpoint"), available_now=True))
        if crash and batch_index == 0:
            delete_last_checkpoint_commit(base_dir / "checkpoint")
    return job


def split_into_two_batches(
    table: str, sort_key=None, repeat: int = 0
) -> list[dict[str, list[tuple]]]:
    """Split an edge-case table into two batches, redelivering its first ``repeat`` rows in the second."""
    rows = (
        sorted(odd_tables.rows(table), key=sort_key)
        if sort_key
        else odd_tables.rows(table)
    )
    midpoint = len(rows) // 2
    return [{table: rows[:midpoint]}, {table: rows[midpoint:] + rows[:repeat]}]


def arrival(line: tuple) -> tuple:
    return line[2] is None, line[2], line[0]


@pytest.mark.parametrize(
    ("job_type", "waves", "sql"),
    [
        (
            OffsetAssigner,
            split_into_two_batches("feed_lines", arrival, repeat=40),
            streams_sql.STREAM_ASSIGN_OFFSETS,
        ),
        (
            LatestOffsets,
            split_into_two_batches("feed_log", repeat=40),
            streams_sql.STREAM_LATEST_OFFSET,
        ),
        (
            CommitGuard,
            split_into_two_batches("feed_commits", lambda row: row[1], repeat=200),
            streams_sql.STREAM_COMMIT_GUARD,
        ),
        (
            Throughput,
            split_into_two_batches("feed_lines"),
            streams_sql.STREAM_FEED_THROUGHPUT,
        ),
        (
            Sessions,
            split_into_two_batches("feed_lines", repeat=40),
            streams_sql.STREAM_FEED_SESSIONS,
        ),
        (
            StallAlerts,
            split_into_two_batches("feed_lines", repeat=40),
            streams_sql.STREAM_STALL_ALERTS,
        ),
        (
            CurrentRsvps,
            split_into_two_batches("feed_lines", repeat=40),
            streams_sql.STREAM_RSVP_UPSERT,
        ),
        (
            TrendingEvents,
            split_into_two_batches("feed_lines", repeat=40),
            streams_sql.STREAM_TRENDING_EVENTS,
        ),
        (
            CommitMatcher,
            split_into_two_batches("feed_batches")
            + split_into_two_batches("feed_commits"),
            streams_sql.STREAM_BATCH_COMMIT_MATCH,
        ),
        (
            CommitMatcher,
            split_into_two_batches("feed_commits")
            + split_into_two_batches("feed_batches"),
            streams_sql.STREAM_BATCH_COMMIT_MATCH,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_crashes_and_restarts_do_not_change_result(
    spark, odd_dir, tmp_path, job_type, waves, sql
):
    result_df = run_with_restarts(spark, tmp_path, job_type, waves).read()
    assert_matches_sql(
        (
            result_df.select("line_id", "feed", "seq")
            if job_type is OffsetAssigner
            else result_df
        ),
        sql,
        odd_dir,
    )


def test_partial_lines_and_out_of_order_chunks_survive_restart(
    spark, odd_dir, tmp_path
):
    job = run_with_restarts(
        spark, tmp_path, ChunkFramer, split_into_two_batches("feed_chunks", repeat=40)
    )
    assert collect_multiset(job.read()) == expected_stream_lines(
        read_table_rows(odd_dir, "feed_chunks")
    )


def test_crlf_can_span_micro_batches(spark, tmp_path):
    chunks = [b"a\r", None, b"\n\xc3", b"\xa9\rb"]
    batches = [
        {"feed_chunks": [(1, chunk_no, "f", None, chunk)]}
        for chunk_no, chunk in enumerate(chunks)
    ]
    job = run_with_restarts(spark, tmp_path, ChunkFramer, batches, crash=False)
    assert collect_multiset(job.read()) == Counter([(1, 0, "a"), (1, 1, "é")])
    cursors = job.cursors(str(tmp_path / "checkpoint"))
    assert collect_multiset(
        cursors.select("next_chunk_no", "tail", "next_line_no")
    ) == Counter([(4, b"b", 2)])


def test_small_chunk_batch_updates_only_affected_state_keys(spark, tmp_path):
    pending_chunks = [
        (connection_id, chunk_no, "f", None, b"x")
        for connection_id in range(300)
        for chunk_no in (0, 2)
    ]
    long_line_chunks = [
        (300, 0, "f", None, b"y" * 100_000),
        *((300, chunk_no, "f", None, b"z") for chunk_no in range(3, 200)),
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        ChunkFramer,
        [{"feed_chunks": pending_chunks + long_line_chunks}],
        crash=False,
    )
    write_input_file(
        tmp_path / "feed_chunks",
        "feed_chunks",
        [(7, 1, "f", None, b"\n"), (300, 1, "f", None, b"!\r"), pending_chunks[19]],
    )
    chunks = stream_table(spark, str(tmp_path / "feed_chunks"), "feed_chunks")
    checkpoint = str(tmp_path / "checkpoint")
    finish(query := job.start(chunks, checkpoint, available_now=True))
    assert collect_multiset(job.read()) == Counter(
        [(7, 0, "x"), (300, 0, "y" * 100_000 + "!")]
    )
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 3
    assert job.cursors(checkpoint).groupBy().sum("n_early", "n_parts").first() == (
        299 + 197,
        0,
    )


def test_late_commit_after_long_history_updates_only_affected_offset(spark, tmp_path):
    history = {
        "feed_batches": [(n, "f", None, n, timestamp_at(n * 10)) for n in range(2_000)],
        "feed_commits": [],
    }
    run_with_restarts(spark, tmp_path, CommitMatcher, [history], crash=False)
    write_input_file(
        tmp_path / "feed_commits",
        "feed_commits",
        [("f", 1, 29, timestamp_at(590)), ("f", 2, 1_999, timestamp_at(99_999))],
    )
    job = CommitMatcher(spark, str(tmp_path / "output"))
    inputs = [
        stream_table(spark, str(tmp_path / table), table)
        for table in ("feed_batches", "feed_commits")
    ]
    finish(
        query := job.start(*inputs, str(tmp_path / "checkpoint"), available_now=True)
    )
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 4
    assert (
        spark.read.parquet(f"{tmp_path}/output/matches/changes/version=1").count() == 1
    )
    assert collect_multiset(job.read().filter("NOT timed_out")) == Counter(
        [(29, "f", timestamp_at(590), False)]
    )


def test_late_line_gets_next_offset_after_crash_between_writes(spark, tmp_path):
    first_batch = {
        "feed_lines": [(5, "f", timestamp_at(5), "b"), (9, "f", timestamp_at(1), "a")]
    }
    run_with_restarts(spark, tmp_path, OffsetAssigner, [first_batch])
    next(tmp_path.glob("output/marks/changes/version=0/*/_SUCCESS")).unlink()
    late_batch = {
        "feed_lines": [
            (2, "f", timestamp_at(0), "late"),
            (5, "f", timestamp_at(5), "b"),
            (2, "f", timestamp_at(0), "late"),
        ]
    }
    job = run_with_restarts(spark, tmp_path, OffsetAssigner, [late_batch], crash=False)
    assert collect_multiset(job.read().select("seq", "rsvp")) == Counter(
        enumerate(["a", "b", "late"])
    )


def test_rejected_commits_are_quarantined_with_previous_offset(spark, tmp_path):
    commits = [
        ("f", commit_no, seq, None)
        for commit_no, seq in enumerate([3, 3, 1, 2, None, 4])
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        CommitGuard,
        [{"feed_commits": commits[:3]}, {"feed_commits": commits[2:]}],
    )
    rejected_df = job.quarantine().select("commit_no", "seq", "prev_seq")
    assert collect_multiset(rejected_df) == Counter(
        [(2, 1, 3), (3, 2, 3), (4, None, 3)]
    )
    assert collect_multiset(job.read()) == Counter([("f", 4, 3, 3, 2)])


def assert_first_deliveries(actual: Counter, lines: list[dict]) -> None:
    expected_keys = {
        (line["feed"], line["rsvp"])
        for line in lines
        if (line["rsvp"] or "").strip(" \t")
    }
    assert Counter(row[:2] for row in actual.elements()) == Counter(expected_keys)
    assert set(actual) <= {
        (line["feed"], line["rsvp"], line["line_id"], line["received_at"])
        for line in lines
    }


def test_deduplicates_lines_by_feed_and_text(spark, tables_dir):
    actual = collect_multiset(streams.stream_drop_redeliveries(spark, tables_dir))
    assert_first_deliveries(actual, read_table_rows(tables_dir, "feed_lines"))


@pytest.mark.parametrize("remember", [None, "1 hour"])
def test_deduplication_state_survives_restart(spark, odd_dir, tmp_path, remember):
    batches = split_into_two_batches("feed_lines", repeat=10_000)
    job = run_with_restarts(
        spark, tmp_path, FirstDeliveries, batches, remember=remember
    )
    actual = collect_multiset(
        job.read().select("feed", "rsvp", "line_id", "received_at")
    )
    assert_first_deliveries(actual, read_table_rows(odd_dir, "feed_lines"))


def test_late_line_merges_two_sessions(spark, tmp_path):
    first_batch = {
        "feed_lines": [
            (1, "f", timestamp_at(0), None),
            (2, "f", timestamp_at(3_600), None),
        ]
    }
    assert (
        run_with_restarts(spark, tmp_path, Sessions, [first_batch], remember="1 hour")
        .read()
        .count()
        == 2
    )
    job = run_with_restarts(
        spark,
        tmp_path,
        Sessions,
        [{"feed_lines": [(3, "f", timestamp_at(1_800), "")]}],
        remember="1 hour",
    )
    assert collect_multiset(job.read()) == Counter(
        [("f", timestamp_at(0), timestamp_at(3_600), 3)]
    )


def test_max_lateness_drops_rows_for_closed_windows(spark, tmp_path):
    on_time_rows = [(1, "f", timestamp_at(0), "x"), (2, "f", timestamp_at(9_000), "x")]
    late_rows = [(3, "f", timestamp_at(1), "x")]
    batches = [{"feed_lines": on_time_rows}, {"feed_lines": late_rows}]
    job = run_with_restarts(
        spark, tmp_path, Throughput, batches, crash=False, max_lateness="1 hour"
    )
    assert collect_multiset(job.read().select("window_start", "n_lines")) == Counter(
        [(timestamp_at(0), 1), (timestamp_at(9_000), 1)]
    )


def test_alert_is_raised_during_stall_and_cleared_on_recovery(spark, tmp_path):
    stalled_batch = {
        "feed_lines": [
            (1, "quiet", timestamp_at(0), ""),
            (2, "busy", timestamp_at(3_000), ""),
            (3, "busy", timestamp_at(4_000), ""),
        ]
    }
    job = run_with_restarts(spark, tmp_path, StallAlerts, [stalled_batch])
    assert collect_multiset(job.read()) == Counter(
        [("quiet", timestamp_at(0), timestamp_at(3_600), None, True)]
    )
    job = run_with_restarts(
        spark,
        tmp_path,
        StallAlerts,
        [{"feed_lines": [(4, "quiet", timestamp_at(4_500), "")]}],
    )
    assert collect_multiset(job.read()) == Counter(
        [("quiet", timestamp_at(0), timestamp_at(3_600), timestamp_at(4_500), False)]
    )


def test_late_lines_shift_alert_and_never_clear_it_before_it_is_raised(spark, tmp_path):
    first_batch = {
        "feed_lines": [
            (1, "quiet", timestamp_at(1_000), ""),
            (2, "busy", timestamp_at(9_000), ""),
        ]
    }
    late_batch = {
        "feed_lines": [
            (3, "quiet", timestamp_at(500), ""),
            (4, "quiet", timestamp_at(3_000), ""),
        ]
    }
    job = run_with_restarts(spark, tmp_path, StallAlerts, [first_batch, late_batch])
    assert collect_multiset(job.read()) == Counter(
        [("quiet", timestamp_at(3_000), timestamp_at(6_600), None, True)]
    )
    assert (
        run_with_restarts(
            spark,
            tmp_path,
            StallAlerts,
            [{"feed_lines": [(5, "quiet", timestamp_at(6_000), "")]}],
        )
        .read()
        .isEmpty()
    )


def test_heartbeat_raises_alerts_when_all_feeds_are_idle(spark, tmp_path):
    write_input_file(
        tmp_path / "lines", "feed_lines", [(1, "only", timestamp_at(0), "")]
    )
    job = StallAlerts(spark, str(tmp_path / "output"))
    lines = with_heartbeat(stream_table(spark, str(tmp_path / "lines"), "feed_lines"))
    run_until(
        job.start(lines, str(tmp_path / "checkpoint")), lambda: not job.read().isEmpty()
    )
    assert collect_multiset(job.read()) == Counter(
        [("only", timestamp_at(0), timestamp_at(3_600), None, True)]
    )
