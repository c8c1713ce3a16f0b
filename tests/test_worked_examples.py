"""Small test cases with hand-computed results, each illustrating one query rule. All data is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from feedwright.cli import get_builtin_queries
from tests.support import START, timestamp_at, write_input_file, collect_multiset

DAY = 86_400
LARGE_INT = 2**40


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query over the given tables and returns its rows as a multiset."""

    def run_query(query_name: str, **tables: list[tuple]) -> Counter:
        for table_name, rows in tables.items():
            write_input_file(tmp_path / f"{table_name}.parquet", table_name, rows)
        return collect_multiset(get_builtin_queries()[query_name](spark, str(tmp_path)))

    return run_query


def rsvp(
    rsvp_id: int, offset_seconds: float, response: object = "yes", **fields: object
) -> str:
    return json.dumps(
        {
            "rsvp_id": rsvp_id,
            "mtime": round(timestamp_at(offset_seconds).timestamp() * 1000),
            "response": response,
        }
        | fields
    )


def lines(*payloads: str) -> list[tuple]:
    """Build feed_lines rows for a single feed, with arrival times in argument order."""
    return [
        (line_id, "f", timestamp_at(line_id), payload)
        for line_id, payload in enumerate(payloads)
    ]


def test_commit_latency_uses_earliest_commit_covering_each_offset(run):
    log = [
        ("f", seq, timestamp_at(second), "x")
        for seq, second in enumerate([0, 2, 12, 13, 14])
    ] * 2
    log += [("f", 9, None, "untimed"), ("idle", 0, timestamp_at(0), "x")]
    commits = [
        ("f", 1, 0, timestamp_at(99)),
        ("f", 2, 2, timestamp_at(10)),
        ("f", 3, 3, timestamp_at(16)),
        ("f", 4, 4, None),
        ("F", 1, 9, timestamp_at(0)),
    ]
    # Latencies are 10, 8, 0 and 3 seconds; no timestamped commit covers offset 4.
    assert run("commit_latency", feed_log=log, feed_commits=commits) == Counter(
        [
            ("f", 4, 1, 3_000_000, 10_000_000, 10_000_000),
            ("idle", 0, 1, None, None, None),
        ]
    )


def test_backlog_peak_computes_record_and_byte_peaks_independently(run):
    log = [
        ("f", 0, timestamp_at(0), "a"),
        ("f", 1, timestamp_at(1), None),
        ("f", 2, timestamp_at(5), "ééé"),
        ("f", 2, timestamp_at(5), "ééé"),
    ]
    log += [("never held", 0, timestamp_at(5), "x")]
    commits = [("f", 1, 1, timestamp_at(5)), ("never held", 1, 0, timestamp_at(5))]
    actual = run("backlog_peak", feed_log=log, feed_commits=commits)
    assert actual == Counter([("f", 2, timestamp_at(1), 6), ("never held", 0, None, 0)])


def test_commit_overrun_compares_against_max_offset_at_commit_time(run):
    log = [
        ("f", 0, timestamp_at(10), "x"),
        ("f", 5, timestamp_at(20), "x"),
        ("f", 3, timestamp_at(30), "x"),
        ("f", 99, None, "x"),
    ]
    commits = [
        ("f", 1, 7, timestamp_at(9)),
        ("f", 2, 5, timestamp_at(19)),
        ("f", 3, 5, timestamp_at(20)),
        ("f", 4, 6, timestamp_at(40)),
        ("f", 4, 6, timestamp_at(40)),
    ]
    actual = run("commit_overrun_audit", feed_log=log, feed_commits=commits)
    assert actual == Counter([("f", 2, 5, 0, 5), ("f", 4, 6, 5, 1)])


def test_batch_tiling_compares_each_batch_with_max_previous_end_offset(run):
    offset_ranges = [
        (5, 5),
        (None, 9),
        (9, 19),
        (25, 30),
        (10, 12),
        (28, 40),
        (50, None),
        (41, 40),
    ]
    assert run(
        "batch_tiling_audit",
        feed_batches=[
            (batch_id, "f", *bounds, None)
            for batch_id, bounds in enumerate(offset_ranges)
        ],
    ) == Counter(
        [
            (0, "f", None, "empty", 0),
            (1, "f", None, "first", 0),
            (2, "f", 9, "ok", 0),
            (3, "f", 19, "gap", 6),
            (4, "f", 30, "overlap", 2),
            (5, "f", 30, "overlap", 2),
            (6, "f", 40, "invalid", 0),
            (7, "f", 40, "invalid", 0),
        ]
    )


def test_log_gap_audit_starts_after_consumer_position_and_handles_large_gaps(run):
    log = [("f", seq, None, None) for seq in (0, 7, 8, 8, LARGE_INT)] + [
        ("new", 2, None, None)
    ]
    assert run(
        "log_gap_audit",
        feed_log=log,
        feed_positions=[("f", 4), ("new", None), ("gone", 3)],
    ) == Counter(
        [("f", 5, 6, 2), ("f", 9, LARGE_INT - 1, LARGE_INT - 9), ("new", 0, 1, 2)]
    )


def test_planned_batches_are_contiguous_and_count_only_existing_offsets(run):
    log = [("f", seq, None, None) for seq in range(0, 430, 2)] * 2 + [
        ("done", 1, None, None)
    ]
    assert run(
        "backlog_batch_plan", feed_log=log, feed_positions=[("f", 9), ("done", 1)]
    ) == Counter(
        [("f", 0, 9, 208, 100), ("f", 1, 208, 408, 100), ("f", 2, 408, 428, 10)]
    )


def test_offset_reuse_ignores_exact_duplicates_and_distinguishes_null_from_empty(run):
    log = [("f", 0, timestamp_at(0), "x")] * 3 + [
        ("f", 1, None, None),
        ("f", 1, None, None),
        ("f", 1, None, ""),
    ]
    log += [
        ("f", 2, timestamp_at(1), "x"),
        ("f", 2, timestamp_at(2), "x"),
        ("f", 2, timestamp_at(2), "X"),
    ]
    assert run("log_offset_reuse", feed_log=log) == Counter(
        [("f", 1, 2, 3, None, None), ("f", 2, 3, 3, timestamp_at(1), timestamp_at(2))]
    )


def test_missing_offsets_count_toward_consumer_lag_but_not_backlog(run):
    log = [
        ("f", 2, timestamp_at(0), "old"),
        ("f", 4, timestamp_at(7), "é"),
        ("f", 4, timestamp_at(7), "é"),
        ("f", 4, timestamp_at(5), None),
        ("f", 9, None, "abc"),
    ]
    tables = {
        "feed_positions": [("f", 1), ("ahead", 50)],
        "feed_commits": [("f", 1, 3, None), ("f", 2, None, None)],
    }
    assert run(
        "consumer_lag", feed_log=[*log, ("ahead", 5, timestamp_at(0), "x")], **tables
    ) == Counter(
        [("f", 3, 9, 6, 3, 5, timestamp_at(5)), ("ahead", 50, 5, 0, 0, 0, None)]
    )


def test_seek_replays_from_first_offset_at_or_after_target_time(run):
    age_days_by_offset = {0: 7.5, 1: 5, 2: 6.5, 3: None, 7: 2.5}
    log = [
        ("f", seq, days and timestamp_at(-days * DAY), "x")
        for seq, days in age_days_by_offset.items()
    ] * 2
    expected_seeks = [(1, 4)] * 3 + [(7, 1)] * 2 + [(None, 0)] * 3
    expected = (
        ("f", START - timedelta(days=7 - day), *seek)
        for day, seek in enumerate(expected_seeks)
    )
    assert run("offset_seek_by_time", feed_log=log) == Counter(expected)


def test_alpha_run_audit_validates_records_against_per_run_length(run):
    records = [(1, None, value) for value in ("ab", "ab", "abc", "a ", None)] + [
        (2, None, "")
    ]
    actual = run(
        "alpha_run_audit",
        alpha_records=records,
        source_specs=[(1, "random_alpha", "+2", None, None, 5)],
    )
    # Chi-squared: two characters occur twice each, with an expected count of 4/62: 2 * 2**2 * 62/4 - 4.
    assert actual == Counter([(1, 5, 3, 1, 120.0), (2, 1, 0, 0, None)])


def test_archive_file_audit_classifies_complete_orphan_and_missing_files(run):
    archive_lines = [(1, 0, "f", "é"), (1, 1, "f", None), (2, 0, "f", "")]
    actual = run(
        "archive_file_audit",
        archive_lines=archive_lines,
        archive_manifest=[(1, "f", None)] * 2 + [(3, "f", None)],
    )
    assert actual == Counter(
        [(1, "complete", 2, 4), (2, "orphan", 1, 1), (3, "missing", 0, 0)]
    )


def test_archive_reconcile_uses_only_manifest_files_and_repairs_1970_timestamps(run):
    timestamps = {
        "true": "2024-03-08T01:00:00.000+01:00",
        "shrunk": "1970-01-20T18:57:36.000Z",
    }
    archived_records = [
        (1, "true", "twice"),
        (1, "shrunk", "twice"),
        (1, "shrunk", "once"),
        (2, "true", "lost"),
        (1, "true", "extra"),
    ]
    archive_lines = [
        (
            file_id,
            line_no,
            "f",
            json.dumps({"timestamp": timestamps[timestamp_key], "rsvp": payload}),
        )
        for line_no, (file_id, timestamp_key, payload) in enumerate(archived_records)
    ]
    log = [
        ("f", seq, timestamp_at(0), payload)
        for seq, payload in enumerate(["twice", "once", "lost", "lost"])
    ] * 2
    log += [("g", 0, timestamp_at(0), "x")]
    actual = run(
        "archive_reconcile",
        feed_log=log,
        archive_lines=archive_lines,
        archive_manifest=[(1, "f", None)] * 2,
    )
    assert actual == Counter(
        [
            ("f", timestamp_at(0), "twice", 0, 1, 2),
            ("f", timestamp_at(0), "lost", 2, 2, 0),
        ]
    )


def test_schema_profile_ignores_key_order_whitespace_array_elements_and_duplicates(run):
    feed_lines = lines(
        '{"a":{"B":1},"t":[{"x":1}]}',
        ' { "t" : null, "a" : {"B": 2.5} } ',
        '{"a":"{}"}',
        '{"a":1}{}',
        "[1]",
    )
    assert run(
        "rsvp_schema_profile", feed_lines=feed_lines + feed_lines[:1]
    ) == Counter(
        [
            ("a", "object", 2, timestamp_at(0), timestamp_at(1)),
            ("a.B", "number", 2, timestamp_at(0), timestamp_at(1)),
            ("t", "array", 1, timestamp_at(0), timestamp_at(0)),
            ("t", "null", 1, timestamp_at(1), timestamp_at(1)),
            ("a", "string", 1, timestamp_at(2), timestamp_at(2)),
        ]
    )


def test_response_history_intervals_are_contiguous_with_one_open_per_rsvp(run):
    feed_lines = lines(
        rsvp(1, 30, "no"),
        rsvp(1, 10),
        rsvp(1, 20),
        rsvp(1, 30, "Yes"),
        rsvp(1, 40, "Yes", guests="2"),
        rsvp(2, 0, 7),
    )
    assert run("rsvp_response_history", feed_lines=feed_lines * 2) == Counter(
        [
            (1, timestamp_at(10), timestamp_at(30), "yes", None),
            (1, timestamp_at(30), None, "Yes", None),
            (2, timestamp_at(0), None, None, None),
        ]
    )


def test_lateness_is_measured_from_max_event_time_per_feed(run):
    feed_lines = lines(
        rsvp(1, 1_000), rsvp(2, 400), rsvp(3, 399.999), rsvp(3, 399.999), "torn {"
    )
    actual = run(
        "late_rsvp_audit",
        feed_lines=[
            *feed_lines,
            feed_lines[2],
            (9, "other", timestamp_at(9), rsvp(4, 0)),
        ],
    )
    assert actual == Counter([(2, "f", 3, 600_001), (3, "f", 3, 600_001)])


def test_event_attendance_counts_only_latest_response_per_rsvp(run):
    old_event, new_event = (
        {"event_id": 7, "event_name": name} for name in ("Old", "New")
    )
    feed_lines = lines(
        rsvp(1, 9, "no", event=new_event),
        rsvp(1, 0, guests=5, event=old_event),
        rsvp(2, 1, guests=2, event=old_event),
        rsvp(3, 2, guests=-4, event=old_event),
        rsvp(4, 3, "YES", event=old_event),
        rsvp(5, 99),
    )
    assert run("event_attendance", feed_lines=feed_lines * 2) == Counter(
        [(7, "New", 2, 1, 1, 4)]
    )


def test_place_rollup_totals_match_at_every_level(run):
    places = [("xa", "Port", 1), ("xa", None, 1), ("xb", "Port", 2), (None, None, None)]
    payloads = (
        rsvp(
            rsvp_id,
            0,
            group={"group_country": country, "group_city": city},
            member={"member_id": member_id},
        )
        for rsvp_id, (country, city, member_id) in enumerate(places)
    )
    city_rows = [
        ("city", country, city, 1, int(member_id is not None))
        for country, city, member_id in places
    ]
    country_rows = [
        ("country", "xa", None, 2, 1),
        ("country", "xb", None, 1, 1),
        ("country", None, None, 1, 0),
    ]
    expected = (
        (level, date(2024, 3, 8), *rest)
        for level, *rest in [*city_rows, *country_rows, ("day", None, None, 4, 2)]
    )
    assert run(
        "rsvp_place_rollup", feed_lines=lines(*payloads, rsvp(9, 0, "no"))
    ) == Counter(expected)


def test_topic_trends_ranks_top_ten_and_compares_with_all_previous_day_topics(run):
    feed_lines = lines(
        rsvp(1, 0, group={"group_topics": list("abcdefghijk")}),
        rsvp(2, DAY, group={"group_topics": [" K", "k ", "", None, "É"]}),
        rsvp(3, DAY, group={"group_topics": ["k"]}),
    )
    first_day_rows = [
        (date(2024, 3, 8), rank, topic, 1, 0)
        for rank, topic in enumerate("abcdefghij", 1)
    ]
    second_day_rows = [
        (date(2024, 3, 9), 1, "k", 2, 1),
        (date(2024, 3, 9), 2, "É", 1, 0),
    ]
    assert run("topic_trends", feed_lines=feed_lines) == Counter(
        first_day_rows + second_day_rows
    )


def test_group_clustering_ignores_superseded_yes_responses(run):
    member_group_edges = [
        (1, 30),
        (1, 20),
        (2, 20),
        (2, 10),
        (2, 10),
        (10, 40),
        (1, 40),
    ]
    payloads = [
        rsvp(rsvp_id, 0, member={"member_id": member_id}, group={"group_id": group_id})
        for rsvp_id, (member_id, group_id) in enumerate(member_group_edges)
    ]
    actual = run("group_circles", feed_lines=lines(*payloads, rsvp(6, 1, "no")))
    assert actual == Counter(
        [(10, 10, 3, 2), (20, 10, 3, 2), (30, 10, 3, 2), (40, 40, 1, 1)]
    )
