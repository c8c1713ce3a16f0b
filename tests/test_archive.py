from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime

import pytest

from feedwright.jobs.archive import (
    CompactedStore,
    backfill_archive,
    load_archive,
    repair_archive,
)
from tests.support import timestamp_at, read_orc_records, collect_multiset, create_df

# Synthetic malformed lines, mapped to their quarantine reason.
MALFORMED_LINES = {
    '{"timestamp":"2024-03-': "not_json",
    '{"timestamp":"soon","rsvp":"x"}': "bad_timestamp",
}


def make_record_json(timestamp: str, rsvp: str = "x") -> str:
    return json.dumps({"timestamp": timestamp, "rsvp": rsvp})


def create_archive_df(spark, files: dict[int, list[str]]):
    rows = [
        (file_id, line_no, "f", line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    return create_df(spark, "archive_lines", rows)


@pytest.mark.parametrize("job", [load_archive, repair_archive])
def test_malformed_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path, job):
    stored_df = job(
        create_archive_df(
            spark, {1: [make_record_json("2024-03-05T00:08:10.000Z"), *MALFORMED_LINES]}
        ),
        str(tmp_path),
    )
    assert collect_multiset(stored_df.select("json_line", "verdict")) == Counter(
        [(None, "ok"), *MALFORMED_LINES.items()]
    )


def test_repair_writes_json_lines_with_corrected_timestamps(spark, tmp_path):
    misscaled_lines = [
        make_record_json("1970-01-20T17:21:07.207Z"),
        make_record_json("1970-01-20T22:51:07.207+05:30"),
    ]
    repaired_df = repair_archive(
        create_archive_df(spark, {1: misscaled_lines}), str(tmp_path)
    )
    assert collect_multiset(repaired_df.select("timestamp", "repaired")) == {
        (datetime(2024, 1, 1, 0, 0, 7, tzinfo=UTC), True): 2
    }
    files = tmp_path.glob("*/*/verdict=ok/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [(record["timestamp"], record["rsvp"]) for record in records] == [
        ("2024-01-01T00:00:07.000Z", "x")
    ] * 2


def test_recompaction_overwrites_only_affected_day_partitions(spark, tmp_path):
    first_day = "2024-03-01T23:59:59.000Z"
    second_day = "2024-03-01T23:00:00.000-05:00"
    files = {
        file_id: [make_record_json(first_day), make_record_json(second_day, "old")]
        for file_id in range(30)
    }
    lines_df = create_archive_df(
        spark,
        files
        | {30: list(MALFORMED_LINES), 99: [make_record_json(first_day, "unlisted")]},
    )
    manifest_df = create_df(
        spark,
        "archive_manifest",
        [(file_id, "f", None) for file_id in [*range(31), 0, 0]],
    )
    store = CompactedStore(spark, str(tmp_path))

    def collect_stored_records() -> Counter:
        return collect_multiset(store.records().selectExpr("day(day)", "rsvp"))

    store.compact(lines_df.repartition(8), manifest_df)
    assert Counter(
        file.parent.name for file in tmp_path.glob("*/*/verdict=ok/*/*.orc")
    ) == {
        "day=2024-03-01": 1,
        "day=2024-03-02": 1,
    }
    orc_records = read_orc_records(next(tmp_path.glob("*/*/verdict=ok/day=2024-03-02")))
    assert orc_records == [(datetime(2024, 3, 2, 4, tzinfo=UTC), "old")] * 30
    store.compact(lines_df, manifest_df)
    assert collect_stored_records() == {(1, "x"): 30, (2, "old"): 30}
    store.compact(
        create_archive_df(spark, {0: [make_record_json(second_day, "new")]}),
        manifest_df,
    )
    assert collect_stored_records() == {(1, "x"): 30, (2, "new"): 1}
    assert collect_multiset(
        store.quarantine().select("json_line", "verdict")
    ) == Counter(MALFORMED_LINES.items())


def test_backfill_restores_missing_rows_quarantines_surplus_and_is_idempotent(
    spark, tmp_path
):
    timestamp = "2024-03-08T00:00:07.000Z"
    archived_lines = [
        make_record_json(timestamp, text)
        for text in ["thrice"] * 3 + ["trimmed"] * 2 + ["half"]
    ]
    lines_df = create_archive_df(
        spark,
        {
            1: [*archived_lines, *MALFORMED_LINES],
            2: [make_record_json(timestamp, "lost")],
        },
    )
    texts = ["thrice", "half", "half", "lost", None]
    log_rows = [
        ("f", seq, timestamp_at(7.5), text) for seq, text in enumerate(texts)
    ] * 2 + [("never archived", 0, timestamp_at(7), "x")]
    inputs = (
        create_df(spark, "feed_log", log_rows),
        lines_df,
        create_df(spark, "archive_manifest", [(1, "f", None)] * 2),
    )
    backfill_archive(*inputs, str(tmp_path))
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    for _ in range(2):
        backfilled_df = backfill_archive(*inputs, str(tmp_path))
        assert collect_multiset(
            backfilled_df.filter(backfilled_df.timestamp == timestamp_at(7)).select(
                "rsvp", "restored", "verdict"
            )
        ) == {
            ("thrice", False, "ok"): 1,
            ("thrice", False, "surplus"): 2,
            ("trimmed", False, "ok"): 2,
            ("half", False, "ok"): 1,
            ("half", True, "ok"): 1,
            ("lost", True, "ok"): 1,
        }
        assert collect_multiset(
            backfilled_df.filter("timestamp IS NULL").select("json_line", "verdict")
        ) == Counter(MALFORMED_LINES.items())
