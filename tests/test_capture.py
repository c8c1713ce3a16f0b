"""Tests for the capture jobs: output file contents and restart behavior."""

from __future__ import annotations

import csv
import json
import os
import subprocess
import sys
import time
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from feedwright.schemas import RSVP_RECORD_SCHEMA, SchemaError
from feedwright.sources.tables import stream_table
from feedwright.streaming.capture import (
    FAILED_RESPONSE_SCHEMA,
    TRACED_RECORD_SCHEMA,
    capture_landing_files,
    capture_lines,
    capture_responses,
)
from feedwright.streaming.lifecycle import finish
from feedwright.streaming.sinks import read_files, to_files
from tests.conftest import NON_UTC_TIME_ZONE
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    timestamp_at,
    delete_last_checkpoint_commit,
    write_input_file,
    read_orc_records,
    collect_multiset,
)


@pytest.fixture
def paths(tmp_path) -> tuple[str, str, str]:
    (tmp_path / "source").mkdir()
    return tuple(str(tmp_path / name) for name in ("source", "output", "checkpoint"))


def read_data_files(directory: str) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in Path(directory).glob("part-*")}


@pytest.mark.parametrize("file_format", ["json", "orc", "csv", "parquet"])
def test_edge_case_text_round_trips_and_restart_adds_no_duplicates(
    spark, paths, file_format
):
    source, output, _ = paths
    for received_at in (timestamp_at(7.9), None):
        write_input_file(
            Path(source),
            "feed_lines",
            [(1, "f", received_at, text) for text in EDGE_CASE_TEXTS * 2],
        )
    for _ in range(2):
        finish(
            capture_lines(
                spark, *paths, file_format, max_files_per_batch=1, available_now=True
            )
        )
    expected = Counter(
        (timestamp, text)
        for timestamp in (timestamp_at(7), None)
        for text in EDGE_CASE_TEXTS * 2
    )
    assert (
        collect_multiset(read_files(spark, output, RSVP_RECORD_SCHEMA, file_format))
        == expected
    )


def test_output_files_are_readable_without_spark(spark, tmp_path):
    line = '{"k": "6,9", "sure": "100%"} '
    write_input_file(
        tmp_path / "source", "feed_lines", [(1, "f", timestamp_at(7.5), line)]
    )
    for file_format in ("json", "csv", "orc"):
        job_paths = (
            str(tmp_path / name)
            for name in ("source", file_format, f"{file_format}-checkpoint")
        )
        finish(capture_lines(spark, *job_paths, file_format, available_now=True))
    (json_bytes,), (csv_bytes,) = (
        read_data_files(tmp_path / file_format).values()
        for file_format in ("json", "csv")
    )
    assert json.loads(json_bytes) == {
        "timestamp": "2024-03-08T00:00:07.000Z",
        "rsvp": line,
    }
    assert list(csv.reader([csv_bytes.decode()])) == [
        ["2024-03-08T00:00:07.000Z", line]
    ]
    assert read_orc_records(tmp_path / "orc") == [(timestamp_at(7), line)]


def test_orc_timestamps_are_independent_of_system_time_zone(spark, paths):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    write_input_file(Path(paths[0]), "feed_lines", [(1, "f", dst_gap_timestamp, "x")])
    command = [
        sys.executable,
        "-m",
        "feedwright",
        "--master",
        "local[1]",
        "capture",
        "--format",
        "orc",
        "--once",
    ]
    command += [
        f"--{name}={path}"
        for name, path in zip(("source", "output", "checkpoint"), paths)
    ]
    new_york_env = os.environ | {"TZ": "America/New_York"}
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=new_york_env,
        check=True,
        timeout=300,
    )
    assert collect_multiset(
        read_files(spark, paths[1], RSVP_RECORD_SCHEMA, "orc")
    ) == Counter([(dst_gap_timestamp, "x")])
    assert read_orc_records(Path(paths[1])) == [(dst_gap_timestamp, "x")]
    assert spark.conf.get("spark.sql.session.timeZone") == NON_UTC_TIME_ZONE


def test_orc_is_rejected_on_non_utc_jvm_without_changing_its_time_zone(spark, paths):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    write_input_file(Path(paths[0]), "feed_lines", [(1, "f", timestamp_at(0), "x")])
    try:
        time_zone_class.setDefault(time_zone_class.getTimeZone("Asia/Tokyo"))
        with pytest.raises(RuntimeError, match="Asia/Tokyo"):
            capture_lines(spark, *paths, "orc", available_now=True)
        with pytest.raises(RuntimeError, match="Asia/Tokyo"):
            read_files(spark, paths[1], RSVP_RECORD_SCHEMA, "orc")
        assert time_zone_class.getDefault().getID() == "Asia/Tokyo"
    finally:
        time_zone_class.setDefault(original_zone)


@pytest.mark.parametrize("sink_had_committed", [True, False])
def test_interrupted_batch_is_written_exactly_once_and_preserves_earlier_files(
    spark, paths, sink_had_committed
):
    source, output, checkpoint = paths

    def run_capture(run_no: int) -> None:
        finish(capture_lines(spark, *paths, run_no=run_no, available_now=True))

    write_input_file(
        Path(source), "feed_lines", [(1, "f", timestamp_at(0), "early")] * 2
    )
    run_capture(1)
    first_run_files = read_data_files(output)
    write_input_file(Path(source), "feed_lines", [(2, "f", None, "late")])
    run_capture(2)
    delete_last_checkpoint_commit(Path(checkpoint))
    if not sink_had_committed:
        for metadata_file in (Path(output) / "_spark_metadata").glob("*1*"):
            metadata_file.unlink()
    run_capture(3)
    run_capture(4)
    assert collect_multiset(read_files(spark, output, TRACED_RECORD_SCHEMA)) == {
        (1, timestamp_at(0), "early", 1): 2,
        (2, None, "late", 2 if sink_had_committed else 3): 1,
    }
    assert first_run_files.items() <= read_data_files(output).items()


def test_rejects_existing_output_with_new_checkpoint(spark, paths):
    source, output, checkpoint = paths
    write_input_file(Path(source), "feed_lines", [(1, "f", timestamp_at(0), "x")])
    finish(capture_lines(spark, *paths, available_now=True))
    with pytest.raises(ValueError, match="another checkpoint"):
        capture_lines(spark, source, output, f"{checkpoint}-new")


def test_capture_starts_with_empty_source_directory(spark, paths):
    finish(capture_lines(spark, *paths, available_now=True))
    assert read_files(spark, paths[1], RSVP_RECORD_SCHEMA).isEmpty()


def test_source_enforces_fixed_schema(spark, paths):
    write_input_file(
        Path(paths[0]),
        "line_id BIGINT, feed STRING, received_at TIMESTAMP",
        [(1, "f", timestamp_at(0))],
    )
    with pytest.raises(SchemaError, match="'rsvp' is missing"):
        capture_lines(spark, *paths)
    with pytest.raises(SchemaError, match="fixed schema"):
        stream_table(spark, paths[0], "feed_lines", schema=RSVP_RECORD_SCHEMA)


def test_rejects_unknown_file_format(spark, paths):
    with pytest.raises(ValueError, match="file format"):
        to_files(stream_table(spark, paths[0], "feed_lines"), *paths[1:], "xml")


def test_failed_responses_are_reported_and_not_ingested(spark, paths, tmp_path):
    (source, output, checkpoint), failures_path = paths, str(tmp_path / "failures")
    batches = [
        [
            (1, "f", timestamp_at(1.5), 200, "a\r\n\nb"),
            (2, "f", timestamp_at(2), 503, "<html>"),
        ],
        [(3, "g", None, None, "x")],
        [],
    ]
    for responses in batches:
        write_input_file(Path(source), "feed_responses", responses)
        finish(
            *capture_responses(
                spark, source, output, failures_path, checkpoint, available_now=True
            )
        )
    assert collect_multiset(read_files(spark, output, RSVP_RECORD_SCHEMA)) == Counter(
        (timestamp_at(1), line) for line in ("a", "", "b")
    )
    failures_df = read_files(spark, failures_path, FAILED_RESPONSE_SCHEMA)
    assert collect_multiset(failures_df) == Counter(
        [(2, "f", timestamp_at(2), 503), (3, "g", None, None)]
    )


def test_landing_files_are_ingested_once_in_bounded_batches(spark, paths):
    source, output, _ = paths
    start_time = int(time.time())
    # Synthetic input files, one of which contains invalid UTF-8.
    for name, content in {
        "1": b"a\r\n\n pad \rb\x0c\xc2\x85",
        "2": b"caf\xe9\n",
        "3": b"",
        "4": b"\n",
    }.items():
        (Path(source) / name).write_bytes(content)
    query = capture_landing_files(
        spark, *paths, max_files_per_batch=2, available_now=True
    )
    finish(query)
    assert len(query.recentProgress) == 2
    (Path(source) / "5").write_bytes(b"a\n")
    finish(capture_landing_files(spark, *paths, available_now=True))
    records = list(
        collect_multiset(read_files(spark, output, RSVP_RECORD_SCHEMA)).elements()
    )
    assert Counter(line for _, line in records) == Counter(
        ["a", "", " pad ", "b\x0c\x85", "caf\ufffd", "", "a"]
    )
    assert all(
        ingested_at.microsecond == 0
        and start_time <= ingested_at.timestamp() <= time.time()
        for ingested_at, _ in records
    )
