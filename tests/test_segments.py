"""Tests for SegmentedLog: file pruning on reads, and which files retention deletes, rewrites or keeps."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedwright.jobs.segments import SegmentedLog
from feedwright.operators.offsets import trim_committed
from feedwright.schemas import SchemaError
from feedwright.storage import VersionedFolder
from tests.support import timestamp_at, write_input_file, collect_multiset, create_df

FILE_BYTES = 30_000
POSITIONS = {"long": 2_999, "small0": 7}


def create_sample_log(spark):
    long_feed_rows = [("long", seq, None, f"{seq:020}") for seq in range(-300, 6_000)]
    return create_df(
        spark,
        "feed_log",
        long_feed_rows + [(f"small{n % 9}", n // 9, None, None) for n in range(180)],
    )


def read_segment_files(folder: Path) -> dict[Path, list[dict]]:
    return {
        file: pq.read_table(file).to_pylist()
        for file in (folder / "files").glob("*/part-*")
    }


def count_scanned_files(df) -> int:
    """Execute a simple file scan and return its ``numFiles`` metric."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "log [1]"


@pytest.fixture
def store(spark, folder) -> SegmentedLog:
    store = SegmentedLog(spark, str(folder), FILE_BYTES)
    store.append(create_sample_log(spark))
    return store


def test_range_reads_scan_only_matching_files(spark, store, folder):
    range_df = store.read_range("long", 1_030, 1_040)
    assert (
        count_scanned_files(store.read()) == len(read_segment_files(folder)) >= 10
        and count_scanned_files(range_df) == 1
    )
    assert sorted(row.seq for row in range_df.collect()) == list(range(1_031, 1_041))
    assert (
        not store.read_range("Long", None, 9).inputFiles()
        and not store.read_range("long", 9, 9).inputFiles()
    )

    ranges = [
        ("long", 255, 257),
        ("long", 5_990, 1 << 40),
        ("small3", None, 1),
        ("long", 4_000, 3_000),
        ("no", 0, 9),
    ]
    result_df = store.read_ranges(
        create_df(
            spark,
            "feed_batches",
            [(n, *feed_range, None) for n, feed_range in enumerate(ranges)],
        )
    )
    expected_keys = {("long", seq) for seq in (256, 257, *range(5_991, 6_000))} | {
        ("small3", 0),
        ("small3", 1),
    }
    expected_files = {
        file.name
        for file, rows in read_segment_files(folder).items()
        if expected_keys & {(r["feed"], r["seq"]) for r in rows}
    }
    assert collect_multiset(result_df.select("feed", "seq")) == Counter(expected_keys)
    assert {
        path.rpartition("/")[2] for path in result_df.inputFiles()
    } == expected_files


def test_retention_rewrites_only_boundary_files(spark, store, folder):
    positions = create_df(spark, "feed_positions", list(POSITIONS.items()))
    before = read_segment_files(folder)
    retain_flags = {
        file: {row["seq"] > POSITIONS.get(row["feed"], -1) for row in rows}
        for file, rows in before.items()
    }
    untouched = {
        file: file.read_bytes() for file in before if retain_flags[file] == {True}
    }
    boundary_files = [file for file in before if len(retain_flags[file]) == 2]
    for file in before.keys() - boundary_files:
        file.write_bytes(b"made unreadable, so that opening it fails the job")
    report = store.retain(positions)
    assert before.keys() & set((folder / "files").glob("*/part-*")) == untouched.keys()
    for file, content in untouched.items():
        file.write_bytes(content)

    after = read_segment_files(folder)
    assert (
        len(untouched) >= 3
        and len(before) - len(untouched) - len(boundary_files) >= 3
        and len(boundary_files) <= 2
    )
    assert sum(len(after[file]) for file in after.keys() - before.keys()) < sum(
        len(before[file]) for file in boundary_files
    )
    assert collect_multiset(store.read()) == collect_multiset(
        trim_committed(create_sample_log(spark), positions)
    )
    assert collect_multiset(report.filter("action = 'cut'")) == Counter(
        [("long", 11, "cut", 184, 72, 3_000, 3_071), ("small0", 0, "cut", 8, 12, 8, 19)]
    )
    assert (
        store.retain(positions).filter("action <> 'kept'").isEmpty()
        and read_segment_files(folder) == after
    )


def test_interrupted_retention_resumes_without_data_loss(
    spark, store, folder, monkeypatch
):
    def simulate_crash(*_) -> None:
        raise OSError("a crash after the rewrite")

    positions = create_df(spark, "feed_positions", list(POSITIONS.items()))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="a crash"):
        patch.setattr(VersionedFolder, "write", simulate_crash)
        store.retain(positions)
    reopened_store = SegmentedLog(spark, str(folder), FILE_BYTES)
    files_after_crash = read_segment_files(folder)
    assert collect_multiset(reopened_store.read()) == collect_multiset(
        create_sample_log(spark)
    )

    reopened_store.retain(positions)
    assert collect_multiset(reopened_store.read()) == collect_multiset(
        trim_committed(create_sample_log(spark), positions)
    )
    assert files_after_crash.keys() < read_segment_files(folder).keys()
    assert (
        len(reopened_store.free())
        == len(read_segment_files(folder)) - len(reopened_store.read().inputFiles())
        > 3
    )


def test_empty_store_accepts_appends_and_splits_skewed_segment(spark, folder):
    store = SegmentedLog(spark, str(folder), FILE_BYTES)
    empty_positions = create_df(spark, "feed_positions", [])
    store.append(create_df(spark, "feed_log", []))
    assert store.read().isEmpty() and store.retain(empty_positions).isEmpty()
    duplicates_df = spark.range(8_000, numPartitions=8)
    store.append(
        duplicates_df.selectExpr(
            "'f' AS feed", "5 AS seq", "timestamp(NULL) AS ts", "'' AS payload"
        )
    )
    store.append(create_df(spark, "feed_log", [("f", 6, None, "later")]))
    assert max(map(len, read_segment_files(folder).values())) <= 2_000
    report = store.retain(create_df(spark, "feed_positions", [("f", 5)]))
    assert (
        collect_multiset(report) == Counter([("f", 0, "cut", 8_000, 1, 6, 6)])
        and len(read_segment_files(folder)) == 1
    )


def test_compaction_merges_small_files_and_skips_full_files(spark, folder):
    store, reader = (SegmentedLog(spark, str(folder), FILE_BYTES) for _ in range(2))
    assert store.compact() == 0 and reader.read().isEmpty()
    store.append(
        create_df(
            spark, "feed_log", [("full", seq, None, "x" * 80) for seq in range(200)]
        )
    )
    (full_file,) = read_segment_files(folder)
    for seq in range(3):
        store.append(
            create_df(
                spark,
                "feed_log",
                [("a", seq, None, None), *[("b", seq, None, "copy")] * 2],
            )
        )
    before = collect_multiset(reader.read())
    assert count_scanned_files(reader.read_range("a", None, 9)) == 3
    assert store.compact() == 3 and store.compact() == 0
    assert (
        count_scanned_files(reader.read_range("a", None, 9)) == 1
        and collect_multiset(reader.read()) == before
    )
    assert (
        full_file in read_segment_files(folder)
        and len(list((folder / "files").iterdir())) == 2
    )


def test_micro_batch_append_is_idempotent_after_retention(spark, folder):
    store = SegmentedLog(spark, str(folder))
    batch_df = create_df(spark, "feed_log", [("f", 0, None, None)])
    store.append(batch_df, batch_id=0)
    store.retain(create_df(spark, "feed_positions", [("f", 0)]))
    SegmentedLog(spark, str(folder)).append(batch_df, batch_id=0)
    assert store.read().isEmpty()
    with pytest.raises(ValueError, match="lacks a micro-batch"):
        store.append(batch_df, batch_id=2)
    SegmentedLog(spark, str(folder)).append(batch_df, batch_id=1)
    assert store.read().count() == 1


def test_adopted_table_is_pruned_and_trimmed_without_modifying_source_files(
    spark, folder, tmp_path
):
    table_path = tmp_path / "old [log] 100% a+b"
    store = SegmentedLog(spark, str(folder))
    for start_seq in range(0, 1_200, 300):
        write_input_file(
            table_path,
            "feed_log",
            [("f", seq, None, str(seq)) for seq in range(start_seq, start_seq + 300)],
        )
    original_contents = {file: file.read_bytes() for file in table_path.iterdir()}
    store.adopt(str(table_path))
    store.adopt(str(table_path))
    assert (
        not read_segment_files(folder)
        and store.read().count() == 1_200
        and count_scanned_files(store.read_range("f", 310, 320)) == 1
    )

    store.retain(create_df(spark, "feed_positions", [("f", 499)]))
    assert store.compact() == 0 and [
        len(rows) for rows in read_segment_files(folder).values()
    ] == [100]
    assert collect_multiset(store.read()) == Counter(
        ("f", seq, None, str(seq)) for seq in range(500, 1_200)
    )
    assert {
        file: file.read_bytes() for file in table_path.iterdir()
    } == original_contents


def test_adopt_rejects_hive_partitioned_table(spark, folder, tmp_path):
    create_df(spark, "feed_log", [("f", 0, None, "x")]).write.partitionBy(
        "feed"
    ).parquet(str(tmp_path / "by-feed"))
    with pytest.raises(SchemaError, match="'feed' is missing"):
        SegmentedLog(spark, str(folder)).adopt(str(tmp_path / "by-feed"))


def test_read_period_scans_only_files_overlapping_time_range(spark, folder, tmp_path):
    table_path = tmp_path / "by-time"
    store = SegmentedLog(spark, str(folder))
    for start_seq in range(0, 1_024, 256):
        write_input_file(
            table_path,
            "feed_log",
            [
                ("f", seq, timestamp_at(seq) if seq % 2 else None, None)
                for seq in range(start_seq, start_seq + 256)
            ],
        )
    write_input_file(
        table_path,
        "feed_log",
        [
            ("stepped", 0, timestamp_at(9_000), None),
            ("stepped", 1, timestamp_at(302), None),
        ],
    )
    store.adopt(str(table_path))
    result_df = store.read_period(timestamp_at(301), timestamp_at(305))
    assert (
        count_scanned_files(result_df) == 2
        and count_scanned_files(
            store.read_period(timestamp_at(301), timestamp_at(305), "f")
        )
        == 1
    )
    assert collect_multiset(result_df.select("feed", "seq")) == Counter(
        [("f", 301), ("f", 303), ("stepped", 1)]
    )
    assert not store.read_period(timestamp_at(305), timestamp_at(301)).inputFiles()


def test_expire_removes_only_leading_expired_segments_and_leaves_no_gaps(spark, folder):
    expired = [
        ("dead", 0, timestamp_at(1)),
        ("dead", 300, timestamp_at(2)),
        ("stepped", 0, timestamp_at(99)),
        ("stepped", 1, None),
    ]
    retained = [
        ("stepped", 256, timestamp_at(1)),
        ("stepped", 257, timestamp_at(100)),
        ("stepped", 512, timestamp_at(2)),
    ]
    retained += [
        ("untimed", 0, None),
        ("untimed", 256, timestamp_at(1)),
        ("below zero", -5, timestamp_at(200)),
    ]
    store = SegmentedLog(spark, str(folder))
    store.append(
        create_df(spark, "feed_log", [(*row, None) for row in expired + retained])
    )
    report = store.expire(timestamp_at(100))
    assert collect_multiset(store.read().drop("payload")) == Counter(retained)
    assert collect_multiset(
        report.filter("action <> 'kept'").select("feed", "segment_no", "n_removed")
    ) == Counter([("dead", 0, 1), ("dead", 1, 1), ("stepped", 0, 2)])
