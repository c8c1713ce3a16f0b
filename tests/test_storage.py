from __future__ import annotations

import gc
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedwright import storage
from feedwright.storage import (
    UpsertTable,
    VersionedFolder,
    materialize,
    publish,
    make_scratch_path,
    get_shared_dir,
    write_once,
)
from tests.support import get_executed_plan, collect_multiset, create_df

SCHEMA = "key STRING, value BIGINT"


def test_committed_version_is_never_overwritten(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path), SCHEMA)
    assert folder.read().isEmpty()
    assert folder.write(create_df(spark, SCHEMA, [("a", 1)]), 0)
    assert not folder.write(create_df(spark, SCHEMA, [("b", 2)]), 0)
    assert folder.write(create_df(spark, SCHEMA, [("c", 3)]), 10)
    assert collect_multiset(folder.read()) == Counter([("a", 1), ("c", 3)])
    assert collect_multiset(folder.read([10, 11])) == Counter([("c", 3)])
    assert collect_multiset(folder.read_before(10)) == Counter([("a", 1)])
    assert folder.next_version() == 11


def test_uncommitted_files_are_ignored_but_not_deleted(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path), SCHEMA)
    folder.write(create_df(spark, SCHEMA, [("half written", 1)]))
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    uncommitted_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException):
        folder.write(
            create_df(spark, SCHEMA, [("a", 1)]).withColumn(
                "key", F.raise_error("lost").cast("string")
            )
        )
    assert folder.read().isEmpty()
    assert folder.write(create_df(spark, SCHEMA, [("whole", 2)]))
    assert collect_multiset(folder.read()) == Counter([("whole", 2)])
    assert uncommitted_files < set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("name", ["with space", "odd[1]{a,b}*?", "a=b"])
def test_write_once_supports_special_characters_in_path(spark, tmp_path, name):
    assert collect_multiset(
        write_once(create_df(spark, SCHEMA, [("a", 1)]), str(tmp_path / name))
    ) == Counter([("a", 1)])


def test_publish_supports_empty_partitioned_table(spark, tmp_path):
    assert publish(
        create_df(spark, SCHEMA, []), str(tmp_path), partition_by=["key"]
    ).isEmpty()


def test_publish_returns_latest_data_and_write_once_keeps_first_write(spark, tmp_path):
    for value in (5, 9):
        df = create_df(spark, SCHEMA, [("a", value)])
        assert collect_multiset(publish(df, str(tmp_path / "published"))) == Counter(
            [("a", value)]
        )
        assert collect_multiset(write_once(df, str(tmp_path / "pinned"))) == Counter(
            [("a", 5)]
        )


def test_unreferenced_checkpoint_is_garbage_collected(spark):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
        )

    referenced_df = materialize(spark.range(3))
    before = list_checkpoints()
    deadline = time.monotonic() + 60
    assert (
        materialize(referenced_df) is referenced_df
        and materialize(spark.range(4)).count() == 4
    )
    while list_checkpoints() - before:
        assert time.monotonic() < deadline
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert referenced_df.count() == 3


def test_size_estimates_stay_bounded_in_iterative_self_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = materialize(df.join(df, "id"))
    assert (
        df._jdf.logicalPlan().stats().sizeInBytes() < 1 << 64
        and df.count() == 3
        and materialize(df) is df
    )


def test_upserts_are_merged_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    states = [{}]
    for version, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {}, {None: 5}, {"b": 0}, {"c": 7}]
    ):
        assert table.upsert(create_df(spark, SCHEMA, list(changes.items())), version)
        states.append(states[-1] | changes)
    assert not table.upsert(create_df(spark, SCHEMA, [("a", 99)]), 6)
    assert collect_multiset(table.read()) == Counter(states[-1].items())
    for version, state in enumerate(states):
        assert collect_multiset(table.read(before=version)) == Counter(state.items())
    assert {file.split("/")[-4] for file in table.read(before=6).inputFiles()} == {
        "snapshots"
    }


def test_upsert_does_not_replace_newer_row_with_older_row(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], newest_by=["value"], snapshot_every=2
    )
    for version, value in enumerate([5, 9, 3]):
        table.upsert(create_df(spark, SCHEMA, [("a", value)]), version)
    assert collect_multiset(table.read()) == Counter([("a", 9)])
    assert "EqualTo(key,a)" in get_executed_plan(table.read().filter("key = 'a'"))


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession, since a real session's checkpoint directory cannot be changed."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert make_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert make_scratch_path(cluster_session, "job") != make_scratch_path(
        cluster_session, "job"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_micro_batch_reads_state_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    schema = "key STRING, value BIGINT"
    patterns = []
    original_glob_paths = storage.glob_paths
    table = storage.UpsertTable(
        spark, str(tmp_path / "a [b] {c}"), schema, ["key"], snapshot_every=2
    )
    for version in range(5):
        table.upsert(
            create_df(spark, schema, [(f"key{version % 3}", version)]), version
        )

    def glob_paths_spy(spark, folder, pattern):
        patterns.append(pattern)
        return original_glob_paths(spark, folder, pattern)

    monkeypatch.setattr(storage, "glob_paths", glob_paths_spy)
    assert sorted(table.read(before=5).collect()) == [
        ("key0", 3),
        ("key1", 4),
        ("key2", 2),
    ]
    assert patterns == [
        "{version=3/attempt=*/_SUCCESS}",
        "{version=4/attempt=*/_SUCCESS}",
    ]
