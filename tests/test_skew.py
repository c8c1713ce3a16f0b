"""Tests for the operators that mitigate data skew by distributing a hot key across tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.operators import components
from feedwright.operators.offsets import read_ranges
from feedwright.operators.scan import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from feedwright.operators.spread import explode_range, lookup_join
from feedwright.sources.tables import read_tables
from tests.support import (
    get_executed_plan,
    collect_multiset,
    session_settings,
    create_df,
)


@pytest.fixture(params=["one slice", "many slices"])
def slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_python_reference(spark, slicing, by):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["a", "z", None]),
            rng.choice([None, 1, 2]),
            i,
            rng.choice([None, rng.randrange(99)]),
        )
        for i in range(300)
    ]
    result_df = with_running_aggregates(
        create_df(spark, "key STRING, time BIGINT, id BIGINT, value BIGINT", rows),
        by,
        ["time", "id"],
        place=count_before(),
        before=sum_before("value"),
        after=sum_after("value"),
        greatest=max_before("value"),
        least=min_after("value"),
    )
    expected = Counter()
    for row in rows:
        group = sorted(
            (r for r in rows if not by or r[0] == row[0]),
            key=lambda r: (r[1] is None, r[1], r[2]),
        )
        index = group.index(row)
        preceding, following = (
            [r[3] for r in frame if r[3] is not None]
            for frame in (group[:index], group[index + 1 :])
        )
        expected[
            *row,
            index,
            sum(preceding),
            sum(following),
            max(preceding, default=None),
            min(following, default=None),
        ] += 1
    assert collect_multiset(result_df) == expected


def test_running_aggregates_handle_empty_input(spark, slicing):
    assert with_running_aggregates(
        create_df(spark, "key STRING, id BIGINT", []),
        ["key"],
        ["id"],
        place=count_before(),
    ).isEmpty()


def test_running_aggregates_distribute_single_group_across_partitions(
    spark, as_if_large
):
    df = spark.range(20_000).withColumns(
        {"feed": F.lit("hot"), "time": F.lit(None).cast("timestamp")}
    )
    numbered_df = with_running_aggregates(
        df, ["feed"], ["time", "id"], place=count_before()
    )
    assert get_max_partition_fraction(numbered_df.filter("place = id")) < 0.4
    assert numbered_df.filter("place <> id").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["-1", "40b", "10MB"])
def test_lookup_join_matches_standard_join(spark, how, threshold):
    keys = ["hot"] * 40 + ["unknown"] * 30 + [None] * 30 + ["a", "a", "b", "c"]
    df = create_df(spark, "key STRING, n INT", [(key, 1) for key in keys])
    lookup_df = create_df(
        spark,
        "key STRING, value INT",
        [("hot", 1), ("a", None), ("b", 2), ("unused", 3), (None, 4)],
    )
    expected = collect_multiset(df.join(lookup_df, "key", how))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, lookup_df, ["key"], how)
        assert collect_multiset(joined_df) == expected
        assert joined_df.columns == df.join(lookup_df, "key", how).columns
        assert ("_salt" in get_executed_plan(joined_df)) == (threshold != "10MB")


def test_shuffled_lookup_join_scans_input_once(spark, as_if_large, odd_dir):
    log, positions = read_tables(spark, odd_dir, "feed_log", "feed_positions")
    assert (
        get_executed_plan(lookup_join(log, positions, ["feed"])).count("FileScan") == 1
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(40_000, numPartitions=32).select(join_key.alias("id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = lookup_join(
            skewed_df, spark.range(40_000).withColumn("value", F.col("id") + 1), ["id"]
        )
        assert get_max_partition_fraction(joined_df) < 0.2


def test_explode_range_emits_each_value_once(spark):
    ranges = [(0, 0), (3, 2), (-5, 5), (2**63 - 9, 2**63 - 1), (None, 4)]
    result_df = explode_range(
        create_df(spark, "low BIGINT, high BIGINT", ranges),
        "low",
        "high",
        "n",
        run_length=4,
    )
    assert collect_multiset(result_df) == Counter(
        (low, high, n) for low, high in ranges[:4] for n in range(low, high + 1)
    )


def test_explode_range_distributes_large_range_across_partitions(spark):
    range_df = create_df(spark, "low BIGINT, high BIGINT", [(1, 100_000)])
    assert (
        get_max_partition_fraction(
            explode_range(range_df, "low", "high", "n", run_length=500)
        )
        < 0.4
    )


def test_component_merge_is_deterministic_regardless_of_edge_order(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 50)
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(300)]
    edge_dfs = [
        create_df(spark, "node BIGINT, parent BIGINT", rows).coalesce(1)
        for rows in (edges, edges[::-1])
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        first, second = (
            collect_multiset(components.merge_components_per_partition(df))
            for df in edge_dfs
        )
    assert first == second and first.total() > 200


@pytest.mark.parametrize(("n_copies", "n_retries"), [(6_000, 1), (1, 6_000), (90, 70)])
def test_read_ranges_distributes_hot_offset_across_partitions(
    spark, as_if_large, n_copies, n_retries
):
    ids_df = spark.range(n_copies + 3, numPartitions=16)
    log = ids_df.selectExpr(
        "'f' AS feed", f"if(id < {n_copies}, 5, 100 + id - {n_copies}) AS seq"
    )
    retries = [(batch_id, "f", 4, 5, None) for batch_id in range(n_retries)]
    result_df = read_ranges(
        log,
        create_df(spark, "feed_batches", [*retries, (-1, "f", 100, 999, None)]),
        task_rows=100,
    )
    expected = {(batch_id, "f", 5): n_copies for batch_id in range(n_retries)} | {
        (-1, "f", 101): 1,
        (-1, "f", 102): 1,
    }
    assert (
        collect_multiset(result_df) == expected
        and get_max_partition_fraction(result_df) < 0.6
    )
