"""Tests for RSVP loading, graph operators and approximate aggregates, checked against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.jobs.rsvps import load_rsvps
from feedwright.jobs.warehouse import DIMENSIONS, Warehouse
from feedwright.operators import estimates, schema_profile
from feedwright.operators.components import connected_components
from feedwright.operators.overlap import compute_feed_overlap
from feedwright.operators.schema_profile import profile_fields
from feedwright.plans import rsvps
from feedwright.plans.rsvps_sql import RSVP_WAREHOUSE_LOAD, RSVPS
from feedwright.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    get_executed_plan,
    collect_multiset,
    run_sql,
    create_df,
)


def run_exact_query(query: str, input_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"WITH {RSVPS} {query}", input_dir).to_pylist()
    ]


def test_every_distinct_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "feed_lines")
    valid_df, quarantine_df = load_rsvps(lines, str(tmp_path))
    ids = collect_multiset(valid_df.select("line_id")) + collect_multiset(
        quarantine_df.select("line_id")
    )
    assert ids == collect_multiset(lines.select("line_id").distinct())
    assert collect_multiset(quarantine_df.drop("verdict")) <= collect_multiset(lines)
    assert set(collect_multiset(quarantine_df.select("verdict"))) == {
        ("not_json",),
        ("not_rsvp",),
    }


def test_connected_components_on_long_paths_and_large_stars(spark, as_if_large):
    ids = random.Random(3).sample(range(-(2**62), 2**62, 2**40), 1_200)
    components = [ids[:400], sorted(ids[400:800]), ids[800:]]
    edges = [pair for path in components[:2] for pair in zip(path, path[1:])]
    edges += [(max(components[2]), leaf) for leaf in components[2]] + [(5, 5)]
    random.Random(4).shuffle(edges)
    result = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", edges).repartition(4)
    )
    assert collect_multiset(result) == Counter(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


def test_feed_overlap_pairs_many_mirrored_feeds_across_tiles(spark, as_if_large):
    rows = [
        (f"f{feed:02}", rsvp, timestamp_at(0))
        for feed in range(12)
        for rsvp in (1, 2, 100 + feed)
    ]
    result = compute_feed_overlap(
        create_df(spark, "feed STRING, rsvp_id BIGINT, modified_at TIMESTAMP", rows),
        tile_size=3,
    )
    assert collect_multiset(result) == Counter(
        (f"f{a:02}", f"f{b:02}", 2, 3, 3, 0.5) for b in range(12) for a in range(b)
    )


def assert_close_counts(result, exact_counts: list[tuple]) -> None:
    estimated = {(country, day): n for country, day, n in result.collect()}
    assert result.count() == len(estimated) == len(exact_counts)
    assert all(estimated[country, day] >= 1 for country, day, _ in exact_counts)
    assert all(
        abs(estimated[country, day] - n) <= max(0.05 * n, 2)
        for country, day, n in exact_counts
    )


def assert_close_quantiles(result, delays: list[tuple]) -> None:
    by_feed = {row.feed: row for row in result.collect()}
    assert len(by_feed) == len(delays)
    for feed, values in delays:
        row, values, n = by_feed[feed], sorted(values), len(values)
        assert (row.n_delays, row.max_ms) == (n, values[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms
        for percentile in (50, 95, 99):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = min(math.ceil((percentile + 1) * n / 100), n)
            assert (
                values[min_rank - 1] <= row[f"p{percentile}_ms"] <= values[max_rank - 1]
            )


def assert_heavy_hitters(result, exact_counts: list[tuple]) -> None:
    totals = Counter()
    for feed, _, n in exact_counts:
        totals[feed] += n
    reported = {
        (feed, group): (n, n_feed) for feed, group, n, n_feed in result.collect()
    }
    for feed, group, n in exact_counts:
        if (feed, group) in reported:
            estimate, n_feed = reported.pop((feed, group))
            assert (
                n_feed == totals[feed]
                and n >= 0.04 * n_feed
                and abs(estimate - n) <= 0.01 * n_feed
            )
        else:
            assert n * 20 < totals[feed]
    assert not reported


def test_approx_distinct_members_are_within_five_percent(spark, tables_dir):
    exact_counts = run_exact_query(
        """SELECT country, day, count(DISTINCT member_id) FROM (SELECT *, modified_at::DATE AS day FROM rsvps)
           WHERE member_id IS NOT NULL GROUP BY country, ROLLUP (day)""",
        tables_dir,
    )
    assert_close_counts(rsvps.approx_distinct_members(spark, tables_dir), exact_counts)


def test_delay_quantiles_are_within_one_percent_rank_error(spark, tables_dir):
    delays = run_exact_query(
        """SELECT feed, list(epoch_us(received_at) // 1000 - epoch_ms(modified_at)) FROM rsvps
           WHERE received_at IS NOT NULL GROUP BY feed""",
        tables_dir,
    )
    assert_close_quantiles(rsvps.approx_delivery_delay(spark, tables_dir), delays)


def test_approx_busy_groups_finds_all_heavy_hitters(spark, tables_dir):
    exact_counts = run_exact_query(
        "SELECT feed, group_id, count(*) FROM rsvps WHERE group_id IS NOT NULL GROUP BY ALL",
        tables_dir,
    )
    assert_heavy_hitters(rsvps.approx_busy_groups(spark, tables_dir), exact_counts)


@pytest.fixture
def more_than_a_sketch_holds(spark):
    """Return a feed that exceeds sketch capacity: group 0 has 5% of the lines, group 1 has 3.9%, the rest one each."""
    bucket = F.col("id") % 1_000
    return spark.range(300_000, numPartitions=8).select(
        F.lit("f").alias("feed"),
        F.lit("xa").alias("country"),
        F.when(bucket < 50, 0)
        .when(bucket < 89, 1)
        .otherwise(F.col("id"))
        .alias("group_id"),
        (F.col("id") % 200_000).alias("member_id"),
        F.lit(timestamp_at(0)).alias("modified_at"),
        F.timestamp_millis(
            F.unix_millis(F.lit(timestamp_at(0))) + F.col("id") * 7_919 % 300_000 - 9
        ).alias("received_at"),
    )


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(
    more_than_a_sketch_holds,
):
    lines = more_than_a_sketch_holds
    assert_close_counts(
        estimates.estimate_distinct_members(lines),
        [("xa", day, 200_000) for day in (timestamp_at(0).date(), None)],
    )
    assert_close_quantiles(
        estimates.estimate_delivery_delay(lines), [("f", range(-9, 299_991))]
    )
    assert_heavy_hitters(
        estimates.estimate_frequent_groups(lines),
        list(collect_multiset(lines.groupBy("feed", "group_id").count())),
    )


def test_member_estimates_are_independent_of_duplicates_order_and_partitioning(spark):
    def build_lines(ids):
        day = F.timestamp_seconds(F.col("id") % 2 * 86_400)
        return ids.select(
            F.lit("xa").alias("country"),
            F.col("id").alias("member_id"),
            day.alias("modified_at"),
        )

    unique_ids = spark.range(50_000, numPartitions=1)
    duplicated_ids = (
        unique_ids.unionAll(spark.range(0, 50_000, 3))
        .unionAll(unique_ids)
        .repartition(7)
        .sortWithinPartitions(F.hash("id"))
    )
    estimated = collect_multiset(
        estimates.estimate_distinct_members(build_lines(unique_ids))
    )
    assert estimated == collect_multiset(
        estimates.estimate_distinct_members(build_lines(duplicated_ids))
    )
    assert all(
        abs(n - (25_000 if day else 50_000)) < 0.025 * n for _, day, n in estimated
    )


def test_high_cardinality_json_keys_are_profiled_without_python_udfs(
    spark, as_if_large
):
    payloads = [
        f'{{"k{n}":{{"in":-1.5e3}},"both":"x\\":1","both":[{n}]}}' for n in range(500)
    ]
    payloads.append('{"a" : "" , ":1x":true,"a.b":null,"a":{"b":null}}')
    profile = profile_fields(
        create_df(
            spark,
            "feed_lines",
            [(n, "f", None, payload) for n, payload in enumerate(payloads)] * 2,
        )
    )
    expected = [
        (f"k{n}{path}", json_type, 1)
        for n in range(500)
        for path, json_type in (("", "object"), (".in", "number"))
    ]
    expected += [("both", "string", 500), ("both", "array", 500)]
    expected += [
        ("a", "string", 1),
        ("a", "object", 1),
        (":1x", "boolean", 1),
        ("a.b", "null", 1),
    ]
    assert collect_multiset(profile.select("path", "json_type", "n_lines")) == Counter(
        expected
    )
    assert "Python" not in get_executed_plan(profile)


def test_deeply_nested_json_is_profiled_in_few_passes(spark, monkeypatch):
    materialize = schema_profile.materialize
    passes = []
    monkeypatch.setattr(
        schema_profile, "materialize", lambda df: passes.append(df) or materialize(df)
    )
    payloads = ['{"a":' * 40 + "{}" + "}" * 40, '{"":{"":"{x}"}}', " { } "]
    profile = profile_fields(
        create_df(
            spark,
            "feed_lines",
            [(n, "f", None, payload) for n, payload in enumerate(payloads)],
        )
    )
    expected = [(".".join("a" * depth), "object", 1) for depth in range(1, 41)]
    expected += [("", "object", 1), (".", "string", 1)]
    assert (
        collect_multiset(profile.select("path", "json_type", "n_lines"))
        == Counter(expected)
        and len(passes) == 5
    )


def test_profile_ignores_leading_whitespace(spark):
    profile = profile_fields(
        create_df(spark, "feed_lines", [(0, "f", None, ' \t{"a":1}')])
    )
    assert collect_multiset(profile.select("path", "json_type", "n_lines")) == Counter(
        [("a", "number", 1)]
    )


def test_warehouse_loads_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "feed_lines")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(lines.filter("line_id % 2 = 1"))
    next(tmp_path.glob("fact/changes/*/*/_SUCCESS")).unlink()
    for _ in range(2):
        warehouse.load(lines.filter("line_id % 2 <> 1"))
        assert_matches_sql(warehouse.named_facts(), RSVP_WAREHOUSE_LOAD, odd_dir)
    for name in DIMENSIONS:
        ids = collect_multiset(warehouse.table(name).select(f"{name}_id"))
        assert ids == Counter(
            run_exact_query(
                f"SELECT DISTINCT {name}_id FROM rsvps WHERE {name}_id IS NOT NULL",
                odd_dir,
            )
        )
    assert warehouse.table("group").columns == [
        "group_id",
        "group_name",
        "city",
        "country",
        "topics",
    ]
