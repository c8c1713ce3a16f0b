from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwright.llm.columns import bounded_sample
from tests.support import collect_multiset


@pytest.mark.parametrize("limit", [1, 100, 5_000])
def test_sample_selects_rows_with_smallest_hashes(spark, limit):
    df = spark.range(3_000, numPartitions=7).select(
        F.nullif("id", F.lit(0)).alias("id")
    )
    expected = df.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(limit)
    assert collect_multiset(
        bounded_sample(df, "id", limit, seed=3)
    ) == collect_multiset(expected)


def test_lower_tiers_are_sampled_first(spark):
    df = spark.range(1_000)
    sampled_ids = [
        row.id
        for row in bounded_sample(df, "id", 250, tier=-(F.col("id") % 10)).collect()
    ]
    assert (
        sorted(row_id % 10 for row_id in sampled_ids)
        == [7] * 50 + [8] * 100 + [9] * 100
    )


def test_sort_input_is_bounded_regardless_of_partition_count(spark, monkeypatch):
    df = spark.range(200_000, numPartitions=50)
    sort_input_counts = []
    original_order_by = type(df).orderBy

    def spy_order_by(input_df, *keys):
        sort_input_counts.append(input_df.count())
        return original_order_by(input_df, *keys)

    monkeypatch.setattr(type(df), "orderBy", spy_order_by)
    assert (
        bounded_sample(df, "id", 1_000).count() == 1_000 <= sort_input_counts[0] < 2_500
    )


def test_empty_input_returns_empty_sample(spark):
    assert bounded_sample(spark.range(0), "id", 5).isEmpty()
