from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from feedwright.llm import queries, queries_sql, vector_search
from feedwright.llm.vector_search import (
    quantise_vector,
    search_tile,
    compute_segment_statistics,
    top_k_inner_products,
)
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.support import data_dir, collect_multiset

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(rows: list[tuple], query_ids: list[int], k: int) -> Counter:
    vectors = {
        vec_id: vector for vec_id, vector in rows if None not in (vec_id, vector)
    }
    expected = Counter()
    for query_id in set(query_ids) & vectors.keys():
        scored = [
            (-sum(x * y for x, y in zip(vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


def test_shorter_segments_give_tighter_upper_bounds():
    vectors = np.random.default_rng(0).integers(-99, 99, (60, 32))
    bounds = [
        (stats := compute_segment_statistics(vectors, length)) @ stats.T
        for length in (16, 4, 2, 1)
    ]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert np.allclose(bounds[-1], vectors @ vectors.T)


@pytest.mark.parametrize("magnitude", [2, 1_000, 400_000_000])
def test_blocked_search_matches_brute_force(spark, as_if_large, magnitude):
    rng = np.random.default_rng(magnitude)
    rows = [
        (vec_id, rng.integers(-magnitude, magnitude, 11).tolist())
        for vec_id in range(-20, 300)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(300, 400)] + rows[:30]
    rows += [(400, None), (410, []), (420, [magnitude]), (None, rows[1][1])]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "rank", "score", "query_block"
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        queries_per_block=20,
        candidates_per_block=150,
    )
    assert collect_multiset(result_df) == brute_force_knn(
        rows, list(range(-20, 430, 10)), 5
    )


def test_prunes_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.cumsum(np.random.default_rng(0).integers(-9, 10, (4_000, 64)), axis=1)
    table = pa.table({"id": range(4_000), "vector": list(vectors)})
    n_scored = []
    original_products = vector_search._products

    def products_spy(left, right, rows, columns):
        n_scored.append(len(rows) * (left.dtype.kind == "i"))
        return original_products(left, right, rows, columns)

    monkeypatch.setattr(vector_search, "_products", products_spy)
    assert (
        search_tile(table[:40], table, 10, (16, 4, 2)).num_rows == 400
        and sum(n_scored) < 0.05 * 40 * 4_000
    )


def test_skips_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    embeddings = [
        [0.5, -0.0001],
        [1.0, 2.0],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id INT, embedding ARRAY<FLOAT>"
    )
    vectors_df = vectors_df.withColumn("vector", quantise_vector("embedding", 1024))
    score = 512 * 1024 - 2048
    assert collect_multiset(top_k_inner_products(vectors_df, vectors_df)) == Counter(
        [(0, 1, 1, score), (1, 1, 0, score)]
    )
    assert (
        top_k_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
        and top_k_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_includes_large_magnitude_vectors_and_raises_only_if_returned_score_overflows(
    spark,
):
    embeddings = [
        (0, [1.0, 0.0]),
        (1, [3e6, 0.0]),
        (2, [2.0, 1e30]),
        (3, [-1e30, 0.0]),
        (4, [9.0]),
        (4, [0.5]),
    ]
    vectors_df = spark.createDataFrame(embeddings, "vec_id INT, embedding ARRAY<FLOAT>")
    vectors_df = vectors_df.withColumn("vector", quantise_vector("embedding", 1024))
    result_df = top_k_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=3)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3_000_000 << 20),
        (0, 2, 2, 2 << 20),
        (0, 3, 4, 1 << 19),
    ]
    with pytest.raises(PySparkException, match="0 and 3 does not fit"):
        top_k_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=4).collect()


def test_exact_top_k_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.1")
    expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, sf_dir, "embeddings")
    assert collect_multiset(queries.exact_top_k(spark, sf_dir)) == Counter(expected)
