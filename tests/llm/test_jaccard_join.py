from __future__ import annotations

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import jaccard_join, queries, queries_sql
from feedwright.llm.jaccard_join import (
    JaccardJoin,
    choose_min_matches,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    create_documents_from_texts,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import data_dir, collect_multiset

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: float
) -> dict[int, tuple[int, int, int]]:
    sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if sets[left]
        and len(sets[left] & sets[right])
        >= min_similarity * len(sets[left] | sets[right])
    ]
    component_ids = list(range(len(texts)))
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    }


def build_edge_case_corpus() -> list[str | None]:
    """Build texts with dense and sparse clusters, a similarity chain, shared boilerplate and tiny vocabularies."""
    base_text = generate_text(1, 160)
    boilerplate = generate_text(2, 120)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\t\n"),
    ]
    texts += [apply_random_edits(base_text, seed, seed % 5) for seed in range(90)]
    texts += [
        f"{boilerplate} {generate_text(100 + n_words, n_words)}"
        for n_words in range(0, 70, 2)
    ]
    chain_words = generate_text(3, 700).split(" ")
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 400, 10)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    texts += [
        generate_text(4, 9_000),
        apply_random_edits(generate_text(4, 9_000), 0, 100),
        *(generate_text(seed, 50) for seed in range(500, 540)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("join", "count_links"),
    [
        (JaccardJoin(4, 0.85), True),
        (JaccardJoin(5, 0.8, tile_side=8), True),
        (JaccardJoin(5, 0.8, tile_side=8), False),
        (JaccardJoin(2, 0.5, max_matches=3, tile_side=16), False),
    ],
    ids=str,
)
def test_components_and_link_counts_match_brute_force(
    spark, as_if_large, join, count_links
):
    texts = build_edge_case_corpus()
    n_columns = 2 + count_links
    actual = (
        jaccard_components(
            create_documents_from_texts(spark, texts), join, count_links=count_links
        )
        .drop("n_rows")
        .collect()
    )
    expected = brute_force_clusters(texts, join.shingle_words, join.threshold)
    assert {row[0]: row[1:] for row in actual} == {
        doc_id: values[:n_columns] for doc_id, values in expected.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[5:] + ["x"])]
    actual = collect_by_doc_id(
        jaccard_components(
            create_documents_from_texts(spark, texts), JaccardJoin(4, 0.85)
        )
    )
    assert [
        (actual[doc_id].n_shingles, actual[doc_id].component_id) for doc_id in range(3)
    ] == [(20, 0), (17, 0), (16, 2)]


def test_prefix_extends_over_rare_shingles_and_stops_at_frequent_ones():
    assert choose_min_matches(np.array([1] * 40), 20, 100, max_matches=8) == 8
    assert (
        choose_min_matches(np.array([1] * 22 + [12] * 18), 20, 100, max_matches=8) == 3
    )
    assert (
        choose_min_matches(np.array([1] * 20 + [12] * 20), 20, 100, max_matches=8) == 1
    )


def test_tile_count_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    base_text = generate_text(1, 300)
    tile_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(sets, parts, tiles, join):
        tile_counts.append(tiles.count())
        return original_verify(sets, parts, tiles, join)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    docs_df = create_documents_from_texts(
        spark, [apply_random_edits(base_text, seed, 1) for seed in range(800)]
    )
    components_df = (
        jaccard_components(docs_df, JaccardJoin(tile_side=10))
        .select("component_id")
        .distinct()
    )
    assert components_df.collect() == [(0,)] and sum(tile_counts) < 300


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    base_text = generate_text(1, 200)
    unrelated_text = generate_text(2, 200)
    rows = [
        (7, base_text),
        (7, base_text),
        (9, apply_random_edits(base_text, 0, 1)),
        (-3, unrelated_text),
        (4, unrelated_text),
        (5, None),
        (6, None),
        (8, ""),
    ]
    rows += [(None, base_text), (10, "b"), (10, "a")]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "stays", "digest", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (7, base_text),
        (-3, unrelated_text),
        (5, None),
        (6, None),
        (8, ""),
        (None, base_text),
        (10, "a"),
    ]
    assert collect_multiset(
        deduplicated_df.filter(F.col("stays") == "mine").select("doc_id", "text")
    ) == Counter(expected)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(
        create_documents_df(spark, []), count_links=True
    ).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)


def test_jaccard_classes_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(queries_sql.JACCARD_CLASSES, input_dir, "documents")
    assert collect_multiset(queries.jaccard_classes(spark, input_dir)) == Counter(
        expected
    )
