"""Test MinHash connected components against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import group_links, queries, queries_sql
from feedwright.llm.minhash import MinHash, drop_near_duplicates, minhash_components
from feedwright.llm.stars import find_star_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_extra_columns_survive,
    create_documents_df,
    apply_random_edits,
    create_documents_from_texts,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import data_dir, create_df


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_components_match_brute_force_with_small_part_size(spark):
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 100)]
    words = [f"w{i}" for i in range(11)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base_text] * 3,
        base_text.upper(),
        *(apply_random_edits(base_text, seed, seed % 12) for seed in range(90)),
    ]
    texts += [
        *map(" ".join, (words, words[:9], words[3:])),
        generate_text(3, 30_000),
        apply_random_edits(generate_text(3, 30_000), 0, 9),
    ]
    texts += [
        f"{generate_text(4, 80)} {generate_text(seed, 5 + seed % 20)}"
        for seed in range(10, 50)
    ]
    random.Random(0).shuffle(texts)
    sets = [shingle_set(text, 2) for text in texts]
    pairs = combinations(
        (doc_id for doc_id, shingles in enumerate(sets) if shingles), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    components_df = minhash_components(
        create_documents_from_texts(spark, texts), MinHash(shingle_words=2, part_size=7)
    )
    assert sorted(components_df.collect()) == [
        (doc_id, len(sets[doc_id]), root, doc_id == root, 1)
        for doc_id, root in roots.items()
    ]


def test_minhash_classes_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    actual = sorted(queries.minhash_classes(spark, input_dir).collect())
    assert actual == sorted(
        run_sql(queries_sql.MINHASH_CLASSES, input_dir, "documents")
    )
    assert not all(row.kept for row in actual)


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    word_lists = [[f"{pair_id}x{i}" for i in range(50)] for pair_id in range(120)]
    texts = [
        " ".join(words[offset : offset + 45])
        for words in word_lists
        for offset in (0, 5)
    ]
    signatures = np.array(
        [list(signature) for signature in minhash.sketch(pa.array(texts))["signature"]]
    )
    matches = signatures[0::2] == signatures[1::2]
    assert (
        matches.mean() == pytest.approx(0.8, abs=0.01)
        and matches.mean(axis=1).std() < 0.03
    )
    assert matches.reshape(120, minhash.bands, -1).all(axis=2).mean() == pytest.approx(
        0.8**7, abs=0.02
    )
    assert minhash.miss_chance(0.8) < 4e-6 and minhash.miss_chance(0.2) > 0.999


def test_similarity_check_is_independent_of_candidate_batch_size():
    texts = [
        apply_random_edits(generate_text(1, 80), seed, seed % 9) for seed in range(40)
    ] + ["one", "ONE"]
    sets = [shingle_set(text, 2) for text in texts]
    is_similar = MinHash(shingle_words=2).set_test(pa.array(texts))
    for index, shingles in enumerate(sets):
        expected = [
            5 * len(shingles & other) >= 4 * len(shingles | other) for other in sets
        ]
        batch_results = [
            is_similar(index, candidates)
            for candidates in np.arange(len(sets)).reshape(-1, 2)
        ]
        assert (
            is_similar(index, np.arange(len(sets))).tolist()
            == np.concatenate(batch_results).tolist()
            == expected
        )


def test_tile_rows_scale_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_flood_tiles = group_links._flood_tiles
    tile_stats = []

    def flood_tiles_spy(tiles, payloads, predicate_factory):
        tile_stats.append(
            tiles.groupBy("group", "low", "high")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        return original_flood_tiles(tiles, payloads, predicate_factory)

    monkeypatch.setattr(group_links, "_flood_tiles", flood_tiles_spy)
    texts = [
        *(apply_random_edits(generate_text(1, 60), seed, 1) for seed in range(40))
    ] * 100 + [generate_text(2, 60)]
    payloads_df = create_documents_from_texts(spark, texts).select(
        "doc_id", F.col("text").alias("payload")
    )
    members_df = payloads_df.selectExpr("0L AS group", "doc_id", "1 AS weight")
    edges_df = group_links.link_within_groups(
        members_df, payloads_df, MinHash(shingle_words=2).set_test, part_size=100
    )
    assert find_star_components(edges_df).groupBy("parent").count().collect() == [
        (0, 3_999)
    ]
    assert (
        sum(n_rows for n_rows, _ in tile_stats) < 2.5 * len(texts)
        and max(max_tile_rows for _, max_tile_rows in tile_stats) < 200
    )


def test_preserves_connectivity_in_large_sparse_group(spark):
    def make_adjacency_predicate(payloads):
        values = payloads.to_numpy()
        return lambda index, candidates: abs(values[candidates] - values[index]) == 1

    values = dict(enumerate(random.Random(1).sample(range(150), 90)))
    rows = [
        (doc_id % 2, doc_id, 1 + doc_id % 3, value) for doc_id, value in values.items()
    ]
    members_df = create_df(
        spark, "group BIGINT, doc_id BIGINT, weight INT, payload BIGINT", rows
    )
    edges_df = group_links.link_within_groups(
        members_df,
        members_df.select("doc_id", "payload"),
        make_adjacency_predicate,
        part_size=6,
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if a % 2 == b % 2 and abs(values[a] - values[b]) == 1
    ]
    assert len(expected_edges) > 20 and reference_connected_components(
        values, edges_df.collect()
    ) == reference_connected_components(values, expected_edges)


def test_star_components_handle_chains_and_high_degree_nodes(spark, as_if_large):
    path = random.Random(3).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_star_components(
        create_df(spark, "one BIGINT, other BIGINT", [*edges, (None, 5)])
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_preserves_extra_columns_repeated_rows_and_null_ids(
    spark, as_if_large
):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, apply_random_edits(text, 0, 1)),
        (None, text),
        (2, text),
        (2, "another"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(
            create_documents_df(spark, rows), "kept", "group", "payload"
        )
    )
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        2,
        5,
        5,
        8,
        9,
    ]
    assert_extra_columns_survive(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert minhash_components(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)
