from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedwright.llm import queries
from feedwright.llm.columns import with_word_count
from feedwright.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_extra_columns_survive,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_dir, collect_multiset


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return targets


def assert_exact_mix(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    targets = reference_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row.source_size == sum(r.size for r in source_rows)
            for row in source_rows[:3]
        )
        assert (
            source_rows[0].target == pytest.approx(targets[source])
            and abs(sum(r.taken for r in source_rows) - targets[source]) <= 0.5
        )
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert not epochs or (max(epochs) <= 3 and max(epochs) - min(epochs) <= 1)
        assert sum(not epoch.is_integer() for epoch in epochs) <= 1


@pytest.fixture
def sized(spark):
    rng = random.Random(0)
    sources = ["hot"] * 40 + ["B", "a", "a", "￮", "\U0001f600", "", None, None]
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randint(0, 30)) or None,
            None,
            rng.choice(sources),
        )
        for doc_id in range(500)
    ]
    return with_word_count(
        create_documents_df(
            spark, [*rows, (500, None, None, "empty"), (501, "x", None, "tiny")]
        ),
        "size",
    )


def test_each_source_meets_its_capped_word_target(spark, as_if_large, sized):
    plan_df = plan_mix(
        with_clashing_columns(sized, "target", "weight", "epochs"),
        assign_cyclic_weights(sized),
    )
    assert_exact_mix(plan_df.collect())
    assert_extra_columns_survive(plan_df)


def test_samples_documents_in_hash_order_including_very_long_ones(spark, sized):
    docs_df = sized.unionAll(
        with_word_count(
            create_documents_df(spark, [(999, generate_text(1, 200_000), None, "hot")]),
            "size",
        )
    )
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df), seed=3).withColumn(
        "key", F.xxhash64("doc_id", "size", F.lit(3))
    )
    rows = sorted(plan_df.drop("text").collect(), key=lambda row: row.key)
    sampled_words = Counter()
    remaining_budget = {row.source: int(row.target + 0.5) for row in rows}
    for row in rows * 3:
        sampled_words[row.doc_id] += (
            n_words := min(row.size, remaining_budget[row.source])
        )
        remaining_budget[row.source] -= n_words
    assert {row.doc_id: row.taken for row in rows} == dict(
        sampled_words
    ) and sampled_words[999] > 0


def test_sample_depends_on_seed_but_not_partitioning(spark, sized):
    def collect_sample(docs_df, seed):
        return collect_multiset(
            plan_mix(docs_df, assign_cyclic_weights(docs_df), seed=seed).select(
                "doc_id", "taken"
            )
        )

    assert (
        collect_sample(sized, 0)
        == collect_sample(sized.repartition(7), 0)
        != collect_sample(sized, 1)
    )


def test_apply_mix_outputs_planned_word_counts(spark, sized):
    plan_df = plan_mix(sized, assign_cyclic_weights(sized))
    plan_rows = {row.doc_id: row for row in plan_df.collect()}
    word_counts = Counter()
    for row in apply_mix(plan_df).collect():
        assert plan_rows[row.doc_id].text.startswith(row.text)
        word_counts[row.doc_id] += len(WORD_PATTERN.findall(row.text))
    assert word_counts == Counter(
        {doc_id: row.taken for doc_id, row in plan_rows.items() if row.taken}
    )


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_not_sampled(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [(1, "a b c d", None, "x")] * 3
        + [(2, "a b", None, "y"), (None, "a", None, "z")],
    )
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", None), ("absent", 5.0)], "source STRING, weight DOUBLE"
    )
    plan_df = plan_mix(with_word_count(docs_df, "size"), weights_df, share=0.4)
    assert collect_multiset(plan_df.select("source", "taken")) == Counter(
        {("x", 2): 3, ("y", 0): 1, ("z", 0): 1}
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_documents_df(spark, []).withColumn("size", F.lit(0))
    assert apply_mix(plan_mix(empty_df, assign_cyclic_weights(empty_df))).isEmpty()


def test_source_mix_matches_reference_targets(spark):
    assert_exact_mix(queries.source_mix(spark, data_dir("sf0.01")).collect())
