"""Tests for the quality rules and the quality classifier."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import queries
from feedwright.llm.quality_classifier import (
    FtrlConfig,
    score_quality,
    train_quality_model,
)
from feedwright.llm.quality_rules import fit_likelihood_ratio, apply_quality_rules
from feedwright.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_extra_columns_survive,
    collect_by_doc_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    copy_with_replaced_table,
    with_clashing_columns,
)
from tests.support import data_dir, read_table_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def get_ngram_buckets(text: str | None, bits: int) -> list[int]:
    words = TokenizedTexts(pa.array([text or ""]))
    return words.ngram_buckets(words.hashes(), bits).ravel().tolist()


def build_mixed_quality_corpus() -> list[str]:
    """Return synthetic texts where every fifth is low quality: uppercased with "!!", or pipe-delimited."""
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
    )
    return [
        (
            corruptions[seed % 2](generate_text(seed, 80))
            if seed % 5 == 0
            else generate_text(seed, 80)
        )
        for seed in range(400)
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    passage = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(2, 250_000),
        f"{passage} {generate_text(3, 70)} {passage}",
        generate_text(4, 19),
        generate_text(4, 20),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a ", "é<", "\n", "longer-than-eight "], k=n))
        for n in range(600)
    ]
    docs_df = with_clashing_columns(
        create_documents_from_texts(spark, texts), "kept", "N_WORDS", "trusted"
    )
    result_df = apply_quality_rules(
        docs_df, fit_likelihood_ratio(docs_df, docs_df.limit(0))
    )
    rows_by_id = collect_by_doc_id(result_df)
    assert {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == dict(enumerate(map(plain_measures, texts)))
    assert all(
        row.kept != row.base_failed and row.log_ratio == 0
        for row in rows_by_id.values()
    )
    assert_extra_columns_survive(result_df)


def test_likelihood_ratio_fits_on_all_rows_and_rejects_out_of_distribution_text(spark):
    texts = build_mixed_quality_corpus()
    docs_df = create_documents_from_texts(spark, texts)
    model = fit_likelihood_ratio(
        docs_df,
        docs_df.filter("doc_id % 5 = 1").unionAll(docs_df.filter("doc_id = 1")),
        bits=12,
    )
    words = TokenizedTexts(pa.array(texts))
    buckets = words.ngram_buckets(words.hashes(), 12)
    raw_counts, target_counts = (
        np.bincount(subset.ravel(), minlength=4096)
        for subset in (buckets, buckets[:, words.text % 5 == 1])
    )
    assert np.allclose(
        model.log_ratios,
        np.log(
            (target_counts + 8)
            / (raw_counts * target_counts.sum() / raw_counts.sum() + 8)
        ),
        atol=1e-5,
    )
    rows_by_id = collect_by_doc_id(apply_quality_rules(docs_df, model))
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == set(
        range(0, 400, 5)
    )
    for row in rows_by_id.values():
        assert row.log_ratio == pytest.approx(
            np.mean(model.log_ratios[get_ngram_buckets(row.text, 12)]), abs=1e-5
        )


def test_quality_verdicts_query_matches_reference_metrics_and_labels(spark):
    sf_dir = data_dir("sf0.01")
    rows_by_id = collect_by_doc_id(queries.quality_verdicts(spark, sf_dir))
    for doc in read_table_rows(sf_dir, "documents"):
        assert rows_by_id[doc["doc_id"]][1:7] == plain_measures(doc["text"])
    for label in read_table_rows(sf_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_ftrl_update_matches_paper_and_l1_yields_exact_zeros():
    example = (np.array([0, 1]), np.array([1.0, 0.01]))
    weights = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=2, epochs=1).fit(
        [example], np.array([1.0]), 3
    )
    assert weights.tolist() == [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2), 0, 0]


def test_classifier_trains_on_bounded_sample_with_null_and_duplicate_labels(spark):
    docs_df = with_clashing_columns(
        create_documents_from_texts(
            spark, [*build_mixed_quality_corpus(), *EDGE_CASE_TEXTS]
        ),
        "score",
        "label",
        "shard",
    )
    quality = F.when(F.col("doc_id") % 7 > 0, (F.col("doc_id") % 5 > 0).cast("int"))
    labels_df = docs_df.filter("doc_id < 300").select(
        "doc_id", quality.alias("quality")
    )
    model = train_quality_model(
        docs_df.unionAll(docs_df), labels_df.unionAll(labels_df), max_examples=200
    )
    scored_df = score_quality(docs_df, model)
    rows_by_id = collect_by_doc_id(scored_df)
    assert all(
        (rows_by_id[doc_id].score >= 0.5) == (doc_id % 5 > 0)
        for doc_id in range(300, 400)
    )
    assert (
        all(0 <= row.score <= 1 for row in rows_by_id.values())
        and rows_by_id[400].score == rows_by_id[401].score
    )
    assert_extra_columns_survive(scored_df)
    intercept, length_weights, ngram_weights = np.split(
        model.weights, [1, -(1 << model.bits)]
    )
    for row in rows_by_id.values():
        n_words, counts = len(WORD_PATTERN.findall(row.text or "")), Counter(
            get_ngram_buckets(row.text, model.bits)
        )
        margin = (intercept[0] + length_weights[n_words.bit_length()]) / 2
        margin += sum(
            ngram_weights[bucket] * math.sqrt(count / n_words)
            for bucket, count in counts.items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_untrained_model_scores_neutral_and_empty_input_stays_empty(spark):
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(empty_df, empty_df.withColumn("quality", F.lit(1)))
    assert (
        score_quality(create_documents_from_texts(spark, ["a"]), model).first().score
        == 0.5
    )
    assert (
        score_quality(empty_df, model).isEmpty()
        and apply_quality_rules(
            empty_df, fit_likelihood_ratio(empty_df, empty_df)
        ).isEmpty()
    )


def test_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tmp_path
):
    sf_dir = data_dir("sf0.01")
    rows_by_id = collect_by_doc_id(queries.quality_scores(spark, sf_dir))
    labels = read_table_rows(sf_dir, "labels")
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    assert (
        len(held_out) > 50
        and np.mean(
            [rows_by_id[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        >= 0.95
    )
    labels = [
        row | {"quality": row["quality"] ^ rows_by_id[row["doc_id"]].held_out}
        for row in labels
    ]
    assert (
        collect_by_doc_id(
            queries.quality_scores(
                spark, copy_with_replaced_table(sf_dir, tmp_path, "labels", labels)
            )
        )
        == rows_by_id
    )
