from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import queries
from feedwright.llm.language_id import identify_language, train_language_model
from tests.llm.corpus import (
    assert_extra_columns_survive,
    collect_by_doc_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    copy_with_replaced_table,
    with_clashing_columns,
)
from tests.support import data_dir, read_table_rows

# Synthetic languages. The first is written in two scripts.
ALPHABETS = [
    ("two", "abcdefgh"),
    ("two", "абвгдежз"),
    ("one", "efghijkl"),
    ("other", "mnopqrsé"),
]


def examples() -> list[tuple]:
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS[seed % 4][1]), ALPHABETS[seed % 4][0])
        for seed in range(240)
    ]
    return [
        *rows,
        *rows[:9],
        (900, None, "one"),
        (901, "123", "digits"),
        (902, generate_text(1, 40, "uvwxyz"), None),
    ]


def reference_feature_vector(text: str, idf: np.ndarray) -> np.ndarray:
    """Return the L2-normalized TF-IDF vector of hashed byte bigrams and trigrams from space-padded words."""
    counts = Counter()
    shift = 33 - len(idf).bit_length()
    for padded in (
        b"  %s " % word
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ):
        ngrams = (
            padded[end - size : end]
            for end in range(3, len(padded) + 1)
            for size in (2, 3)
        )
        counts.update(
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> shift for ngram in ngrams
        )
    vector = np.zeros(len(idf))
    vector[list(counts)] = (1 + np.log(list(counts.values()))) * idf[list(counts)]
    return vector / np.linalg.norm(vector)


def test_learns_centroid_per_script_and_rejects_unknown_languages(spark):
    model = train_language_model(
        create_documents_df(spark, examples()), max_examples_per_language=50
    )
    assert (
        set(model.languages) == {"one", "two", "other"} and len(model.languages) <= 12
    )
    known_texts = [
        generate_text(999, n_words, alphabet)
        for n_words in (60, 100_000)
        for _, alphabet in ALPHABETS
    ]
    texts = [
        *known_texts,
        known_texts[0].upper(),
        generate_text(1, 60, "uvwxyz"),
        "漢字かな" * 30,
        None,
        "",
        "12 ?! \U0001f600",
    ]
    result_df = identify_language(
        with_clashing_columns(
            create_documents_from_texts(spark, texts), "language", "rejected"
        ),
        model,
    )
    predictions = [row for _, row in sorted(collect_by_doc_id(result_df).items())]
    assert [row.language for row in predictions] == [
        language for language, _ in ALPHABETS
    ] * 2 + ["two"] + ["und"] * 5
    assert predictions[8].similarity == predictions[0].similarity and all(
        0 <= row.similarity <= 1 for row in predictions
    )
    assert all(
        row.rejected and row.nearest_language != "und" for row in predictions[9:11]
    )
    assert all(
        (row.nearest_language, row.similarity) == ("und", 0) for row in predictions[11:]
    )
    assert_extra_columns_survive(result_df)
    for row in (*predictions[:4], *predictions[8:11]):
        assert row.similarity == pytest.approx(
            max(model.centroids @ reference_feature_vector(row.text, model.idf)),
            abs=1e-4,
        )


def test_model_is_independent_of_partitioning(spark):
    model_a, model_b = (
        train_language_model(create_documents_df(spark, examples(), n_partitions))
        for n_partitions in (1, 5)
    )
    assert np.array_equal(model_a.idf, model_b.idf) and np.array_equal(
        model_a.centroids, model_b.centroids
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert (
        identify_language(create_documents_from_texts(spark, ["words"]), model)
        .first()
        .language
        == "und"
    )
    assert identify_language(create_documents_df(spark, []), model).isEmpty()


def test_learns_hundreds_of_languages_and_breaks_ties_alphabetically(spark):
    texts = [chr(0x4E00 + i) * 3 + " " + chr(0x9000 - 7 * i) * 2 for i in range(513)]
    rows = [(i, text, f"l{i:03}") for i, text in enumerate([*texts, texts[0]])]
    result_df = identify_language(
        create_documents_from_texts(spark, texts),
        train_language_model(create_documents_df(spark, rows), bits=12),
    )
    assert {
        doc_id: row.language for doc_id, row in collect_by_doc_id(result_df).items()
    } == {row[0]: row[2] for row in rows[:-1]}


def test_rejects_more_labels_than_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(create_documents_df(spark, examples()), max_languages=2)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    predictions = collect_by_doc_id(queries.language_predictions(spark, input_dir))
    held_out = [
        doc
        for doc in read_table_rows(input_dir, "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        len(held_out) > 250
        and np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    relabeled_docs = [
        doc | {"lang": "xx"} if predictions[doc["doc_id"]].held_out else doc
        for doc in read_table_rows(input_dir, "documents")
    ]
    assert (
        collect_by_doc_id(
            queries.language_predictions(
                spark,
                copy_with_replaced_table(
                    input_dir, tmp_path, "documents", relabeled_docs
                ),
            )
        )
        == predictions
    )
