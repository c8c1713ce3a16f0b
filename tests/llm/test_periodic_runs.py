"""Test periodic run detection against a brute-force implementation of the definition."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm.periodic_runs import (
    find_periodic_runs,
    find_and_collapse_runs,
    split_at_unique_words,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_extra_columns_survive,
    collect_by_doc_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan


def reference_periodic_runs(
    words: list[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for the maximal runs at each lag, skipping those that have a smaller period."""
    vocabulary = {}
    ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
    runs = []
    for lag in range(1, len(ids) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(ids[lag:] == ids[:-lag], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] + lag - bounds[:, 0] >= max(min_words, 2 * lag)
        ].tolist():
            span = words[start : end + lag]
            if not any(
                span[smaller_lag:] == span[:-smaller_lag]
                for smaller_lag in range(1, lag)
            ):
                runs.append((start, len(span), lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_word_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def assert_matches_reference(texts: list[list[str]], min_words: int) -> None:
    runs, collapsed = find_and_collapse_runs(
        pa.array([" ".join(words) for words in texts]), min_words
    )
    for words, actual, collapsed_text in zip(
        texts, runs.to_pylist(), collapsed.to_pylist()
    ):
        expected = reference_periodic_runs(words, min_words)
        assert [tuple(run.values()) for run in actual] == expected
        assert collapsed_text == (
            " ".join(collapse_word_runs(words, expected)) if expected else None
        )


REPEATS_STRATEGY = st.lists(
    st.tuples(st.text("abcdefg", max_size=7), st.integers(1, 7)), max_size=6
)


@settings(deadline=None, max_examples=300)
@given(st.lists(REPEATS_STRATEGY, min_size=1, max_size=3), st.sampled_from([2, 5, 12]))
def test_runs_match_reference(texts, min_words):
    assert_matches_reference(
        [list("".join(pattern * n for pattern, n in text)) for text in texts], min_words
    )


def test_sequences_with_many_nested_runs_match_reference():
    fibonacci = "a"
    thue_morse = [str(n.bit_count() % 2) for n in range(2_200)]
    rng = random.Random(1)
    for _ in range(13):
        fibonacci = fibonacci.translate({ord("a"): "ab", ord("b"): "a"})
    assert_matches_reference(
        [list(fibonacci), thue_morse, rng.choices("ab", k=900)], 12
    )


@pytest.mark.parametrize("n_matches", [15, 16, 17, 31, 32, 33])
def test_detects_full_length_of_short_run_in_long_sequence(n_matches):
    tokens = random.Random(n_matches).choices([str(i) for i in range(40)], k=1_500)
    assert_matches_reference(
        [[*tokens[:700], *("xyz" * 20)[: n_matches + 3], *tokens[700:]]], 12
    )


def build_worst_case_sequence(n_words: int) -> list[int]:
    """Build the sequence 0 1 0 2 1 3 2 ..., where each split removes one trailing word and makes the next one unique."""
    return [0, *(word for step in range(1, n_words // 2) for word in (step, step - 1))]


def test_splits_until_no_unique_words_remain():
    ids = np.array([*[9_000, 9_001] * 10, *build_worst_case_sequence(2_000)])
    assert np.stack(
        split_at_unique_words(ids, np.array([0, len(ids)]), 12)
    ).tolist() == [[0], [20]]


def test_long_texts_take_nearly_linear_time():
    start_time = time.process_time()
    passage = generate_text(1, 40_000)
    texts = [
        "same " * 150_000,
        " ".join(map(str, build_worst_case_sequence(150_000))),
        f"{passage} {passage} {passage}",
    ]
    runs, collapsed = find_and_collapse_runs(pa.array(texts), 12)
    actual = [
        [tuple(run.values()) for run in text_runs] for text_runs in runs.to_pylist()
    ]
    assert actual == [[(0, 150_000, 1)], [], [(0, 120_000, 40_000)]]
    assert (
        collapsed.to_pylist() == ["same ", None, passage]
        and time.process_time() - start_time < 30
    )


def test_preserves_edge_case_rows_and_collapses_only_runs(spark):
    expected_collapsed = {
        "\tTitle\n\n" + "é  ha\n" * 9 + "\nThe end ": "\tTitle\n\né  ha\n\nThe end ",
        "a " * 12: "a ",
        "a A " * 6: "a A ",
    }
    texts = [*EDGE_CASE_TEXTS, "a " * 11, generate_text(2, 3_000), *expected_collapsed]
    result_df = find_periodic_runs(
        with_clashing_columns(
            create_documents_from_texts(spark, texts), "runs", "collapsed", "_shortened"
        )
    )
    rows = collect_by_doc_id(result_df)
    assert [rows[doc_id].collapsed for doc_id in range(len(texts))] == [
        expected_collapsed.get(text, text) for text in texts
    ]
    assert all(
        row.runs == reference_periodic_runs(WORD_PATTERN.findall(row.text or ""))
        for row in rows.values()
    )
    assert_extra_columns_survive(result_df)


def test_handles_duplicate_rows_and_empty_input(spark):
    duplicates_df = create_documents_df(spark, [(None, "x " * 20)] * 2)
    assert (
        find_periodic_runs(duplicates_df).select("runs").collect()
        == [([(0, 20, 1)],)] * 2
    )
    assert find_periodic_runs(create_documents_df(spark, [])).isEmpty()
    assert "Exchange" not in get_executed_plan(
        find_periodic_runs(spark.range(3).selectExpr("string(id) AS text"))
    )
    with pytest.raises(ValueError, match="two words"):
        find_periodic_runs(create_documents_df(spark, []), min_words=1)
