from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedwright.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_dir


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"doc_id": [*range(0, 120, 2), 200], "quality": [1] * 60 + [None]}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def collect_stage_results(spark, docs_df, folder: str) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert name == "bpe" or result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs_df.collect()
    return results


def test_each_stage_transforms_previous_stage_output(spark, folder):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150), "en", ["a", "b", None][doc_id % 3])
        for doc_id in range(120)
    ]
    low_quality_rows = [
        (200 + i, generate_text(i, 80).upper().replace(" ", "!! "), None, "a")
        for i in range(20)
    ]
    duplicate_rows = [
        (300, clean_rows[1][1], None, "a"),
        (301, apply_random_edits(clean_rows[2][1], 0, 1), None, "a"),
        clean_rows[3],
    ]
    # A synthetic email address at the end of a long document.
    pii_row = (400, f"{generate_text(400, 20_000)} jo@example.org", None, "c")
    edge_case_rows = [
        (500 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, *low_quality_rows, *duplicate_rows, pii_row, *edge_case_rows],
    )
    results = collect_stage_results(
        spark,
        with_clashing_columns(
            docs_df, "kept", "size", "taken", "epoch", "row", "tokens"
        ),
        folder,
    )

    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in (*clean_rows, *duplicate_rows, pii_row)
    )
    assert (
        ids_by_stage["jaccard_join"]
        == ids_by_stage["pii"]
        == Counter(row[0] for row in (*clean_rows, pii_row))
    )
    texts = {row.doc_id: row.text for row in results["pii"]}
    assert texts == {row[0]: row[1] for row in clean_rows} | {
        400: pii_row[1].replace("jo@example.org", "[EMAIL]")
    }
    mixed_rows = results["source_mix"]
    assert all(
        row.n_chars == len(row.text) and row.size == row.row == "mine"
        for row in (*results["pii"], *mixed_rows)
    )
    words_by_source = Counter()
    total_words = sum(len(WORD_PATTERN.findall(text)) for text in texts.values())
    for row in mixed_rows:
        words_by_source[row.source] += len(WORD_PATTERN.findall(row.text))
    assert words_by_source == {
        source: round(total_words * weight / 7)
        for source, weight in (("a", 1), ("b", 2), ("c", 3), (None, 1))
    }
    tokens_by_rank = {
        rank: token for token, rank in load_multilingual_vocabulary().ranks().items()
    }
    decoded = [
        b"".join(tokens_by_rank[rank] for rank in np.frombuffer(row.tokens, "<u4"))
        for row in results["bpe"]
    ]
    assert Counter(decoded) == Counter(row.text.encode() for row in mixed_rows)


@pytest.mark.parametrize("name", ["jaccard_join", "pii", "source_mix", "bpe"])
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, folder, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (8, "two words"), (None, "no id")]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(create_documents_df(spark, rows)), folder
    ).collect()
    if name == "bpe":
        actual = Counter(
            (row.doc_id, row.n_tokens > 0) for row in result if row.round_trip_ok
        )
        assert actual == Counter((doc_id, bool(text)) for doc_id, text in rows)
        return
    rows_with_words = [row for row in rows if WORD_PATTERN.search(row[1] or "")]
    expected = {
        "jaccard_join": set(rows) - {(5, "ONE")},
        "pii": rows,
        "source_mix": rows_with_words,
    }
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected[name])


def test_all_stages_handle_empty_input(spark, folder):
    assert not any(
        collect_stage_results(spark, create_documents_df(spark, []), folder).values()
    )


def test_pipeline_tokenizes_sample_documents(spark):
    tokens_df = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert (
        tokens_df.count() > 100
        and tokens_df.filter("NOT round_trip_ok OR n_tokens = 0").isEmpty()
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10)]
    ).write.parquet(f"{folder}/documents.parquet")
    calls = []

    def drop_odd(spark, docs_df, sf_dir):
        calls.append("drop_odd")
        return docs_df.filter("doc_id % 2 = 0")

    def crash_once(spark, docs_df, sf_dir):
        calls.append("crash_once")
        if calls.count("crash_once") == 1:
            docs_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(failed_attempt_dir)
            raise ConnectionError
        return docs_df.filter("doc_id > 0")

    run_dir = f"{folder}/run [1]"
    failed_attempt_dir = f"{run_dir}/second/attempt-0"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_odd), ("second", crash_once)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_pipeline(spark, folder, run_dir)
    for _ in range(2):
        assert sorted(
            row.doc_id
            for row in corpus_pipeline.run_pipeline(spark, folder, run_dir).collect()
        ) == [2, 4, 6, 8]
    assert calls == ["drop_odd", "crash_once", "crash_once"]


def test_run_on_empty_input_produces_no_tokens(spark, folder, capsys):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main(["--data", folder, "--output", f"{folder}/run"])
    assert (
        "n_tokens" in capsys.readouterr().out
        and corpus_pipeline.run_pipeline(spark, folder, f"{folder}/run").isEmpty()
    )
