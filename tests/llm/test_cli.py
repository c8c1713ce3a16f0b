from __future__ import annotations

import os
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from feedwright.llm.cli import main
from feedwright.llm.license_templates import LICENSE_TEXTS
from feedwright.llm.queries import RANK_FILE
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    create_documents_from_texts,
    generate_text,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a helper that runs a CLI command, passing DataFrames as Parquet paths, and reads its output."""

    def to_cli_arg(value: object) -> str:
        if not isinstance(value, DataFrame):
            return str(value)
        value.write.parquet(path := str(tmp_path / uuid.uuid4().hex))
        return path

    def run(name: str, input_df: DataFrame, *options: object) -> DataFrame:
        output_path = str(tmp_path / name)
        main(
            [
                name,
                "--input",
                to_cli_arg(input_df),
                "--output",
                output_path,
                *map(to_cli_arg, options),
            ]
        )
        return spark.read.parquet(output_path)

    return run


def test_documents_are_filtered_deduplicated_redacted_and_tokenized(spark, command):
    # The email address is fictitious.
    texts = [
        generate_text(0, 200),
        apply_random_edits(generate_text(0, 200), 0, 1),
        "too short",
        None,
        f"{generate_text(1, 60)} jo@example.org",
    ]
    docs = create_documents_from_texts(spark, texts)
    ranks_path = Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE
    filtered_docs = command("filter", docs, "--trusted", docs.select("doc_id"))
    tokens = command(
        "tokenize",
        command("redact", command("dedup", filtered_docs)),
        "--ranks",
        ranks_path,
    )
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            command("detokenize", tokens, "--ranks", ranks_path)
        ).items()
    }
    assert "text" not in tokens.columns and actual == {
        0: texts[0],
        4: f"{generate_text(1, 60)} [EMAIL]",
    }


def test_score_and_language_train_on_labeled_tables(spark, command):
    alphabets = {"one": "abcdefgh", "two": "qrstuvwx"}
    rows = [
        (doc_id, generate_text(doc_id, 60, alphabets[lang]), lang)
        for doc_id, lang in enumerate(["one", "two"] * 20)
    ]
    docs = create_documents_df(spark, rows)
    train_docs = docs.filter("doc_id < 30")
    scored_docs = command(
        "score",
        docs,
        "--labels",
        train_docs.selectExpr("doc_id", "doc_id % 2 AS quality"),
    )
    for doc_id, row in collect_by_doc_id(
        command("language", scored_docs, "--examples", train_docs)
    ).items():
        assert (row.nearest_language, row.score > 0.5) == (row.lang, doc_id % 2 == 1)


def test_weighted_mix_is_written_as_balanced_shards(spark, command):
    docs = create_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 30), None, "ab"[doc_id % 2])
            for doc_id in range(20)
        ],
    )
    weights = spark.createDataFrame([("a", 1), ("b", 5)], "source STRING, weight INT")
    mixed_docs = command("mix", docs, "--weights", weights)
    rows = command(
        "shard", mixed_docs, "--by", "source", "epoch", "--shards", 3
    ).collect()
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(WORD_PATTERN.findall(row.text))
    assert word_counts == {"a": 100, "b": 500}
    assert Counter(row.shard for row in rows) == {0: 7, 1: 7, 2: 7}


def test_files_inherit_directory_license(spark, command):
    license_name, license_text = next(iter(LICENSE_TEXTS.items()))
    files = spark.createDataFrame(
        [("a/LICENSE", license_text), ("a/b.py", "x"), ("c.py", "x")],
        "path STRING, text STRING",
    )
    actual = {row.path: row.license for row in command("licenses", files).collect()}
    assert actual == {"a/LICENSE": license_name, "a/b.py": license_name, "c.py": None}


def test_search_writes_results_and_does_not_overwrite_existing_output(spark, command):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])]
    embeddings = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    options = ("--queries", embeddings.filter("vec_id = 1"), "--k", 1, "--scale", 2)
    assert command("search", embeddings, *options).collect() == [(1, 1, 2, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        command("search", embeddings, *options)


def test_repeated_words_are_collapsed_and_conversations_repaired(spark, command):
    assert (
        command(
            "collapse",
            create_documents_from_texts(spark, ["so " * 4 + "it is"]),
            "--min-words",
            4,
        )
        .first()
        .text
        == "so it is"
    )
    # The conversation turn is synthetic.
    turns = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'Hello?' AS text"
    )
    assert [row.role for row in sorted(command("repair", turns).collect())] == [
        "user",
        "assistant",
    ]
