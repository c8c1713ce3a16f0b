"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n",
        "one",
        "ONE",
        "one\0",
        "\0",
        "two words",
        "a b c \x1c\x85",
    ),
    *(
        "É é é \U0001f600",
        "漢字、かな。" * 40,
        "x" * 70_000,
        "same line\nsame line\n\n\n \n \nsame line\r\n#*$",
    ),
]


def generate_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate random text with a skewed word distribution and occasional full stops."""
    vocabulary_rng = random.Random(letters)
    vocabulary = [
        "".join(vocabulary_rng.choices(letters, k=vocabulary_rng.randint(2, 9)))
        for _ in range(2_000)
    ]
    rng = random.Random(seed)
    sampled_words = (
        vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples; the last two fields are optional."""
    columns = list(zip(*((*row, None, None)[:4] for row in rows))) or [()] * 4
    ids, texts, languages, sources = columns
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(languages, pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def create_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts)))


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and internal columns, plus one that needs quoting."""
    default_names = (
        "_result",
        "_id",
        "_source",
        "_plan",
        "_place",
        "_header",
        "_redacted",
        "_slice",
        "id",
        "key",
        "a.b c",
    )
    return docs.withColumns(
        {name: F.lit("mine") for name in (*default_names, *extra_names)}
    )


def assert_extra_columns_survive(result: DataFrame) -> None:
    assert result.select(
        "_result", "_id", "_source", "_plan", "key", "`a.b c`"
    ).distinct().collect() == [("mine",) * 6]


def collect_by_doc_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}


def copy_with_replaced_table(
    source_dir: str, target_dir: Path, table: str, rows: list[dict]
) -> str:
    """Mirror ``source_dir`` in ``target_dir`` with symlinks, replacing the contents of ``table`` with ``rows``."""
    pq.write_table(pa.Table.from_pylist(rows), target_dir / f"{table}.parquet")
    for source_path in Path(source_dir).iterdir():
        if source_path.stem != table:
            (target_dir / source_path.name).symlink_to(source_path)
    return str(target_dir)


def run_sql(sql: str, tables_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{Path(tables_dir) / table}.parquet'"
        )
        return connection.sql(sql).fetchall()
