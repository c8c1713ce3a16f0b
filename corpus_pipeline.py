"""From raw documents to training tokens: filter, deduplicate, redact, mix, tokenize.

Each stage is a function ``(spark, docs, sf_dir)`` that consumes the previous stage's output. All but
the last preserve their input columns. ``sf_dir`` is the directory containing the input tables. Every
stage processes the full text, ignores unknown columns, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import bpe, jaccard_join, mixing, pii, quality_rules
from feedwright.llm.columns import with_word_count
from feedwright.llm.queries import load_multilingual_vocabulary, read_trusted_ids
from feedwright.session import get_session
from feedwright.sources.tables import ensure_min_partitions, get_table_path
from feedwright.storage import glob_paths, escape_glob, make_scratch_path

_OWN = ("doc_id", "text", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, short, repetitive or unlike those labelled as good.

    Duplicate rows are kept or dropped together. Rows with a null ID are filtered normally but never trusted.
    """
    nested_df = _nest_original_row(docs)
    model = quality_rules.fit_likelihood_ratio(
        nested_df, read_trusted_ids(spark, sf_dir)
    )
    return (
        quality_rules.apply_quality_rules(nested_df, model)
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Rows with
    null or empty text, or a null ID, are all kept. Other duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(
        ensure_min_partitions(docs), jaccard_join.JaccardJoin(5, 0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. All rows are kept; null and empty texts are unchanged."""
    return _with_updated_text(
        pii.redact_pii(_nest_original_row(docs), pii.default_span_model()), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that word counts follow cyclic source weights (1, 2, 3, 1, 2, 3, ...).

    A document is emitted once per epoch. A null source is treated as its own source. Null and empty
    texts have no words and are dropped. Duplicate rows are counted separately.
    """
    word_counts_df = with_word_count(_nest_original_row(docs), "size")
    mix_plan_df = mixing.plan_mix(
        word_counts_df, mixing.assign_cyclic_weights(docs), share=1.0, max_epochs=3
    )
    return _with_updated_text(mixing.apply_mix(mix_plan_df), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, token count, and whether the tokens decode to the original text.

    Null and empty texts have no tokens. All rows are kept, including duplicates.
    """
    encoded_df = bpe.encode_documents(
        ensure_min_partitions(docs.select(*_OWN)),
        load_multilingual_vocabulary(),
        round_trip=True,
    )
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "tokens", round_trip_ok.alias("round_trip_ok")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a new scratch directory on shared storage."""
    return run_pipeline(spark, sf_dir, make_scratch_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, run_dir: str) -> DataFrame:
    """Run the stages, writing each result as Parquet to ``<run_dir>/<stage>`` and reading it back.

    Use a separate ``run_dir`` for each input. Reuse it to resume: completed stages are skipped, and
    partial output from interrupted attempts is never read.
    """
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if success_markers := glob_paths(
            spark, f"{run_dir}/{name}", "attempt-*/_SUCCESS"
        ):
            attempt_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            attempt_dir = f"{run_dir}/{name}/attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(escape_glob(attempt_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder of this run; give it again to resume"
    )
    args = parser.parse_args(argv)
    tokens_df = run_pipeline(
        get_session("corpus pipeline", args.master), args.data, args.output
    )
    tokens_df.groupBy("source").agg(
        F.count("*").alias("n_rows"), F.sum("n_tokens").alias("n_tokens")
    ).show()


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a ``row`` struct to avoid column name collisions."""
    return ensure_min_partitions(docs).select(*_OWN, F.struct("*").alias("row"))


def _with_updated_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original rows with their updated text, recomputing ``n_chars`` where the text changed."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("text") != F.col("row.text"), F.length("text")
        ).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return rows.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
