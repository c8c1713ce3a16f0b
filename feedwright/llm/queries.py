"""Predefined queries with signature ``(spark, data_dir)``, each running a corpus operator over a full table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import byte_length
from feedwright.llm import (
    bpe,
    jaccard_join,
    language_id,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
)
from feedwright.llm.columns import with_word_count
from feedwright.llm.minhash import MinHash, minhash_components
from feedwright.llm.pii_patterns import PATTERN_KINDS
from feedwright.llm.vector_search import quantise_vector, top_k_inner_products
from feedwright.sources.tables import ensure_min_partitions, get_table_path
from feedwright.storage import materialize, make_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any extra ``columns`` of the documents table, partitioned to use all cores."""
    return ensure_min_partitions(
        spark.read.parquet(get_table_path(data_dir, "documents")).select(
            "doc_id", "text", *columns
        )
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        spark.read.parquet(get_table_path(data_dir, "labels"))
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual rank file from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched spans, plus all spans as ``kind:start:end``."""
    pii_df = pii.find_pii(read_documents(spark, data_dir), pii.default_span_model())
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("pii").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = bpe.encode_documents(
        read_documents(spark, data_dir), load_multilingual_vocabulary(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, with vectors quantised to 1/1024."""
    embeddings_df = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", quantise_vector("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, k=10
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter flags, using documents labelled high quality as trusted text."""
    docs = read_documents(spark, data_dir)
    model = quality_rules.fit_likelihood_ratio(docs, read_trusted_ids(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_quality_rules(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 40 shards clustered by source, language and size, and return each document's location."""
    docs = read_documents(spark, data_dir, "source", "lang").withColumn(
        "size", byte_length("text") + 16
    )
    sharded_df = sharding.assign_hilbert_shards(
        docs, ["source", "lang", "size"], n_shards=40
    )
    return sharding.write_shards(sharded_df, make_scratch_path(spark, "shards")).select(
        "doc_id",
        F.col("size").cast("long"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    train_labels_df = spark.read.parquet(get_table_path(data_dir, "labels")).filter(
        ~is_held_out
    )
    scored_df = quality_classifier.score_quality(
        docs, quality_classifier.train_quality_model(docs, train_labels_df)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 1, 2, 3."""
    sizes_df = materialize(
        with_word_count(read_documents(spark, data_dir, "source"), "size").drop("text")
    )
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df), share=1.0, max_epochs=3
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and rejection flag, holding out one of three folds from training."""
    docs = read_documents(spark, data_dir, "lang")
    is_held_out = _fold_id(3) == 1
    model = language_id.train_language_model(docs.filter(~is_held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles."""
    join_config = jaccard_join.JaccardJoin(shingle_words=4, threshold=0.85)
    return jaccard_join.jaccard_components(
        read_documents(spark, data_dir), join_config
    ).drop("n_rows")


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and ``kept`` flag at a Jaccard threshold of 0.8 on word bigrams."""
    return minhash_components(
        read_documents(spark, data_dir), MinHash(shingle_words=2, threshold=0.8)
    ).drop("n_rows")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
