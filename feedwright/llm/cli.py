"""Command-line interface for the corpus operators: ``python -m feedwright.llm <command>``.

Every command reads the Parquet table ``--input`` and writes a new one to ``--output``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm import (
    bpe,
    jaccard_join,
    language_id,
    minhash,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
)
from feedwright.llm.columns import with_word_count
from feedwright.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from feedwright.llm.license_templates import TEMPLATES, read_templates
from feedwright.llm.licenses import scan_licenses
from feedwright.llm.periodic_runs import MIN_RUN_WORDS, find_periodic_runs
from feedwright.llm.semi_crf import SpanModel
from feedwright.llm.vector_search import quantise_vector, top_k_inner_products
from feedwright.session import get_session
from feedwright.sources.tables import ensure_min_partitions


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = get_session(f"feedwright.llm {args.command}", args.master)
    args.write(
        args.run(ensure_min_partitions(spark.read.parquet(args.input)), args),
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedwright.llm", description="Prepare text for training language models."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, write: Callable = _write
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, write=write)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        return subparser

    filter_parser = add_command("filter", _filter)
    filter_parser.add_argument(
        "--trusted",
        required=True,
        help="table with the doc_id of documents known to be good",
    )
    filter_parser.add_argument(
        "--min-log-ratio", type=float, default=quality_rules.MIN_LOG_RATIO
    )

    add_command("score", _score).add_argument(
        "--labels", required=True, help="table with doc_id and quality, 0 or 1"
    )
    add_command("language", _language).add_argument(
        "--examples", required=True, help="table with doc_id, text and lang"
    )

    dedup_parser = add_command("dedup", _dedup)
    dedup_parser.add_argument(
        "--shingle-words", type=int, default=jaccard_join.JaccardJoin.shingle_words
    )
    dedup_parser.add_argument(
        "--threshold", type=float, default=jaccard_join.JaccardJoin.threshold
    )
    dedup_parser.add_argument(
        "--minhash",
        action="store_true",
        help="find candidates by MinHash instead of the exact join",
    )

    add_command("collapse", _collapse).add_argument(
        "--min-words", type=int, default=MIN_RUN_WORDS
    )
    add_command("repair", _repair).add_argument(
        "--report", action="store_true", help="write faults and edits, not turns"
    )

    span_model_group = add_command("redact", _redact).add_mutually_exclusive_group()
    span_model_group.add_argument(
        "--labelled", help="table with text and pii, to train the span model on"
    )
    span_model_group.add_argument(
        "--model", type=SpanModel.load, help="saved span model on this machine"
    )
    add_command("licenses", _licenses).add_argument(
        "--templates", help="folder with further texts, as <licence>.txt"
    )

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights", required=True, help="table with source and weight"
    )
    mix_parser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="words of the mix over words of the input",
    )
    mix_parser.add_argument("--max-epochs", type=float, default=3)
    mix_parser.add_argument("--seed", type=int, default=0)

    for name, run in (("tokenize", _tokenize), ("detokenize", _detokenize)):
        add_command(name, run).add_argument(
            "--ranks", required=True, help="tiktoken rank file on this machine"
        )

    shard_parser = add_command("shard", _shard, write=sharding.write_shards)
    shard_parser.add_argument(
        "--by",
        nargs="+",
        required=True,
        help="columns by which readers will skip files",
    )
    shard_parser.add_argument("--shards", type=int, required=True)

    search_parser = add_command("search", _search)
    search_parser.add_argument(
        "--queries",
        required=True,
        help="table with vec_id and embedding, like the input",
    )
    search_parser.add_argument("--k", type=int, default=10)
    search_parser.add_argument(
        "--scale",
        type=int,
        default=1024,
        help="components are rounded down to steps of 1/scale",
    )
    return parser


def _write(result: DataFrame, path: str) -> None:
    result.write.parquet(path)


def _filter(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules, along with their quality metrics."""
    model = quality_rules.fit_likelihood_ratio(
        docs, docs.sparkSession.read.parquet(args.trusted)
    )
    evaluated = quality_rules.apply_quality_rules(
        docs, model, min_log_ratio=args.min_log_ratio
    )
    return evaluated.filter("kept").drop("kept", "base_failed")


def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a quality classifier on labels and add each document's predicted probability of high quality."""
    model = quality_classifier.train_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    return quality_classifier.score_quality(docs, model)


def _language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Train a language classifier on examples and add each document's predicted language."""
    model = language_id.train_language_model(
        docs.sparkSession.read.parquet(args.examples)
    )
    return language_id.identify_language(docs, model)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate the corpus, keeping one document per cluster of near duplicates."""
    if args.minhash:
        return minhash.drop_near_duplicates(
            docs, minhash.MinHash(args.shingle_words, args.threshold)
        )
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JaccardJoin(args.shingle_words, args.threshold)
    )


def _collapse(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Collapse each run of repeated text to its first occurrence."""
    return (
        find_periodic_runs(docs, min_words=args.min_words)
        .withColumn("text", F.col("collapsed"))
        .drop("collapsed")
    )


def _repair(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Apply minimum-cost edits so that roles alternate in each conversation."""
    return (repair_report if args.report else repaired_turns)(
        repair_conversations(turns)
    )


def _redact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    if args.labelled:
        return pii.redact_pii(
            docs, pii.train_span_model(docs.sparkSession.read.parquet(args.labelled))
        )
    return pii.redact_pii(docs, args.model or pii.default_span_model())


def _licenses(files: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Detect the licence of each (path, text) row, either its own or one inherited from a parent directory."""
    return scan_licenses(
        files, read_templates(args.templates) if args.templates else TEMPLATES
    )


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample the sources so that their word counts are proportional to their weights."""
    weights = docs.sparkSession.read.parquet(args.weights)
    mix_options = {
        "share": args.share,
        "max_epochs": args.max_epochs,
        "seed": args.seed,
    }
    mix_plan = mixing.plan_mix(with_word_count(docs, "size"), weights, **mix_options)
    return mixing.apply_mix(mix_plan).drop("size", "source_size", "target", "taken")


def _tokenize(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each text with its byte-level BPE tokens."""
    return bpe.encode_documents(docs, bpe.Vocabulary.load(args.ranks)).drop("text")


def _detokenize(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Decode each row's tokens to text, replacing invalid UTF-8 with U+FFFD."""
    decoded = bpe.decode_documents(docs, bpe.Vocabulary.load(args.ranks))
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    ).drop("tokens", "decoded")


def _shard(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write evenly sized shards, ordered by a Hilbert curve over the given columns."""
    return sharding.assign_hilbert_shards(docs, args.by, args.shards)


def _search(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    inputs = (embeddings.sparkSession.read.parquet(args.queries), embeddings)
    queries, candidates = (
        df.withColumn("vector", quantise_vector("embedding", args.scale))
        for df in inputs
    )
    return top_k_inner_products(queries, candidates, args.k)
