"""Quality filters: fixed length and repetition thresholds, plus a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed word n-grams, one fitted on trusted documents and one on the
whole corpus, as in data selection via importance resampling (Xie et al., 2023). Here the log ratio is
normalised by document length and compared with a threshold, so filtering is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import (
    bounded_sample,
    sum_over_blocks,
    sanitize_text,
    with_block_columns,
)
from feedwright.llm.words import TokenizedTexts, hash_spans, mix64

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_LOG_RATIO = -0.25
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, log_ratio DOUBLE"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of each n-gram bucket's relative frequency in trusted text to that in the whole corpus."""

    log_ratios: np.ndarray

    def per_ngram(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        buckets = words.ngram_buckets(hashes, len(self.log_ratios).bit_length() - 1)
        return words.sum_by_text(self.log_ratios[buckets].mean(axis=0)) / np.maximum(
            words.counts, 1
        )


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    max_trusted: int = 200_000,
    bits: int = 17,
    smoothing: float = 8.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LikelihoodRatio:
    """Fit the model by counting n-grams in all ``docs`` and in the ``trusted_ids`` subset in a single pass.

    At most ``max_trusted`` ids are sampled by hash, so they can be broadcast to avoid shuffling the text.
    ``smoothing`` is added to both a bucket's trusted count and the count expected from its corpus
    frequency, which shrinks rare buckets towards a ratio of 1. Duplicate rows are counted each time
    they occur. If there is no trusted text, every ratio is 1.
    """
    n_buckets = 1 << bits
    trusted_df = bounded_sample(
        trusted_ids.select(F.col(id_col).alias("id")).distinct(), "id", max_trusted
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    flagged_df = texts_df.join(
        F.broadcast(trusted_df.withColumn("trusted", F.lit(True))), "id", "left"
    )

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts(batch["text"])
        is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
        bucket_idx = (
            words.ngram_buckets(words.hashes(), bits)
            + n_buckets * is_trusted[words.text]
        )
        return np.bincount(bucket_idx.ravel(), minlength=2 * n_buckets)

    other_counts, trusted_counts = sum_over_blocks(
        flagged_df.drop("id"), 2 * n_buckets, count_ngrams
    ).reshape(2, n_buckets)
    corpus_counts = other_counts + trusted_counts
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return LikelihoodRatio(
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing)).astype(
            np.float32
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics computed over the full text, plus the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
    ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line; ``n_repeat_words``, the
    number of words covered by a repeated 8-gram; and ``log_ratio``, the mean log ratio per n-gram.
    ``base_failed`` is true if the text has fewer than 20 words or more than 30 percent repeated words.
    ``kept`` is true if it passes these base rules and ``log_ratio`` is at least ``min_log_ratio``. Null or
    empty text gets 0 for every metric and fails. Rows are evaluated independently, so duplicates get
    the same result. Empty input returns an empty DataFrame.
    """
    metrics_df = with_block_columns(
        docs,
        sanitize_text(text_col),
        _METRICS_SCHEMA,
        lambda: lambda texts: _compute_metrics(texts, model),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def _compute_metrics(
    texts: pa.Array, model: LikelihoodRatio
) -> Mapping[str, np.ndarray]:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    is_leading_byte = words.data & 0xC0 != 0x80
    return {
        "n_words": words.counts,
        "word_chars": words.count_by_text(words.in_word & is_leading_byte),
        "n_symbols": words.count_by_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "log_ratio": model.per_ngram(words, hashes),
    }


def _count_duplicate_lines(words: TokenizedTexts) -> np.ndarray:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.borders, starts, "right") - 1
    duplicate_idx, _ = _find_repeated_hashes(
        text_idx, hash_spans(words.data, starts, ends)
    )
    return np.bincount(text_idx[duplicate_idx], minlength=len(words.counts))


def _count_repeated_words(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    window_starts, window_hashes = words.windows(hashes, REPEAT_WINDOW)
    repeated_starts = window_starts[
        np.concatenate(_find_repeated_hashes(words.text[window_starts], window_hashes))
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.text[is_repeated], minlength=len(words.counts))


def _find_repeated_hashes(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes within each text, and the index of a matching hash for each.

    The first array includes all but one occurrence of each repeated hash.
    """
    keys = hashes ^ mix64(text_idx.astype(np.uint64))
    order = np.argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx + 1], order[match_idx]
