"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Its L1
penalty keeps most weights at exactly zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import (
    bounded_sample,
    collect_dense_vector,
    sanitize_text,
    with_block_columns,
)
from feedwright.llm.words import TokenizedTexts, iter_block_slices, run_length_encode

_EXAMPLES_PER_SHARD = 2_000
# The leading weights are reserved for the intercept and the log2 text length buckets.
_N_DENSE_FEATURES = 34


@dataclass(frozen=True)
class FtrlConfig:
    """Follow-the-regularised-leader hyperparameters: learning rate and its smoothing, L1/L2 penalties, epochs."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss, given accumulators ``z`` and ``n``."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        n_features: int,
    ) -> np.ndarray:
        z = np.zeros(n_features)
        n = np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for idx in rng.permutation(len(examples)):
                features, values = examples[idx]
                z_old, n_old = z[features], n[features]
                weights = self.weights(z_old, n_old)
                gradient = (_sigmoid(weights @ values) - labels[idx]) * values
                n[features] = n_new = n_old + gradient**2
                z[features] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bits: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, features, values = _extract_features(texts, self.bits)
        return _sigmoid(
            np.bincount(text_idx, self.weights[features] * values, len(texts))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    bits: int = 18,
    ftrl: FtrlConfig = FtrlConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train the classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    Examples are hash-partitioned into shards of about 2,000. Each shard runs FTRL on an executor, and
    the weights are averaged. Null labels are ignored, multiple labels for an id are averaged, and
    duplicate rows count once. With no examples, the model scores every document 0.5.
    """
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    ).dropna()
    sampled_df = bounded_sample(
        labels_df.groupBy("id").agg(F.avg("label").alias("label")), "id", max_examples
    )
    n_shards = max(1, math.ceil(sampled_df.count() / _EXAMPLES_PER_SHARD))
    n_features = _N_DENSE_FEATURES + (1 << bits)
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    train_df = (
        texts_df.join(F.broadcast(sampled_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        examples = _build_examples(shard["text"].combine_chunks(), bits)
        weights = ftrl.fit(examples, shard["label"].to_numpy(), n_features)
        nonzero_idx = np.flatnonzero(weights)
        return pa.table({"feature": nonzero_idx, "weight": weights[nonzero_idx]})

    shards = train_df.withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_shards))
    ).groupBy("shard")
    shard_weights_df = shards.applyInArrow(fit_shard, "feature BIGINT, weight DOUBLE")
    avg_weights_df = shard_weights_df.groupBy("feature").agg(F.sum("weight") / n_shards)
    return QualityModel(
        collect_dense_vector(avg_weights_df, n_features, np.float32), bits
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, using a sparse dot product over the full text.

    Null or empty text is scored using only the intercept and length features. All rows are preserved,
    including duplicates, and empty input returns an empty DataFrame.
    """
    return with_block_columns(
        docs,
        sanitize_text(text_col),
        "score DOUBLE",
        lambda: lambda texts: {"score": model.probabilities(texts)},
    )


def _extract_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as COO arrays ``(text_idx, feature, value)``.

    An n-gram's value is the square root of its count divided by the text's word count.
    """
    words = TokenizedTexts(texts)
    keys, counts = run_length_encode(
        np.sort(
            (words.text << bits | words.ngram_buckets(words.hashes(), bits)).ravel()
        )
    )
    text_idx = keys >> bits
    all_text_idx = np.arange(len(texts))
    length_feature = 1 + np.minimum(np.frexp(words.counts)[1], _N_DENSE_FEATURES - 2)
    return (
        np.concatenate([all_text_idx, all_text_idx, text_idx]),
        np.concatenate(
            [
                np.zeros_like(all_text_idx),
                length_feature,
                _N_DENSE_FEATURES + (keys & (1 << bits) - 1),
            ]
        ),
        np.concatenate(
            [np.full(2 * len(texts), 0.5), np.sqrt(counts / words.counts[text_idx])]
        ),
    )


def _build_examples(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    examples = []
    for block_slice in iter_block_slices(texts):
        text_idx, features, values = _extract_features(texts[block_slice], bits)
        order = np.argsort(text_idx, kind="stable")
        split_points = np.cumsum(np.bincount(text_idx))[:-1]
        examples += zip(
            np.split(features[order].astype(np.int32), split_points),
            np.split(values[order].astype("f4"), split_points),
        )
    return examples


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
