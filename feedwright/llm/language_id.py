"""Nearest-centroid language identification, with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte bigrams and trigrams. Each
language's examples are clustered, so different scripts, registers and spellings can have separate centroids.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.columns import sum_over_blocks, sanitize_text, with_block_columns
from feedwright.llm.words import iter_block_slices, concat_text_bytes, run_length_encode
from feedwright.operators.spread import lookup_join

UNDETERMINED = "und"

_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = (
    "language STRING, nearest_language STRING, similarity DOUBLE, rejected BOOLEAN"
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights plus, for each centroid, its language, unit vector and minimum accepted cosine similarity."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    min_cosines: np.ndarray

    def identify(self, texts: pa.Array) -> Mapping[str, np.ndarray]:
        nearest = np.full(len(texts), UNDETERMINED, object)
        similarity = np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        valid_idx = np.flatnonzero(_has_letter(texts))
        if len(valid_idx) and len(self.languages):
            cosines = (
                _tfidf_unit_vectors(texts.take(valid_idx), self.idf) @ self.centroids.T
            )
            best_idx = cosines.argmax(axis=1)
            nearest[valid_idx], similarity[valid_idx] = self.languages[
                best_idx
            ], cosines.max(axis=1).clip(0, 1).round(5)
            accepted[valid_idx] = similarity[valid_idx] >= self.min_cosines[best_idx]
        language = np.where(accepted, nearest, UNDETERMINED)
        return {
            "language": language,
            "nearest_language": nearest,
            "similarity": similarity,
            "rejected": ~accepted,
        }


def train_language_model(
    examples: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1_000,
    max_languages: int = 8_192,
    bits: int = 14,
    rejection_quantile: float = 0.01,
    language_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Compute document frequencies over all examples, and cluster a bounded sample of each language.

    Up to ``max_examples_per_language`` examples, sampled by a hash of their id, are clustered with
    spherical k-means, one task per language. A language's acceptance threshold is 0.9 times the
    ``rejection_quantile`` of its examples' similarities to their nearest centroid. Rows with a null
    language are ignored, and texts without letters are not clustered. To bound the model size, more
    than ``max_languages`` labels raise ``ValueError``; the default exceeds the number of ISO 639-3
    codes. Each centroid takes ``4 << bits`` bytes.
    """
    n_buckets = 1 << bits
    labelled = examples.select(
        F.col(language_col).alias("language"),
        F.xxhash64(id_col).alias("draw"),
        sanitize_text(text_col).alias("text"),
    ).filter(F.col("language").isNotNull())
    language_counts = labelled.groupBy("language").agg(F.count("*").alias("n_examples"))
    if language_counts.count() > max_languages:
        raise ValueError(
            f"'{language_col}' has more than {max_languages} different values"
        )

    def count_doc_frequencies(block: pa.RecordBatch) -> np.ndarray:
        """Return the document frequency of each n-gram bucket, followed by the total document count."""
        return np.append(
            np.bincount(_ngram_counts(block["text"], bits)[1], minlength=n_buckets),
            block.num_rows,
        )

    doc_frequencies = sum_over_blocks(
        labelled.select("text"), n_buckets + 1, count_doc_frequencies
    )
    idf = (1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))).astype(
        np.float32
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("place")["text"].combine_chunks()
        vectors = np.concatenate(
            [
                _tfidf_unit_vectors(texts[block], idf)
                for block in iter_block_slices(texts)
            ]
        )
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        min_cosine = 0.9 * np.quantile(
            (vectors @ centroids.T).max(axis=1), rejection_quantile
        )
        language = sample["language"][0].as_py()
        return pa.Table.from_pylist(
            [
                {
                    "language": language,
                    "centroid": row.tobytes(),
                    "min_cosine": float(min_cosine),
                }
                for row in centroids
            ]
        )

    # Downsample by hash first, so the exact selection does not have to sort every text.
    sample_fraction = 2 * max_examples_per_language / F.col("n_examples")
    downsampled = lookup_join(labelled, language_counts, ["language"]).filter(
        F.pmod("draw", F.lit(1 << 40)) < sample_fraction * (1 << 40)
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy("draw", "text")
    )
    sample = downsampled.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "place", row_number
    )
    fitted = (
        sample.filter(F.col("place") <= max_examples_per_language)
        .groupBy("language")
        .applyInArrow(
            fit_centroids, "language STRING, centroid BINARY, min_cosine DOUBLE"
        )
        .toArrow()
        .sort_by([("language", "ascending"), ("centroid", "ascending")])
    )
    centroids = np.frombuffer(
        b"".join(fitted["centroid"].to_pylist()), np.float32
    ).reshape(-1, n_buckets)
    return LanguageModel(
        idf, fitted["language"].to_numpy(), centroids, fitted["min_cosine"].to_numpy()
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the ``language``, ``nearest_language``, ``similarity`` (cosine) and ``rejected`` columns.

    ``language`` is the nearest language, or ``und`` if the similarity is below its threshold. Null texts,
    texts without letters, and all texts when the model is empty get ``und`` in both language columns and
    similarity 0. Ties go to the language that sorts first. All rows are preserved, including duplicates,
    and empty input returns an empty DataFrame.
    """
    return with_block_columns(
        docs, sanitize_text(text_col), _PREDICTION_SCHEMA, lambda: model.identify
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_counts(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams and return ``(text index, bucket, count)`` arrays.

    Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << np.uint32(bits), np.diff(offsets)
    )
    is_letter = normalized != 0x20
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalized, text_keys = normalized[keep_mask], text_keys[keep_mask]
    bigrams = np.roll(normalized, 1) << np.uint32(8) | normalized
    leading_bytes = np.roll(normalized, 2)
    leading_bytes[np.roll(normalized, 1) == 0x20] = 0x20
    trigrams = leading_bytes << np.uint32(16) | bigrams
    keys = np.concatenate(
        [
            text_keys | (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - bits)
            for ngrams in (bigrams, trigrams)
        ]
    )
    keys.sort()
    keys, counts = run_length_encode(keys)
    return keys >> np.uint32(bits), keys & np.uint32((1 << bits) - 1), counts


def _tfidf_unit_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    text_idx, buckets, counts = _ngram_counts(texts, len(idf).bit_length() - 1)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    vectors = np.zeros((len(texts), len(idf)), np.float32)
    vectors[text_idx, buckets] = (
        weights / np.sqrt(np.bincount(text_idx, weights * weights))[text_idx]
    )
    return vectors


def _spherical_kmeans(
    vectors: np.ndarray, k: int, max_iterations: int = 15
) -> np.ndarray:
    """Fit up to ``k`` unit centroids, initialized from the first ``k`` vectors. Assumes shuffled input."""
    centroids, assignments = vectors[:k], None
    for _ in range(max_iterations):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
        cluster_sums = (np.unique(nearest)[:, None] == nearest).astype(
            np.float32
        ) @ vectors
        centroids = cluster_sums / np.maximum(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True), np.float32(1e-12)
        )
    return centroids
