"""Near-duplicate removal with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature per text: for each of many universal hash functions, one byte derived from the minimum
   hash of its shingles. Documents with identical shingle sets are deduplicated to one representative.
2. Split signatures into bands. Documents that match on an entire band share an LSH bucket.
3. Compare full signatures within each bucket. Sufficiently similar documents form a candidate *cluster*.
4. Verify links within each cluster on the full shingle sets. Only these documents' texts are read again.

Clusters and connected components are computed by ``stars``. ``group_links`` runs the comparisons within
buckets and clusters, with no cap on their size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import unique_column_name, sanitize_text, with_block_columns
from feedwright.llm.group_links import link_within_groups, link_within_sized_groups
from feedwright.llm.stars import find_star_components
from feedwright.llm.words import (
    TokenizedTexts,
    iter_block_slices,
    expand_ranges,
    mix64,
    find_run_starts,
)
from feedwright.operators.spread import lookup_join
from feedwright.storage import materialize

_HASH_BITS = np.uint64(56)
_BYTES_PER_WEIGHT = 8_192
_MAX_BITMAP_WORDS = 1 << 21
# Gathering one shingle from a tile by index costs about as much as scanning this many sequentially.
_GATHER_COST = 4
# A pair at the threshold falls this many standard deviations below the expected match count with probability < 1e-6.
_MAX_STD_DEVIATIONS = 5.2


@dataclass(frozen=True)
class MinHash:
    """MinHash settings: words per shingle, minimum Jaccard similarity, LSH banding and documents per group part.

    Only ASCII letters are lowercased. A text shorter than one shingle yields a single shingle; a null text or
    one without words yields none and is never linked. Shingles are compared by 56-bit hashes. The default
    banding suits thresholds of 0.8 and above; for lower ones, tune it with ``miss_chance``. A text counts
    towards ``part_size`` once per 8 kB.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 54
    band_rows: int = 7
    part_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.part_size) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes positive: {self}"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (3e-6 at 0.8 by default)."""
        return (1 - similarity**self.band_rows) ** self.bands

    def sketch(self, texts: pa.Array) -> Mapping[str, object]:
        """Compute ``n_shingles``, a 128-bit shingle set ``digest`` and the ``signature`` for each text in a block."""
        shingles, sizes = self._sets(texts)
        starts = np.cumsum(sizes) - sizes
        keys = shingles & np.uint64(0xFFFFFFFF)
        min_hashes = np.zeros((self.n_hashes, len(texts)), np.uint64)
        hashes = np.empty_like(keys)
        non_empty = sizes > 0
        # With 32-bit keys, the upper half of a * key + b modulo 2 ** 64 is a strongly universal hash.
        coefficients = np.random.PCG64(self.seed).random_raw((self.n_hashes, 2))
        for min_hash_row, (multiplier, addend) in zip(min_hashes, coefficients):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            min_hash_row[non_empty] = np.minimum.reduceat(hashes, starts[non_empty])
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.sha256(shingle_set).digest()[:16]
                for shingle_set in np.split(shingles, starts[1:])
            ],
            "signature": [
                signature.tobytes()
                for signature in mix64(min_hashes.T).astype(np.uint8)
            ],
        }

    def signature_test(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate for whether signatures match in enough positions that their sets may reach the threshold."""
        matrix = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.n_hashes
        )
        expected_matches = self.n_hashes * self.threshold
        min_matches = expected_matches - _MAX_STD_DEVIATIONS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, candidates: (matrix[candidates] == matrix[row]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def set_test(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate for whether exact Jaccard similarity reaches the threshold, using integer arithmetic.

        Comparing against a few candidates reads only their sets, so an outlier in a tile of near-duplicates
        adds only linear time.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        shingles, sizes = map(
            np.concatenate,
            zip(*(self._sets(texts[rows]) for rows in iter_block_slices(texts))),
        )
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        starts = np.cumsum(sizes) - sizes

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row_set = np.zeros(len(unique_shingles), bool)
            in_row_set[shingle_ids[starts[row] : starts[row] + sizes[row]]] = True
            if _GATHER_COST * sizes[candidates].sum() < len(shingle_ids):
                candidate_idx, positions = expand_ranges(
                    starts[candidates], sizes[candidates]
                )
                n_common = np.bincount(
                    candidate_idx[in_row_set[shingle_ids[positions]]],
                    minlength=len(candidates),
                )
            else:
                n_common = np.add.reduceat(
                    in_row_set[shingle_ids], starts, dtype=np.int64
                )[candidates]
            return denominator * n_common >= numerator * (
                sizes[row] + sizes[candidates] - n_common
            )

        return is_similar

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's concatenated sorted shingle sets and their sizes. Text indices must fit above the hash bits."""
        text_idx, hashes = TokenizedTexts(texts, fold_ascii_case=True).shingles(
            self.shingle_words
        )
        packed = np.sort(
            text_idx.astype(np.uint64) << _HASH_BITS | hashes >> np.uint64(8)
        )
        text_idx, shingles = np.divmod(
            packed[find_run_starts(packed)], np.uint64(1) << _HASH_BITS
        )
        return shingles, np.bincount(text_idx.view(np.int64), minlength=len(texts))


def minhash_components(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates into connected components, returning one row per integer id.

    The columns are ``doc_id, n_shingles, component_id, kept`` and ``n_rows``. ``component_id`` is the smallest
    id reachable through verified links, and that document is kept. A pair exactly at the threshold is linked.
    There are no false positives; ``miss_chance`` gives the false negative rate.

    Duplicate rows are treated as one document and counted in ``n_rows``. An id whose texts have different
    shingle sets is never linked. Rows with a null id and any extra columns are ignored. Texts are never
    truncated, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    texts = texts.dropna(subset="doc_id")
    schema = "n_shingles BIGINT, digest BINARY, signature BINARY"
    sketches = materialize(
        _deduplicate_by_id(
            with_block_columns(texts, F.col("text"), schema, lambda: minhash.sketch)
        )
    )
    representatives = materialize(_deduplicate_by_digest(sketches))

    signatures = representatives.select("doc_id", F.col("signature").alias("payload"))
    buckets = _build_lsh_buckets(signatures, minhash)
    candidate_links = link_within_sized_groups(
        buckets, signatures, minhash.signature_test, minhash.part_size
    )

    clusters = materialize(
        _fetch_cluster_texts(find_star_components(candidate_links), texts)
    ).withColumnRenamed("text", "payload")
    weighted = clusters.withColumn(
        "weight", F.greatest(F.octet_length("payload") / _BYTES_PER_WEIGHT, F.lit(1.0))
    )
    verified_links = link_within_groups(
        weighted, clusters.drop("group"), minhash.set_test, minhash.part_size
    )

    component = F.coalesce("root", "doc_id")
    return lookup_join(
        sketches,
        _get_component_roots(representatives, find_star_components(verified_links)),
        ["digest"],
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose id is null or kept by ``minhash_components``, preserving all columns."""
    join_key = unique_column_name(docs, "id")
    duplicates = minhash_components(
        docs, minhash, id_col=id_col, text_col=text_col
    ).filter(~F.col("kept"))
    keyed = docs.withColumn(join_key, F.col(id_col).cast("long"))
    return lookup_join(
        keyed,
        duplicates.select(F.col("doc_id").alias(join_key)),
        [join_key],
        "left_anti",
    ).drop(join_key)


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    """Return one sketch per id with its ``n_rows``. ``digest`` is null for ids with empty or conflicting sets."""
    is_comparable = (F.min("digest") == F.max("digest")) & (F.max("n_shingles") > 0)
    return sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.count("*").alias("n_rows"),
        F.when(is_comparable, F.min("digest")).alias("digest"),
        F.min("signature").alias("signature"),
    )


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    """Return one row per ``digest``: the smallest id as its representative, the count ``n_ids`` and the signature."""
    return (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_ids"),
            F.min("signature").alias("signature"),
        )
    )


def _get_component_roots(
    representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``(digest, root)`` for each shingle set with at least one document that is not its component's root."""
    joined = representatives.join(
        components.toDF("doc_id", "parent").hint("merge"), "doc_id", "left"
    )
    duplicated = joined.filter((F.col("n_ids") > 1) | F.col("parent").isNotNull())
    return duplicated.select("digest", F.coalesce("parent", "doc_id").alias("root"))


def _fetch_cluster_texts(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, group, text)`` for the nodes and roots of ``components``, without shuffling most other texts.

    Texts are prefiltered with a hashed bitmap of the member ids (a single-hash Bloom filter). It uses 16 to 32
    bits per id, capped at two million words so it can be broadcast; a fuller bitmap only adds false positives.
    """
    members = components.select(
        F.explode(F.array("node", "parent")).alias("doc_id"),
        F.col("parent").alias("group"),
    )
    n_words = min(components.count() // 2 + 1, _MAX_BITMAP_WORDS)
    word_idx = F.pmod(F.xxhash64("doc_id"), F.lit(n_words))
    bit_mask = F.expr("shiftleft(1L, hash(doc_id) & 63)")
    bitmap = members.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_idx == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0)
    combined = texts.join(F.broadcast(bitmap), is_bit_set, "left_semi").unionByName(
        members, allowMissingColumns=True
    )
    return (
        combined.groupBy("doc_id")
        .agg(F.min("group").alias("group"), F.min("text").alias("text"))
        .dropna(subset="group")
    )


def _build_lsh_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members and size of each non-singleton bucket, deduplicating buckets with identical members.

    Bands are range-partitioned by bucket and id, so a hot bucket is spread across partitions without skew.
    """
    band_rows = minhash.band_rows
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucket_key = F.xxhash64(
        "band", F.substr("payload", F.col("band") * band_rows + 1, F.lit(band_rows))
    )
    partitioned = bands.select(bucket_key.alias("group"), "doc_id").repartitionByRange(
        "group", "doc_id"
    )
    members = materialize(
        partitioned.sortWithinPartitions("group").mapInArrow(
            _drop_singletons, partitioned.schema
        )
    )
    bucket_stats = members.groupBy("group").agg(
        F.count("*").alias("group_weight"),
        F.min("doc_id").alias("first_id"),
        F.bit_xor(F.xxhash64("doc_id")).alias("all"),
    )
    by_membership = bucket_stats.filter(F.col("group_weight") > 1).groupBy(
        "group_weight", "first_id", "all"
    )
    distinct_buckets = by_membership.agg(F.min("group").alias("group")).drop("all")
    return lookup_join(members, distinct_buckets, ["group"], "inner").withColumn(
        "weight", F.lit(1)
    )


def _drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop single-row groups from sorted batches. First and last rows are kept, as their groups may span batches."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        keep_mask = np.ones(batch.num_rows, bool)
        keep_mask[1:-1] = (groups[1:-1] == groups[:-2]) | (groups[1:-1] == groups[2:])
        yield batch.filter(keep_mask)
