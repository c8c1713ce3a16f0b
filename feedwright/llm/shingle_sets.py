"""Shingle sets sorted in a global order of ascending document frequency.

A posting is a 56-bit shingle hash paired with a document id. Postings are packed into binary runs and
shuffled twice: by shingle to count document frequencies, then by document. The unused top byte of the
hash stores the shingle's level, the logarithm of its document frequency, so sorting the resulting *keys*
gives the global order. Shingles found in only one document cannot be in any intersection and are dropped.
Runs shrink as the bucket count grows, down to one posting each, but never need a per-posting Python loop.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import bounded_sample, limit_arrow_batch_size
from feedwright.llm.words import (
    TokenizedTexts,
    iter_block_slices,
    run_length_encode,
    find_run_starts,
)

LEVEL_SHIFT = np.uint64(56)

_HASH_MASK = np.uint64((1 << 56) - 1)
_POSTINGS_PER_BUCKET = 1 << 19
_MIN_POSTINGS_PER_FLUSH = 1 << 18
_MAX_POSTINGS_PER_FLUSH = 1 << 21
_POSTINGS_PER_RUN = 64
_POSTING_BYTES = 16
_MAX_HOT_SHINGLES = 1 << 18
_HOT_SHINGLE_MIN_BLOCK_COUNT = 3
_PACKED_POSTINGS_SCHEMA = "bucket BIGINT, postings BINARY"

Postings = tuple[np.ndarray, np.ndarray]


def summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the size and 128-bit digest of the shingle set of each ``(doc_id, text)`` row.

    The first row of each block also lists the shingles that are frequent within the block.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, text_idx, hashes in _sets(batches, width):
            sizes = np.bincount(text_idx, minlength=len(ids))
            digests = [
                hashlib.sha256(part).digest()[:16]
                for part in np.split(hashes, np.cumsum(sizes)[:-1])
            ]
            shingles, counts = run_length_encode(np.sort(hashes))
            hot = counts >= _HOT_SHINGLE_MIN_BLOCK_COUNT
            entries = pa.StructArray.from_arrays(
                [shingles[hot].view(np.int64), counts[hot]], ["shingle", "n_docs"]
            )
            frequent = pa.ListArray.from_arrays(
                [0] + [len(entries)] * len(ids), entries
            )
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "n_shingles": sizes,
                    "digest": digests,
                    "frequent": frequent,
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, frequent ARRAY<STRUCT<shingle: BIGINT, n_docs: BIGINT>>"
    return limit_arrow_batch_size(texts).mapInArrow(summarise, schema)


def map_sorted_shingle_sets(
    texts: DataFrame,
    summaries: DataFrame,
    target_docs: DataFrame,
    width: int,
    map_fn: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each bucket of ``target_docs``, passing each document's sorted shared shingle keys.

    The bucket count scales with the number of shingles, so bucket size does not grow with the corpus.
    Hot shingles (at most 262,144) take their level from ``summaries`` and are partitioned by document
    instead. This avoids task skew even if a third of the corpus shares the same passage.
    """
    n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = _next_prime(
        max(
            n_postings // _POSTINGS_PER_BUCKET,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
    )
    hot_shingles, hot_levels = _collect_hot_shingles(summaries)
    flush_size = min(
        max(_POSTINGS_PER_RUN * n_buckets, _MIN_POSTINGS_PER_FLUSH),
        _MAX_POSTINGS_PER_FLUSH,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_prefilter = np.zeros(1 << 22, bool)
        hot_prefilter[hot_shingles >> np.uint64(34)] = True
        blocks = (
            (hashes, ids[text_idx]) for ids, text_idx, hashes in _sets(batches, width)
        )
        for keys, doc_ids in _buffer_postings(blocks, flush_size):
            buckets = (
                (keys >> np.uint64(24)) * np.uint64(n_buckets) >> np.uint64(32)
            ).view(np.int64)
            candidates = np.flatnonzero(hot_prefilter[keys >> np.uint64(34)])
            positions = np.searchsorted(hot_shingles, keys[candidates]).clip(
                max=len(hot_shingles) - 1
            )
            is_hot = hot_shingles[positions] == keys[candidates]
            keys[candidates[is_hot]] |= hot_levels[positions[is_hot]]
            buckets[candidates[is_hot]] = doc_ids[candidates[is_hot]] % n_buckets
            yield _pack_postings(buckets, keys, doc_ids)

    def assign_levels(runs: pa.Table) -> pa.Table:
        keys, doc_ids = _unpack_postings(runs)
        order = np.argsort(keys)
        distinct, n_docs = run_length_encode(keys[order])
        level_keys = np.where(
            distinct > _HASH_MASK, distinct, distinct | _levels(n_docs)
        )
        is_shared = level_keys > _HASH_MASK
        keys = np.repeat(level_keys[is_shared], n_docs[is_shared])
        doc_ids = doc_ids[order[np.repeat(is_shared, n_docs)]]
        return pa.Table.from_batches(
            [_pack_postings(doc_ids % n_buckets, keys, doc_ids)]
        )

    def map_bucket(runs: pa.Table, docs: pa.Table) -> pa.Table:
        keys, doc_ids = _unpack_postings(runs)
        order = np.argsort(doc_ids)
        keys, doc_ids, target_ids = (
            keys[order],
            doc_ids[order],
            docs["doc_id"].to_numpy(),
        )
        ranges = zip(
            np.searchsorted(doc_ids, target_ids),
            np.searchsorted(doc_ids, target_ids, "right"),
        )
        return map_fn(
            docs,
            [run_length_encode(np.sort(keys[start:end]))[0] for start, end in ranges],
        )

    shared_runs = (
        texts.mapInArrow(emit_postings, _PACKED_POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(assign_levels, _PACKED_POSTINGS_SCHEMA)
    )
    docs_by_bucket = target_docs.withColumn(
        "bucket", F.pmod("doc_id", F.lit(n_buckets))
    ).groupBy("bucket")
    return (
        shared_runs.groupBy("bucket")
        .cogroup(docs_by_bucket)
        .applyInArrow(map_bucket, schema)
    )


def _sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's doc ids and sorted distinct ``(text index, hash)`` pairs. The index fits in the top byte."""
    for batch in batches:
        for rows in iter_block_slices(batch["text"]):
            text_idx, hashes = TokenizedTexts(
                batch["text"][rows], fold_ascii_case=True
            ).shingles(width)
            pairs = np.sort(
                text_idx.astype(np.uint64) << LEVEL_SHIFT | hashes & _HASH_MASK
            )
            pairs = pairs[find_run_starts(pairs)]
            yield batch["doc_id"][rows].to_numpy(), (pairs >> LEVEL_SHIFT).view(
                np.int64
            ), pairs & _HASH_MASK


def _collect_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    totals = (
        summaries.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    frequency_tier = -F.ceil(F.log2("n_docs"))
    hottest = (
        bounded_sample(totals, "shingle", _MAX_HOT_SHINGLES, tier=frequency_tier)
        .toArrow()
        .sort_by("shingle")
    )
    return hottest["shingle"].to_numpy().astype(np.uint64), _levels(
        hottest["n_docs"].to_numpy()
    )


def _levels(n_docs: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(n_docs))`` in the top byte: 0 for one document, 1 for two, 2 for up to four."""
    return np.frexp(n_docs - 1)[1].astype(np.uint64) << LEVEL_SHIFT


def _buffer_postings(blocks: Iterable[Postings], flush_size: int) -> Iterator[Postings]:
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block[0])
        if n_buffered >= flush_size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _pack_postings(
    buckets: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one run per bucket, grouping bytes by significance to improve shuffle compression."""
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    order, (bucket_ids, lengths) = sort_keys & 0xFFFFFFFF, run_length_encode(
        sort_keys >> 32
    )
    postings = np.stack([keys[order], doc_ids[order].view(np.uint64)], axis=1).view(
        np.uint8
    )
    data = np.empty(postings.size, np.uint8)
    for byte, positions in enumerate(_iter_byte_positions(lengths)):
        data[positions] = postings[:, byte]
    offsets = _POSTING_BYTES * np.concatenate([[0], np.cumsum(lengths)])
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(bucket_ids),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return pa.record_batch({"bucket": bucket_ids, "postings": runs.cast(pa.binary())})


def _unpack_postings(runs: pa.Table) -> Postings:
    values = runs["postings"].cast(pa.large_binary()).combine_chunks()
    lengths = pc.binary_length(values).to_numpy() // _POSTING_BYTES
    postings = np.empty((lengths.sum(), _POSTING_BYTES), np.uint8)
    if len(postings):
        start = np.frombuffer(values.buffers()[1], np.int64)[values.offset]
        data = np.frombuffer(values.buffers()[2], np.uint8, postings.size, start)
        for byte, positions in enumerate(_iter_byte_positions(lengths)):
            postings[:, byte] = data[positions]
    keys, doc_ids = postings.view(np.uint64).T
    return keys.copy(), doc_ids.astype(np.int64)


def _iter_byte_positions(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte of a posting, yield that byte's positions across contiguous runs of the given lengths."""
    strides = np.repeat(lengths, lengths)
    positions = np.repeat(
        (_POSTING_BYTES - 1) * (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(len(strides))
    for _ in range(_POSTING_BYTES):
        yield positions
        positions += strides


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= ``minimum``. A prime bucket count distributes even strided ids uniformly."""
    candidate = max(minimum, 2)
    while any(
        candidate % factor == 0 for factor in range(2, math.isqrt(candidate) + 1)
    ):
        candidate += 1
    return candidate
