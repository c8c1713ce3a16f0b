"""Exact top-k inner product search, pruned using segment means and standard deviations.

When two vectors are split into segments of length ``n``, their squared distance is at least the sum over
segments of ``n * ((mean - mean')**2 + (std - std')**2)``, and shorter segments give a tighter bound
(Hwang, Han and Ahn, 2012). Since ``2 * x.q = |x|**2 + |q|**2 - distance**2``, this gives an upper bound
on the inner product. Bounds are compared with each query's k-th best score, from coarse segments to
fine ones, and only the remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUERIES_AT_ONCE = 1_024
_CANDIDATES_AT_ONCE = 1_024
_PAIRS_AT_ONCE = 1 << 14
_NO_SCORE = np.iinfo(np.int64).min
_OVERFLOW = np.iinfo(np.int64).max
_MATCHES = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, as doubles so that it stays exact at any magnitude.

    The result is null if the vector is null or contains a null or non-finite component.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    floors = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )
    return F.when(F.forall(scaled, lambda x: F.abs(x) < math.inf), floors)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    segment_lengths: Sequence[int] = (16, 4, 2),
    queries_per_block: int = 65_536,
    candidates_per_block: int = 16_384,
    block_bytes: int = 32 << 20,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, excluding its own id.

    Vectors must be integer-valued arrays, such as those from ``quantise_vector``. Ranks start at 1, and ties
    go to the smaller id. Rows with a null id or vector are ignored, duplicate ids keep their lexicographically
    smallest vector, and shorter vectors are zero-padded. If either input is empty, so is the result. Scores
    are exact at any magnitude; an error is raised only if a score in the result overflows 64 bits.

    Both inputs are hash-partitioned into blocks, and each pair of blocks (a tile) is searched within one task.
    Neither input has to fit on a single machine, and the cross join is never materialised. Blocks of long
    vectors hold fewer rows to stay within ``block_bytes``. Candidates are shuffled once per query block.
    """
    queries, candidates = (
        side.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        ).dropna(subset="id")
        for side in (queries, candidates)
    )
    n_query_blocks = _count_blocks(queries, queries_per_block, block_bytes)
    n_candidate_blocks = _count_blocks(candidates, candidates_per_block, block_bytes)

    def group_by_tile(
        side: DataFrame,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = side.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_tile(query_block, candidate_block, k, segment_lengths)

    matches = (
        group_by_tile(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, _MATCHES)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    overflow = F.raise_error(
        F.format_string(
            "the score of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
    )
    return top_k.withColumn(
        "score", F.when(F.abs("score") == _OVERFLOW, overflow).otherwise(F.col("score"))
    )


def _count_blocks(side: DataFrame, max_rows: int, max_bytes: int) -> int:
    n_rows, n_components = side.agg(
        F.count("vector"), F.sum(F.array_size("vector"))
    ).first()
    return max(
        1, math.ceil(n_rows / max_rows), math.ceil(8 * (n_components or 0) / max_bytes)
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so that two rows' dot product upper-bounds ``x.q``."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> pa.Table:
    """Return the top ``k`` matches for each query within one block of candidates."""
    width = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() or 1
        for side in (queries, candidates)
    )
    (query_ids, query_vectors), (ids, vectors) = _to_vector_matrix(
        queries, width
    ), _to_vector_matrix(candidates, width)
    batches = (
        slice(i, i + _QUERIES_AT_ONCE)
        for i in range(0, max(len(query_ids), 1), _QUERIES_AT_ONCE)
    )
    matches = (
        _search_top_k(
            query_ids[batch], query_vectors[batch], ids, vectors, k, segment_lengths
        )
        for batch in batches
    )
    return pa.concat_tables(matches)


def _search_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    segment_lengths: Sequence[int],
) -> pa.Table:
    query_levels = [
        compute_segment_statistics(query_vectors, length) for length in segment_lengths
    ]
    query_norms = np.linalg.norm(query_vectors, axis=1)
    best_scores = np.full((len(query_ids), k), _NO_SCORE)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    start = 0
    while start < len(ids):
        # Start small and double the batch size, so that early batches set a pruning threshold for later ones.
        batch = slice(start, start + min(max(start, 2 * k), _CANDIDATES_AT_ONCE))
        batch_ids, batch_vectors, start = ids[batch], vectors[batch], batch.stop
        norms = np.linalg.norm(batch_vectors, axis=1)
        thresholds = best_scores[:, -1] - (1e-9 * query_norms * norms.max() + 1e-9)
        levels = zip(
            query_levels,
            (
                compute_segment_statistics(batch_vectors, length)
                for length in segment_lengths
            ),
        )
        rows, columns = _prune_candidate_pairs(
            query_ids[:, None] != batch_ids, levels, thresholds
        )
        fits_int64 = (query_norms[rows] + 1) * (norms[columns] + 1) < 2.0**62
        scores = _compute_exact_scores(
            query_vectors, batch_vectors, rows, columns, fits_int64
        )
        keep = scores > best_scores[rows, -1]
        best_scores, best_ids = _merge_top_k(
            best_scores, best_ids, rows[keep], scores[keep], batch_ids[columns[keep]]
        )
    rows, ranks = np.nonzero(best_scores != _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": best_ids[rows, ranks],
            "score": best_scores[rows, ranks],
        }
    )


def _to_vector_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated ids and their vectors. Ids are in ascending order, which tie-breaking relies on."""
    rows = rows.filter(rows["vector"].is_valid())
    lists = rows["vector"].combine_chunks()
    ids = rows["id"].to_numpy()
    vectors = np.zeros(
        (len(lists), width),
        np.int64 if pa.types.is_integer(lists.type.value_type) else np.float64,
    )
    vectors[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        lists.flatten().fill_null(0)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*vectors.T[::-1], ids))
    )
    ids, first_idx = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_idx]]


def _prune_candidate_pairs(
    is_left: np.ndarray,
    levels: Iterator[tuple[np.ndarray, np.ndarray]],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that no level's upper bound prunes.

    While many pairs remain in the ``is_left`` mask, a dense matrix product is faster than gathering them.
    """
    while 16 * np.count_nonzero(is_left) > is_left.size and (
        level := next(levels, None)
    ):
        is_left &= ~(level[0] @ level[1].T < thresholds[:, None])
    rows, columns = np.nonzero(is_left)
    for level in levels:
        keep = ~(_products(*level, rows, columns) < thresholds[rows])
        rows, columns = rows[keep], columns[keep]
    return rows, columns


def _compute_exact_scores(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    fits_int64: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products. Pairs that may overflow int64 use Python ints and are clipped to ``_OVERFLOW``."""
    scores = np.empty(len(rows), np.int64)
    int_matrices = (
        side.clip(-(2**62), 2**62).astype(np.int64) for side in (left, right)
    )
    scores[fits_int64] = _products(*int_matrices, rows[fits_int64], columns[fits_int64])
    for pair in np.flatnonzero(~fits_int64):
        score = sum(
            int(x) * int(y)
            for x, y in zip(left[rows[pair]].tolist(), right[columns[pair]].tolist())
        )
        scores[pair] = min(max(score, -_OVERFLOW), _OVERFLOW)
    return scores


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the inner products of the given pairs. Dense integer pairs use a float64 matmul when it is exact."""
    if left.dtype.kind == "i" and 16 * len(rows) > len(left) * len(right):
        if (
            np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
            < 2.0**52
        ):
            return (left.astype(np.float64) @ right.T)[rows, columns].astype(np.int64)
    batches = (
        slice(i, i + _PAIRS_AT_ONCE)
        for i in range(0, max(len(rows), 1), _PAIRS_AT_ONCE)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
            for batch in batches
        ]
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = best_scores.shape
    rows = np.concatenate([np.repeat(np.arange(n_queries), k), rows])
    scores = np.concatenate([best_scores.ravel(), scores])
    ids = np.concatenate([best_ids.ravel(), ids])
    order = np.lexsort((ids, ~scores, rows))
    top_k_idx = order[
        np.searchsorted(rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_k_idx], ids[top_k_idx]
