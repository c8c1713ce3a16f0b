"""Find periodic runs (word-level tandem repeats) in texts and collapse each to its first period.

Every word in a run occurs at least twice within it. A word that is unique within a segment therefore
cannot belong to a run there, so the segment can be split at that word. Splitting makes more words unique,
so it repeats until no segment changes. This prunes ordinary prose in a few iterations, and only the
remaining segments are scanned at each lag.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import unique_column_name, sanitize_text, with_block_columns
from feedwright.llm.words import TokenizedTexts, expand_ranges

MIN_RUN_WORDS = 12

_RUNS_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"
_MAX_VECTORIZED_SPLITS = 24


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = MIN_RUN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add each full text's ``runs``, as ``(start, length, period)`` in words, and its ``collapsed`` form.

    A run is a maximal periodic sequence of at least ``min_words`` words that spans its smallest period at
    least twice. Words are compared exactly. Runs may overlap or nest, and are sorted by start, then period.
    Collapsing removes every word that falls after the first period of any run, along with the whitespace
    preceding it. All other whitespace is preserved.

    A null or empty text has no runs and is left unchanged. All rows are preserved, including duplicates,
    and empty input produces empty output. No shuffle is required. A text of ``n`` words takes about
    ``O(n log^2 n)`` time in the worst case.
    """
    if min_words < 2:
        raise ValueError(f"a run has at least two words, got min_words={min_words}")
    collapsed_col = unique_column_name(docs, "shortened")

    def process_block(texts: pa.Array) -> Mapping[str, pa.Array]:
        return dict(
            zip(("runs", collapsed_col), find_and_collapse_runs(texts, min_words))
        )

    with_runs = with_block_columns(
        docs,
        sanitize_text(text_col),
        f"{_RUNS_SCHEMA}, {collapsed_col} STRING",
        lambda: process_block,
    )
    return with_runs.withColumn("collapsed", F.coalesce(collapsed_col, text_col)).drop(
        collapsed_col
    )


def find_and_collapse_runs(
    texts: pa.Array, min_words: int
) -> tuple[pa.Array, pa.Array]:
    """Return each text's runs and its collapsed form, which is null if the text has no runs."""
    words = TokenizedTexts(texts)
    ids = _dictionary_encode_words(words)
    start, length, period = _scan_lags(
        ids, *split_at_unique_words(ids, words.first, min_words), min_words
    )
    run_offsets = np.searchsorted(start, words.first)
    relative_start = start - words.first[words.text[start]]
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    collapsed = _remove_byte_ranges(
        words, words.ends[start + period - 1], words.ends[start + length - 1]
    )
    return pa.ListArray.from_arrays(run_offsets, runs), pc.if_else(
        np.diff(run_offsets) > 0, collapsed, None
    )


def split_at_unique_words(
    ids: np.ndarray, text_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal segments of at least ``min_words`` words with no unique word.

    All segments in a block are split together, one vectorized pass per level. The rare segments that shrink
    by only a few words per level over many levels fall back to sequential splitting.
    """
    prev_pos, next_pos = _find_adjacent_occurrences(ids)
    starts = text_offsets[:-1]
    ends = text_offsets[1:]
    stable_segments = []
    for _ in range(_MAX_VECTORIZED_SPLITS):
        is_long_enough = ends - starts >= min_words
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        if not len(starts):
            break
        segment_idx, positions = expand_ranges(starts, ends - starts)
        is_unique = (prev_pos[positions] < starts[segment_idx]) & (
            next_pos[positions] >= ends[segment_idx]
        )
        needs_split = np.bincount(segment_idx[is_unique], minlength=len(starts)) > 0
        stable_segments += zip(starts[~needs_split], ends[~needs_split])
        starts = np.sort(
            np.concatenate([starts[needs_split], positions[is_unique] + 1])
        )
        ends = np.sort(np.concatenate([ends[needs_split], positions[is_unique]]))
    stable_segments += _split_sequentially(
        list(zip(starts, ends)), prev_pos, next_pos, min_words
    )
    return tuple(np.array(sorted(stable_segments), np.int64).reshape(-1, 2).T)


def _split_sequentially(
    segments: list[tuple[int, int]],
    prev_pos: np.ndarray,
    next_pos: np.ndarray,
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Split segments at unique words, searching from both ends so each split is linear in its smaller part."""
    while segments:
        start, end = segments.pop()
        if end - start < min_words:
            continue
        search_order = (
            pos
            for step in range((end - start + 1) // 2)
            for pos in (start + step, end - 1 - step)
        )
        split_pos = next(
            (
                pos
                for pos in search_order
                if prev_pos[pos] < start and next_pos[pos] >= end
            ),
            None,
        )
        if split_pos is None:
            yield start, end
        else:
            segments += [(start, split_pos), (split_pos + 1, end)]


def _scan_lags(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in the given segments, sorted by start, then period.

    A run at a given lag has at least ``stride`` consecutive words that equal the word ``lag`` positions later,
    so only every ``stride``-th word is probed and each match is extended in both directions. Multiples of a
    run's period match the same range again; these duplicates are dropped, keeping the smallest lag.
    """
    if not len(starts):
        return np.empty((3, 0), np.int64)
    sizes, run_batches = ends - starts, []
    matcher = _Matcher(ids, starts, sizes)
    for min_lag in 1 << np.arange(int(sizes.max() // 2).bit_length()):
        segment_idx, lag = expand_ranges(
            np.full(len(sizes), min_lag), np.clip(sizes // 2 - min_lag + 1, 0, min_lag)
        )
        stride = np.maximum(lag, min_words - lag)
        lag_idx, probe_number = expand_ranges(
            np.ones_like(lag), (sizes[segment_idx] - lag) // stride
        )
        lag, stride = lag[lag_idx], stride[lag_idx]
        probe = matcher.firsts[segment_idx[lag_idx]] + probe_number * stride - 1
        is_equal = matcher.words[probe] == matcher.words[probe + lag]
        probe = probe[is_equal]
        lag = lag[is_equal]
        stride = stride[is_equal]
        n_backward, n_forward = matcher.matches_around(probe, lag)
        is_run = (n_backward < stride) & (n_backward + n_forward >= stride)
        run_batches.append(
            np.stack(
                [matcher.origin[probe - n_backward], n_backward + n_forward + lag, lag]
            )[:, is_run]
        )
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


class _Matcher:
    """Longest common extension index over segments concatenated with separators, built by prefix doubling.

    Every window of 1, 2, 4... words gets a rank, and equal windows have equal ranks, so a match of any length
    is measured exactly in logarithmic time. Doubling stops at the first length at which all windows are unique.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.firsts = np.cumsum(sizes + 1) - sizes
        word_positions = expand_ranges(self.firsts, sizes)[1]
        n_positions = int(sizes.sum()) + len(sizes) + 1
        self.origin = np.zeros(n_positions, np.int64)
        self.origin[word_positions] = expand_ranges(starts, sizes)[1]
        self.words = (ids.max() + 1 + np.arange(n_positions)).astype(np.int32)
        self.words[word_positions] = ids[self.origin[word_positions]]
        self._levels, n_distinct = [self.words], 0
        while (
            n_distinct < n_positions
            and 2 * (half_width := 1 << len(self._levels) - 1) < sizes.max()
        ):
            rank_pairs = self._levels[-1].astype(np.int64) << 32 | np.roll(
                self._levels[-1], -half_width
            )
            self._levels.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
            n_distinct = self._levels[-1].max() + 1

    def matches_around(
        self, positions: np.ndarray, lags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backward (exclusive) and forward (inclusive) match lengths from each position at its lag."""
        low, high = positions.copy(), positions.copy()
        for level, ranks in reversed(list(enumerate(self._levels))):
            width = 1 << level
            high += width * (ranks[high] == ranks[high + lags])
            next_low = np.maximum(low - width, 0)
            low -= width * (ranks[next_low] == ranks[next_low + lags])
        return positions - low, high - positions


def _dictionary_encode_words(words: TokenizedTexts) -> np.ndarray:
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    return (
        _binary_array(words.data[words.in_word], offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_adjacent_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's previous and next occurrence, or -1 and ``len(ids)`` respectively if there is none."""
    packed = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
    is_same_word = np.diff(packed >> 32) == 0
    positions = packed & 0xFFFFFFFF
    earlier = positions[:-1][is_same_word]
    later = positions[1:][is_same_word]
    prev_pos = np.full(len(ids), -1)
    next_pos = np.full(len(ids), len(ids))
    prev_pos[later], next_pos[earlier] = earlier, later
    return prev_pos, next_pos


def _remove_byte_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given ranges of their concatenated bytes removed. Ranges may overlap."""
    depth_deltas = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(depth_deltas, starts, 1)
    np.add.at(depth_deltas, ends, -1)
    keep_mask = np.cumsum(depth_deltas[:-1], dtype=np.int32) == 0
    keep_mask[words.borders[1:] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(words.count_by_text(keep_mask))])
    return _binary_array(words.data[keep_mask], offsets).cast(pa.string())


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
