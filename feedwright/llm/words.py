"""Tokenize a block of texts into words and hashed n-grams, stored as flat NumPy arrays.

A word is a run of characters other than space, tab, LF, VT, FF and CR. Operations are vectorized over
the bytes of many texts to avoid a per-word Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BLOCK_ROWS = 256
MAX_BLOCK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _get_char_class(byte: int) -> int:
    """Map uppercase to ``A``, digits to ``0``, and lowercase or non-ASCII to ``a``; keep other bytes."""
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_CHAR_CLASSES = np.array([_get_char_class(byte) for byte in range(256)], np.uint64)


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of ``texts`` within the row and byte limits. An oversized text gets its own block."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + MAX_BLOCK_BYTES, "right"
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + MAX_BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the LF-terminated texts and their ``len(texts) + 1`` offsets."""
    binary_type = pa.large_binary()
    lines = pc.binary_join_element_wise(
        texts.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(b"\n", binary_type),
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    return np.frombuffer(lines.buffers()[2], np.uint8, offsets[-1]), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, (starts + counts - np.cumsum(counts))[
        range_indices
    ] + np.arange(len(range_indices))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_chunks = (lengths[long_spans] - 1) >> 3
        tail_starts = np.cumsum(n_tail_chunks) - n_tail_chunks
        span_indices = np.repeat(long_spans, n_tail_chunks)
        offset = 8 * (
            np.arange(len(span_indices)) - np.repeat(tail_starts, n_tail_chunks) + 1
        )
        tail_chunks = (
            chunks[starts[span_indices] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_indices] - offset, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_chunks) + offset.astype(np.uint64) * _HASH_MULTIPLIER),
            tail_starts,
        )
    return mix64(hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)


class TokenizedTexts:
    """Word tokens of non-null texts. Text ``t`` has word indices ``first[t]`` to ``first[t + 1] - 1``."""

    def __init__(self, texts: pa.Array, fold_ascii_case: bool = False) -> None:
        data, self.borders = concat_text_bytes(texts)
        self.data = _ASCII_LOWER[data] if fold_ascii_case else data
        self.in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.borders)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each sliding window of ``width`` words within a text."""
        n_windows = max(len(hashes) - width + 1, 0)
        window_hashes = hashes[:n_windows].copy()
        for offset in range(1, width):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += hashes[offset : offset + n_windows]
        valid_starts = np.flatnonzero(self.text[:n_windows] == self.text[width - 1 :])
        return valid_starts, mix64(window_hashes[valid_starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and hash. A non-blank text under ``width`` words is one shingle."""
        hashes = self.hashes()
        window_starts, window_hashes = self.windows(hashes, width)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < width))
        short_hashes = np.zeros(len(short_texts), np.uint64)
        for offset in range(width):
            has_word = self.counts[short_texts] > offset
            short_hashes *= _HASH_MULTIPLIER
            short_hashes[has_word] += hashes[self.first[short_texts[has_word]] + offset]
        return np.concatenate([self.text[window_starts], short_texts]), np.concatenate(
            [window_hashes, mix64(short_hashes)]
        )

    def ngram_buckets(self, hashes: np.ndarray, bits: int) -> np.ndarray:
        """Return three ``bits``-bit hash buckets per word: unigram, bigram and word-shape bigram.

        A shape encodes the class of a word's first, middle and last character, whether it is short, and
        whether it repeats the previous word. Shapes generalize to out-of-vocabulary words.
        """
        prev_hashes = self._before(hashes)
        lengths = self.ends - self.starts
        shapes = _CHAR_CLASSES[self.data[self.starts]] << np.uint64(24)
        shapes |= _CHAR_CLASSES[self.data[self.starts + (lengths >> 1)]] << np.uint64(
            16
        )
        shapes |= _CHAR_CLASSES[self.data[self.ends - 1]] << np.uint64(8)
        shapes |= (2 * (lengths < 4) + (hashes == prev_hashes)).astype(np.uint64)
        bigrams = mix64(prev_hashes * _HASH_MULTIPLIER + hashes)
        shape_bigrams = mix64(self._before(shapes) << np.uint64(32) | shapes)
        return (
            np.stack([hashes, bigrams, shape_bigrams]) >> np.uint64(64 - bits)
        ).view(np.int64)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.text, values, len(self.counts))

    def count_by_text(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the true values of a per-byte mask for each text."""
        return np.add.reduceat(byte_mask, self.borders[:-1], dtype=np.int64)

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one, using 0 for the first word of each text."""
        lagged = np.roll(values, 1)
        lagged[self.first[:-1][self.counts > 0]] = 0
        return lagged
