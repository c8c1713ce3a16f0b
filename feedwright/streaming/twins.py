"""Merge the lines that two replicas receive from one endpoint into a stream without gaps or duplicates.

A feed has no sequence numbers, but each connection receives a contiguous range of it. Two ranges overlap
from the first line of one until either ends. A line is emitted immediately, unless such an overlap aligns
it with a line that the other replica has already emitted. Neither replica waits for the other, either may
disconnect at any time, and a line that the feed itself repeats is emitted as often as it was sent.

A short overlap of repeated lines can be coincidental. The alignment is therefore recomputed as lines
arrive, and a wrongly suppressed line is compensated for by emitting the next line with the same text. If
an endpoint sends its connections different content, such as a greeting or a skipped line, they are aligned
by n-grams of lines instead, and only the next few lines are duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwright.functions.text import is_keep_alive
from feedwright.session import register_modules_by_value

register_modules_by_value(__name__)

MAX_LEAD_LINES = 1 << 18

_STATE_SCHEMA = "connections ARRAY<BIGINT>, replicas ARRAY<INT>, digests ARRAY<BINARY>, passed ARRAY<BINARY>"
_MIN_CONFIDENT_OVERLAP_LINES = 16
_NGRAM_LINES = 4
_SIMULTANEOUS_CONNECT_NS = 30 * 10**9
_MAX_CONNECTIONS = 64


def deduplicate_replicas(
    stream: DataFrame, max_lead_lines: int = MAX_LEAD_LINES
) -> DataFrame:
    """Deduplicate the lines of a detailed ``rsvp_feed`` stream from two replicas, keeping all error rows.

    Keep-alive lines are dropped, since each connection gets its own. An endpoint's state holds no text, only
    a digest for each line by which one replica leads, up to ``max_lead_lines``. The source bounds the
    amount of data per endpoint in a micro-batch.
    """

    def deduplicate_endpoint(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdf_iter, ignore_index=True)
        deduplicator = ReplicaDeduplicator(state.getOption, max_lead_lines)
        lines = pdf[pdf["error"].isna()].sort_values("line_no")
        emit_mask = np.ones(len(pdf), bool)
        for (connection, replica), group in lines.groupby(["connection", "replica"]):
            emit_mask[group.index] = deduplicator.hear(
                int(connection), int(replica), group["digest"].to_numpy(np.int64)
            )
        state.update(deduplicator.save())
        yield pdf[emit_mask]

    filtered_df = stream.where(F.col("error").isNotNull() | ~is_keep_alive("rsvp"))
    hashed_df = filtered_df.withColumns(
        {"timestamp": F.unix_seconds("timestamp"), "digest": F.xxhash64("rsvp")}
    )
    by_endpoint = hashed_df.groupBy("feed", "url")
    deduplicated_df = by_endpoint.applyInPandasWithState(
        deduplicate_endpoint,
        hashed_df.schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.withColumn(
        "timestamp", F.timestamp_seconds("timestamp")
    ).drop("digest")


@dataclass
class _ConnectionBuffer:
    """The digests of a connection's most recent lines, and a mask of those it has emitted."""

    digests: np.ndarray
    passed: np.ndarray

    def __getitem__(self, index: slice) -> _ConnectionBuffer:
        return _ConnectionBuffer(self.digests[index], self.passed[index])


class ReplicaDeduplicator:
    """Deduplication state for one endpoint: a buffer for each recent ``(connection, replica)``."""

    def __init__(
        self, state: tuple | None = None, max_lead_lines: int = MAX_LEAD_LINES
    ) -> None:
        self._max_lead_lines = max_lead_lines
        self._stretches = {
            (connection, replica): _ConnectionBuffer(
                np.frombuffer(digests, np.int64), np.frombuffer(emitted, bool)
            )
            for connection, replica, digests, emitted in zip(*state or ())
        }

    def hear(self, connection: int, replica: int, digests: np.ndarray) -> np.ndarray:
        """Buffer a connection's next line digests and return a mask of the lines to emit."""
        buffer = self._stretches.get(
            (connection, replica), _ConnectionBuffer(digests[:0], np.zeros(0, bool))
        )
        all_digests = np.concatenate([buffer.digests, digests])
        should_emit = np.ones(len(all_digests), bool)
        for (other_connection, other_replica), other_buffer in self._stretches.items():
            if other_replica != replica:
                indices, other_indices = _align_lines(
                    all_digests, other_buffer.digests, connection - other_connection
                )
                should_emit[indices] &= ~other_buffer.passed[other_indices]
        should_have_emitted, should_emit = np.split(should_emit, [len(buffer.passed)])
        emitted = buffer.passed.copy()
        emit_mask = should_emit.copy()
        for missed_index in np.flatnonzero(should_have_emitted & ~emitted)[
            -_MIN_CONFIDENT_OVERLAP_LINES:
        ]:
            for replacement_index in np.flatnonzero(
                (digests == all_digests[missed_index]) & ~emit_mask
            )[:1]:
                emitted[missed_index] = emit_mask[replacement_index] = True
        self._stretches[connection, replica] = _ConnectionBuffer(
            all_digests, np.concatenate([emitted, should_emit])
        )
        return emit_mask

    def save(self) -> tuple:
        self._forget_what_both_have_passed()
        keys = sorted(self._stretches)
        keys = [
            key
            for replica in (0, 1)
            for key in [key for key in keys if key[1] == replica][-_MAX_CONNECTIONS:]
        ]
        buffers = [self._stretches[key][-self._max_lead_lines :] for key in keys]
        connections, replicas = ([key[i] for key in keys] for i in (0, 1))
        return (
            connections,
            replicas,
            [buffer.digests.tobytes() for buffer in buffers],
            [buffer.passed.tobytes() for buffer in buffers],
        )

    def _forget_what_both_have_passed(self) -> None:
        """Evict the state before the tail of a long overlap, as neither replica can receive those lines again."""
        buffers = self._stretches
        keys_desc = sorted(self._stretches, reverse=True)
        for pair in (
            (left, right)
            for left in keys_desc
            for right in keys_desc
            if left[1] < right[1]
        ):
            alignment = _align_lines(*(buffers[key].digests for key in pair))
            if len(alignment[0]) >= _MIN_CONFIDENT_OVERLAP_LINES:
                self._stretches = {
                    key: buffer for key, buffer in buffers.items() if key > pair[key[1]]
                }
                self._stretches |= {
                    key: buffers[key][indices[-_MIN_CONFIDENT_OVERLAP_LINES] :]
                    for key, indices in zip(pair, alignment)
                }
                return


def _align_lines(
    left: np.ndarray, right: np.ndarray, connect_delay_ns: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching lines in two sequences, by exact overlap or else by shared unique n-grams."""
    exact_overlap = tuple(
        np.arange(span.start, span.stop)
        for span in find_overlap(left, right, connect_delay_ns)
    )
    if (
        len(exact_overlap[0]) >= _NGRAM_LINES
        or min(len(left), len(right)) < _NGRAM_LINES
    ):
        return exact_overlap
    (left_ngrams, left_starts), (right_ngrams, right_starts) = _find_unique_ngrams(
        left
    ), _find_unique_ngrams(right)
    _, left_matches, right_matches = np.intersect1d(
        left_ngrams, right_ngrams, assume_unique=True, return_indices=True
    )
    left_indices, first_occurrences = np.unique(
        left_starts[left_matches, None] + np.arange(_NGRAM_LINES), return_index=True
    )
    return (
        (
            left_indices,
            (right_starts[right_matches, None] + np.arange(_NGRAM_LINES)).ravel()[
                first_occurrences
            ],
        )
        if len(left_indices)
        else exact_overlap
    )


def _find_unique_ngrams(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram of lines that occurs exactly once."""
    hashes = np.lib.stride_tricks.sliding_window_view(
        digests, _NGRAM_LINES
    ) @ 1_000_003 ** np.arange(_NGRAM_LINES)
    ngrams, starts, counts = np.unique(hashes, return_index=True, return_counts=True)
    return ngrams[counts == 1], starts[counts == 1]


def find_overlap(
    left: np.ndarray, right: np.ndarray, connect_delay_ns: int = 0
) -> tuple[slice, slice]:
    """Return the longest equal slices that begin at the start of either sequence and stop at the end of either.

    ``left`` connected ``connect_delay_ns`` after ``right``. Only a long overlap overrides a clear connection order.
    """
    (left_start, left_length), (right_start, right_length) = _find_overlap_start(
        right, left
    ), _find_overlap_start(left, right)
    left_length *= (
        connect_delay_ns < _SIMULTANEOUS_CONNECT_NS
        or left_length >= _MIN_CONFIDENT_OVERLAP_LINES
    )
    right_length *= (
        -connect_delay_ns < _SIMULTANEOUS_CONNECT_NS
        or right_length >= _MIN_CONFIDENT_OVERLAP_LINES
    )
    if left_length >= right_length:
        return slice(left_start, left_start + left_length), slice(0, left_length)
    return slice(0, right_length), slice(right_start, right_start + right_length)


def _find_overlap_start(later: np.ndarray, earlier: np.ndarray) -> tuple[int, int]:
    """Return the first index in ``earlier`` from which ``later`` matches until either ends, and the match length.

    If ``later`` is a new connection with few lines and matches in full at several indices, the last is used.
    """
    candidates = np.flatnonzero(earlier == later[0])
    if len(later) < _MIN_CONFIDENT_OVERLAP_LINES:
        fits_entirely = candidates <= len(earlier) - len(later)
        candidates[fits_entirely] = candidates[fits_entirely][::-1]
    lengths = np.minimum(len(earlier) - candidates, len(later))
    while len(candidates):
        mismatches = np.flatnonzero(
            earlier[candidates[0] : candidates[0] + lengths[0]] != later[: lengths[0]]
        )
        if not len(mismatches):
            return int(candidates[0]), int(lengths[0])
        # Prune by probing the mismatched line of each sequence, which usually rules out the other candidates too.
        probe_offsets = np.clip(
            [
                mismatches[0] + candidates[0] - candidates,
                np.full_like(candidates, mismatches[0]),
            ],
            0,
            lengths - 1,
        )
        may_match = (earlier[candidates + probe_offsets] == later[probe_offsets]).all(
            axis=0
        )
        candidates = candidates[may_match]
        lengths = lengths[may_match]
    return 0, 0
