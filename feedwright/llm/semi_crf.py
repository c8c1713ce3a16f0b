"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004) over all segments of full texts.

A labelling splits a text into segments: single non-entity tokens and entities of bounded length. Its
score is the sum of its entities' span feature weights and the transition weights between adjacent
entities. Non-entity tokens score zero and serve as the baseline for both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np

from feedwright.llm.pii_patterns import Span
from feedwright.llm.pii_segments import SpanLimits, Tokens
from feedwright.llm.words import run_length_encode

_SLOT_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEMPLATE_STEP = 0x632BE59BD9B4E019
# Weights are rounded to multiples of this step so that sums are exact regardless of order.
_WEIGHT_STEP = 2.0**-10
_NEGLIGIBLE_SCORE = -8


@dataclass(frozen=True)
class SpanModel:
    """Trained semi-CRF parameters.

    ``weights`` has a row of zeros for unknown features, followed by one row per feature in ``keys``.
    Transition weights are never positive, so entities that score 0 or less can be pruned before decoding.
    """

    kinds: tuple[str, ...]
    keys: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    bounds: SpanLimits = SpanLimits()

    def spans(self, text: str) -> list[Span]:
        """Return the predicted entities of one text, in order. Use a ``Decoder`` for multiple texts."""
        return Decoder(self).decode([text])[0]

    def save(self, path: str | Path) -> None:
        with open(path, "xb") as file:
            np.savez_compressed(
                file,
                self.kinds,
                self.keys,
                self.weights,
                self.transitions,
                astuple(self.bounds),
            )

    @classmethod
    def load(cls, path: str | Path) -> SpanModel:
        with np.load(path) as archive:
            kinds, *arrays, bounds = archive.values()
        return cls(tuple(kinds.tolist()), *arrays, SpanLimits(*bounds.tolist()))


class Decoder:
    """Predicts entity spans for batches of texts.

    Candidate segments are first pruned with an upper bound that uses each feature's maximum weight over
    all entity kinds. The few with a positive bound are scored per kind and passed to Viterbi decoding.
    """

    def __init__(self, model: SpanModel) -> None:
        self._model = model
        self._table = _FeatureTable(model.keys)
        self._best_weights = model.weights.max(axis=1, initial=-np.inf)

    def decode(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's entities. Ties go to the labelling whose last entity ends first, then starts first."""
        tokens, spans = Tokens(texts), [[] for _ in texts]
        for first, last, kind in self._best_labelling(*self.promising_entities(tokens)):
            row = int(tokens.origins.searchsorted(tokens.starts[first], "right")) - 1
            start = int(tokens.starts[first] - tokens.origins[row])
            end = int(tokens.ends[last] - tokens.origins[row])
            spans[row].append(Span(self._model.kinds[kind], start, end))
        return spans

    def promising_entities(
        self, tokens: Tokens, above: float = 0.0
    ) -> tuple[np.ndarray, ...]:
        """Return the first token, last token, kind and score of every entity whose score exceeds ``above``."""
        opening, closing = self._table.rows_of_tokens(tokens)
        max_opening, max_closing = (
            sum(map(self._best_weights.take, rows)) for rows in (opening, closing)
        )
        entities = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
        for firsts, lasts in tokens.candidates(self._model.bounds):
            span_rows = self._table.rows(
                tokens.span_features(firsts, lasts), len(opening) + len(closing)
            )
            upper_bound = sum(
                map(self._best_weights.take, span_rows),
                max_opening[firsts] + max_closing[lasts],
            )
            firsts, lasts = (
                firsts[keep := np.flatnonzero(upper_bound > above)],
                lasts[keep],
            )
            rows = (
                [idx[firsts] for idx in opening]
                + [idx[lasts] for idx in closing]
                + [idx[keep] for idx in span_rows]
            )
            scores = sum(self._model.weights.take(idx, axis=0) for idx in rows)
            segment, kind = np.nonzero(scores > above)
            entities.append(
                (firsts[segment], lasts[segment], kind, scores[segment, kind])
            )
        return tuple(map(np.concatenate, zip(*entities)))

    def _best_labelling(self, *entities: np.ndarray) -> list[tuple[int, int, int]]:
        """Run Viterbi over entities in order of end token. Each entity follows either an adjacent entity or a gap."""
        order = np.lexsort((entities[2], entities[0], entities[1]))
        firsts, lasts, kinds, scores = (values[order] for values in entities)
        adjacent = map(
            range,
            lasts.searchsorted(firsts - 1).tolist(),
            lasts.searchsorted(firsts).tolist(),
        )
        transitions = self._model.transitions.tolist()
        kinds = kinds.tolist()
        totals = []
        backpointers = []
        prefix_best = [(0.0, None)]
        for entity, (kind, score, neighbours) in enumerate(
            zip(kinds, scores.tolist(), adjacent)
        ):
            total, predecessor = prefix_best[neighbours.start]
            for neighbour in neighbours:
                if (
                    path_score := totals[neighbour]
                    + transitions[kinds[neighbour]][kind]
                ) > total:
                    total, predecessor = path_score, neighbour
            totals.append(total + score)
            backpointers.append(predecessor)
            prefix_best.append(
                (totals[-1], entity)
                if totals[-1] > prefix_best[-1][0]
                else prefix_best[-1]
            )
        best_path, entity = [], prefix_best[-1][1]
        while entity is not None:
            best_path.append((firsts[entity], lasts[entity], kinds[entity]))
            entity = backpointers[entity]
        return best_path[::-1]


class _FeatureTable:
    """Single-probe hash table from feature key to weight row. The model holds at most one feature per slot."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._rows = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys[_hash_to_slots(keys)], self._rows[_hash_to_slots(keys)] = (
            keys,
            1 + np.arange(len(keys)),
        )

    def rows(
        self, features: list[np.ndarray], first_template: int = 0
    ) -> list[np.ndarray]:
        probes = (
            (keys, _hash_to_slots(keys)) for keys in _keys(features, first_template)
        )
        return [
            self._rows.take(slots) * (self._keys.take(slots) == keys)
            for keys, slots in probes
        ]

    def rows_of_tokens(
        self, tokens: Tokens
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        opening = self.rows(tokens.opening_features())
        return opening, self.rows(tokens.closing_features(), len(opening))


def _keys(features: list[np.ndarray], first_template: int = 0) -> Iterator[np.ndarray]:
    for template, values in enumerate(features, first_template + 1):
        yield (
            values.view(np.uint64) + np.uint64(template * _TEMPLATE_STEP % 2**64)
        ) * _HASH_MULTIPLIER


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]],
    bounds: SpanLimits = SpanLimits(),
    *,
    epochs: int = 4,
    learning_rate: float = 0.5,
    batch_size: int = 128,
    min_steps: int = 40,
) -> SpanModel:
    """Train a model by maximising conditional likelihood with AdaGrad, batching texts of similar length.

    Examples with overlapping spans, or with a span that is not a candidate segment, are skipped because
    the model could never predict them. A model trained on no examples predicts no entities.
    """
    examples = sorted(examples, key=lambda example: len(example[0]))
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    batches = [
        _Batch(examples[i : i + batch_size], kinds, bounds)
        for i in range(0, len(examples) or 1, batch_size)
    ]
    keys = _select_frequent_features(batches)
    table = _FeatureTable(keys)
    rows = [np.stack(table.rows(batch.features)) for batch in batches]

    weights, transitions = np.zeros((len(keys) + 1, len(kinds)), np.float32), np.zeros(
        (len(kinds),) * 2
    )
    weight_accum = np.full_like(weights, 1.0)
    transition_accum = np.full_like(transitions, 1.0)
    rng = np.random.default_rng(0)
    n_epochs = max(epochs, min_steps // len(batches)) * bool(kinds)
    for batch_idx in (
        batch_idx
        for _ in range(n_epochs)
        for batch_idx in rng.permutation(len(batches))
    ):
        batch_rows = rows[batch_idx]
        scores = sum(weights.take(idx, axis=0) for idx in batch_rows)
        segment_grad, transition_grad = batches[batch_idx].gradient(scores, transitions)
        segment, kind = np.nonzero(np.abs(segment_grad) > 1e-4)
        indices, values = (
            batch_rows.take(segment, axis=1) * len(kinds) + kind,
            segment_grad[segment, kind],
        )
        gradient = np.bincount(
            indices.ravel(), np.tile(values, len(batch_rows)), weights.size
        ).reshape(weights.shape)
        gradient[0] = 0
        weight_accum += gradient**2
        weights += learning_rate * gradient / np.sqrt(weight_accum)
        transition_accum += transition_grad**2
        transitions = np.minimum(
            transitions + learning_rate * transition_grad / np.sqrt(transition_accum), 0
        )
    weights, transitions = (
        np.round(values / _WEIGHT_STEP) * _WEIGHT_STEP
        for values in (weights, transitions)
    )
    return SpanModel(kinds, keys, weights, transitions, bounds)


def _select_frequent_features(
    batches: list[_Batch], min_gold_count: int = 2, min_total_count: int = 30
) -> np.ndarray:
    """Select features that are frequent in gold entities or in all segments. Gold features win hash collisions."""
    keys = [np.stack(list(_keys(batch.features))) for batch in batches]
    gold_keys = [
        batch_keys[:, batch.true_segments.any(axis=1)]
        for batch_keys, batch in zip(keys, batches)
    ]
    ranked = []
    for key_arrays, min_count in ((gold_keys, min_gold_count), (keys, min_total_count)):
        distinct, counts = run_length_encode(
            np.sort(np.concatenate(key_arrays, axis=None))
        )
        ranked.append(
            distinct[counts >= min_count][
                np.argsort(-counts[counts >= min_count], kind="stable")
            ]
        )
    ranked = np.concatenate(ranked)
    return ranked[np.unique(_hash_to_slots(ranked), return_index=True)[1]]


class _Batch:
    """Training batch of candidate segments, sorted by start token within each text, and their gold labels."""

    def __init__(
        self,
        examples: list[tuple[str, Sequence[Span]]],
        kinds: tuple[str, ...],
        bounds: SpanLimits,
    ) -> None:
        tokens = Tokens([text for text, _ in examples])
        firsts, lasts = np.concatenate(
            [np.zeros((2, 0), np.int64), *tokens.candidates(bounds)], axis=1
        )
        span_keys = tokens.starts[firsts] << 32 | tokens.ends[lasts]
        true_segments = np.zeros((len(firsts), len(kinds)), np.float32)
        is_learnable = np.ones(len(examples), bool)
        self._true_transitions = np.zeros((len(kinds),) * 2)
        for row, ((_, spans), offset) in enumerate(
            zip(examples, tokens.origins.tolist())
        ):
            spans = sorted(set(spans), key=lambda span: span.start)
            gold_keys = [
                (offset + span.start) << 32 | offset + span.end for span in spans
            ]
            idx = span_keys.searchsorted(gold_keys)
            labels = np.array([kinds.index(span.kind) for span in spans], int)
            idx = idx[idx < len(span_keys)]
            gaps = firsts[idx[1:]] - lasts[idx[:-1]] - 1
            is_learnable[row] = (
                span_keys[idx].tolist() == gold_keys and (gaps >= 0).all()
            )
            if is_learnable[row]:
                true_segments[idx, labels] = 1
                np.add.at(self._true_transitions, (labels[:-1], labels[1:]), gaps == 0)

        text = tokens.origins.searchsorted(tokens.starts[firsts], "right") - 1
        first_tokens = tokens.starts.searchsorted(tokens.origins)[text]
        order = np.flatnonzero(is_learnable[text])
        order = order[np.argsort((firsts - first_tokens)[order], kind="stable")]
        firsts, lasts, self._text, self.true_segments = (
            firsts[order],
            lasts[order],
            text[order],
            true_segments[order],
        )
        self._begins = firsts - first_tokens[order]
        self._ends = lasts + 1 - first_tokens[order]
        self._shape = (self._ends.max(initial=0) + 1, len(examples))
        self.features = [values[firsts] for values in tokens.opening_features()]
        self.features += [
            values[lasts] for values in tokens.closing_features()
        ] + tokens.span_features(firsts, lasts)

    def gradient(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected entity and transition counts, using log-space forward-backward.

        Each token position is processed for all texts at once. Label 0 means non-entity and also pads
        shorter texts. Segments with a negligible score for every kind are excluded from the sums.
        """
        active = np.flatnonzero((scores > _NEGLIGIBLE_SCORE).any(axis=1))
        scores = scores[active]
        begins = self._begins[active]
        ends = self._ends[active]
        text = self._text[active]
        potentials = np.exp(np.pad(transitions, (1, 0)))
        offsets = begins.searchsorted(np.arange(self._shape[0]))
        position_slices = list(enumerate(map(slice, offsets, offsets[1:])))
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, *self._shape, len(potentials)), -np.inf
        )
        alpha_end[0, :, 0] = beta_end[-1] = 0
        for pos, segments in position_slices:
            alpha_start[pos] = _log_matmul(alpha_end[pos], potentials)
            alpha_end[pos + 1, :, 0], end_idx = (
                alpha_start[pos, :, 0],
                np.s_[ends[segments], text[segments], 1:],
            )
            alpha_end[end_idx] = np.logaddexp(
                alpha_end[end_idx],
                alpha_start[pos, text[segments], 1:] + scores[segments],
            )
        segment_beta = np.zeros(scores.shape)
        for pos, segments in reversed(position_slices):
            segment_beta[segments] = (
                scores[segments] + beta_end[ends[segments], text[segments], 1:]
            )
            texts, counts = run_length_encode(text[segments])
            beta_start[pos, :, 0] = beta_end[pos + 1, :, 0]
            beta_start[pos, texts, 1:] = np.logaddexp.reduceat(
                segment_beta[segments], np.cumsum(counts) - counts
            )
            beta_end[pos] = _log_matmul(beta_start[pos], potentials.T)
        log_z = beta_end[0, :, :1]
        segment_grad = self.true_segments.copy()
        segment_grad[active] -= np.exp(
            alpha_start[begins, text, 1:] + segment_beta - log_z[text]
        )
        shift = alpha_end.max(axis=2, keepdims=True)
        expected = (
            np.tensordot(
                np.exp(alpha_end - shift),
                np.exp(beta_start + shift - log_z),
                ((0, 1), (0, 1)),
            )
            * potentials
        )
        return segment_grad, self._true_transitions - expected[1:, 1:]


def _log_matmul(log_values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = log_values.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(log_values - row_max) @ matrix)
