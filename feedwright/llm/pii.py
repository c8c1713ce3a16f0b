"""Detect and redact PII using fixed patterns, plus a semi-Markov CRF for entities the patterns miss."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import (
    bounded_sample,
    unique_column_name,
    sanitize_text,
    with_block_columns,
)
from feedwright.llm.pii_examples import generate_synthetic_examples
from feedwright.llm.pii_patterns import Span, find_pattern_spans
from feedwright.llm.pii_segments import SpanLimits
from feedwright.llm.semi_crf import Decoder, SpanModel, fit_span_model

_SPANS_SCHEMA = (
    "pii ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
)


@cache
def default_span_model() -> SpanModel:
    """Return a model trained on synthetic sentences. For a real corpus, label a sample and train on that instead.

    In addition to the entity types the patterns cover, it detects ``ssn``, ``iban``, ``secret``, ``person``,
    ``address``, ``birthdate`` and ``document`` numbers, and alternative formats such as IPv6, national phone
    numbers and "name [at] host".
    """
    return fit_span_model(generate_synthetic_examples())


def train_span_model(
    labelled_docs: DataFrame,
    limits: SpanLimits = SpanLimits(),
    *,
    max_examples: int = 5_000,
    max_chars: int = 2_000,
) -> SpanModel:
    """Train a span model on ``text`` and ``pii``, an array of ``(kind, start, end)`` where null means no spans.

    Training uses a hash-based sample of up to ``max_examples`` rows with at most ``max_chars`` characters each,
    so label sentences or paragraphs rather than whole documents. ``limits`` sets the maximum entity length.
    Persist the model with ``SpanModel.save`` and restore it with ``SpanModel.load``.
    """
    short_docs = labelled_docs.select("text", "pii").filter(
        F.length("text") <= max_chars
    )
    rows = sorted(
        bounded_sample(short_docs, "text", max_examples).collect(),
        key=lambda row: row.text,
    )
    return fit_span_model(
        [
            (row.text, [Span(s.kind, s.start, s.end) for s in row.pii or ()])
            for row in rows
        ],
        limits,
    )


def find_pii(docs: DataFrame, model: SpanModel, *, text_col: str = "text") -> DataFrame:
    """Add a ``pii`` column with the ``(kind, start, end, by_pattern)`` spans of each full text, sorted by start.

    Offsets are in code points, with an exclusive end. All spans from ``find_pattern_spans`` are included and
    may overlap each other. The model scores every segment within its ``bounds``, at any position, and spans
    from its best labelling are added unless they overlap a pattern span; see ``Decoder.decode`` for
    tie-breaking. A null or empty text has no spans. All rows are preserved, including duplicates, and empty
    input produces empty output. No shuffle is required.
    """

    def detect_block(decoder: Decoder, texts: pa.Array) -> Mapping[str, list]:
        return {"pii": _find_block_spans(texts, decoder)}

    return with_block_columns(
        docs,
        sanitize_text(text_col),
        _SPANS_SCHEMA,
        lambda: partial(detect_block, Decoder(model)),
    )


def redact_pii(
    docs: DataFrame, model: SpanModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans merge under the first one's kind.

    Texts without PII, including nulls, are left unchanged and are not serialized back from the Python worker.
    """

    def redact_block(decoder: Decoder, texts: pa.Array) -> Mapping[str, list]:
        block_spans = _find_block_spans(texts, decoder)
        return {
            output_col: [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(block_spans)
            ]
        }

    output_col = unique_column_name(docs, "redacted")
    redacted = with_block_columns(
        docs,
        sanitize_text(text_col),
        f"{output_col} STRING",
        lambda: partial(redact_block, Decoder(model)),
    )
    return redacted.withColumn(text_col, F.coalesce(output_col, text_col)).drop(
        output_col
    )


def _find_block_spans(
    block: pa.Array, decoder: Decoder
) -> list[list[tuple[str, int, int, bool]]]:
    texts, block_spans = block.to_pylist(), []
    may_match = pc.match_substring_regex(block, "[0-9@]").to_pylist()
    for text, has_digit_or_at_sign, model_spans in zip(
        texts, may_match, decoder.decode(texts)
    ):
        pattern_spans = find_pattern_spans(text) if has_digit_or_at_sign else []
        starts, max_ends = [span.start for span in pattern_spans], [
            0,
            *accumulate((span.end for span in pattern_spans), max),
        ]
        non_overlapping = [
            span
            for span in model_spans
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in non_overlapping
        ]
        block_spans.append(sorted(spans, key=lambda span: span[1]))
    return block_spans


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
