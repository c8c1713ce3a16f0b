"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re
import time
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright.llm import queries
from feedwright.llm.pii import (
    default_span_model,
    find_pii,
    redact_pii,
    train_span_model,
)
from feedwright.llm.pii_examples import generate_synthetic_examples
from feedwright.llm.pii_patterns import Span, find_pattern_spans
from feedwright.llm.pii_segments import SpanLimits, Tokens
from feedwright.llm.semi_crf import Decoder, SpanModel, fit_span_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_survive,
    collect_by_doc_id,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.llm.pii_samples import iter_labeled_samples
from tests.support import data_dir, read_table_rows


def passes_luhn_check(digits: str) -> bool:
    doubled = [2 * int(digit) for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_spans(text: str) -> list[Span]:
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group(), re.sub("[^0-9]", "", match.group()))
    ]
    return sorted(spans, key=lambda span: span.start)


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é1",
                "0",
                "256",
                "1.1",
                "a.b",
                "4111 1111 1111 1111",
                "+1 555 010 2345",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_patterns_run_in_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000 + ".1.1.1",
        "a@" * 200_000,
        "+1" + " " * 500_000,
        "1 " * 200_000,
    ):
        assert find_pattern_spans(text) == []
    assert time.process_time() - start_time < 10


def test_precision_and_recall_on_held_out_examples():
    model = default_span_model()
    examples = list(generate_synthetic_examples(600, seed=99))
    predicted = {
        (i, span) for i, (text, _) in enumerate(examples) for span in model.spans(text)
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ring (415) 555-0134 after noon", [("phone", "(415) 555-0134")]),
        (
            "ask Dr. Ada Quill, or jo [at] example [dot] org",
            [("person", "Ada Quill"), ("email", "jo [at] example [dot] org")],
        ),
        (
            "born on 3 May 1971, lives at 12 Elm Street.",
            [("birthdate", "3 May 1971"), ("address", "12 Elm Street")],
        ),
        (
            "pay to DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "On 3 May 1971 we sold 12 Elm trees for $40.50, order 4111111111111112, version 2.0.",
            [],
        ),
    ],
)
def test_predicts_span_boundaries_and_entity_types_jointly(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in default_span_model().spans(text)
    ] == expected


def test_precision_and_recall_on_handwritten_samples():
    texts, spans = zip(*iter_labeled_samples())
    predicted = {
        (i, span)
        for i, doc_spans in enumerate(Decoder(default_span_model()).decode(texts))
        for span in doc_spans
    }
    expected = {(i, span) for i, doc_spans in enumerate(spans) for span in doc_spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("form", "kind", "value"),
    [
        ('token = "{}"', "secret", "aB3" * 100),
        ('token = "{}"', "secret", "aB3" * 100_000),
        ('api_key="{}"', "secret", "qwhzbkrtplmxvncsdfgjyaeiouqwhzbk"),
        ("secret: {}", "secret", "correcthorsebattery"),
        ("Mr {}", "person", "Smith"),
        ("Dear {}", "person", "Maria Gonzalez"),
    ],
    ids=lambda value: value[:20],
)
def test_detects_entities_without_digits_or_with_long_tokens(form, kind, value):
    text = form.format(value)
    assert [
        (span.kind, text[span.start : span.end])
        for span in default_span_model().spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text", ["tel 555 0134", "a@b.c 7", "Dr. Ab 12", "1.2.3.4", "so\nit goes on"]
)
@pytest.mark.parametrize("is_trained", [True, False])
def test_decoder_matches_exhaustive_search(text, is_trained):
    model, tokens, rng = (
        default_span_model(),
        Tokens([text]),
        np.random.default_rng(len(text)),
    )
    if not is_trained:
        weights = rng.normal(-0.3, 1, model.weights.shape)
        transitions = -5 * rng.random(model.transitions.shape)
        model = replace(model, weights=weights, transitions=transitions)
    entities = list(zip(*Decoder(model).promising_entities(tokens, above=-np.inf)))
    text_offset = tokens.origins[0]

    def iter_labelings(position: int, prev_kind: int | None):
        yield 0.0, []
        for first, last, kind, score in (
            entity for entity in entities if entity[0] >= position
        ):
            score += model.transitions[prev_kind, kind] if first == position else 0
            span = Span(
                model.kinds[kind],
                tokens.starts[first] - text_offset,
                tokens.ends[last] - text_offset,
            )
            yield from (
                (score + suffix_score, [span, *spans])
                for suffix_score, spans in iter_labelings(last + 1, kind)
            )

    assert len(entities) >= 60 and model.spans(text) == max(iter_labelings(0, None))[1]


def test_candidates_cover_all_spans_within_limits_and_ties_prefer_earliest_end():
    text = "one two three-four five\nsix"
    model = default_span_model()
    tokens = Tokens([text])
    ((first_tokens, last_tokens),) = tokens.candidates(
        SpanLimits(max_tokens=3, max_words=2)
    )
    offsets = zip(
        tokens.starts[first_tokens] - tokens.origins[0],
        tokens.ends[last_tokens] - tokens.origins[0],
    )
    expected = "one|one two|two|two three|three|three-four|four|four five|five|six"
    assert "|".join(text[start:end] for start, end in offsets) == expected
    uniform_model = replace(
        model, weights=np.ones_like(model.weights), transitions=model.transitions - 99
    )
    assert uniform_model.spans("one two") == [Span(model.kinds[0], 0, 3)]


def test_batch_decoding_matches_single_text_decoding():
    decoder = Decoder(default_span_model())
    texts = ["Dear Mr", "Smith", "password:", "hunter2", "", "Dear Ann"]
    assert decoder.decode(texts) == [decoder.decode([text])[0] for text in texts]


def test_decoder_runs_in_linear_time_on_numeric_and_repetitive_input():
    decoder = Decoder(default_span_model())
    start_time = time.process_time()
    assert not any(
        decoder.decode(
            ["1," * 100_000, "a" * 500_000, "- " * 100_000, "12.5 7 3021\n" * 20_000]
        )
    )
    assert time.process_time() - start_time < 10


def test_saved_model_round_trips_and_untrained_model_finds_no_spans(tmp_path):
    default_span_model().save(tmp_path / "model")
    assert SpanModel.load(tmp_path / "model").spans("Mr Smith") == [
        Span("person", 3, 8)
    ]
    assert fit_span_model([]).spans("Mr Smith") == []


def test_model_learns_new_entity_types_from_dataframe(spark):
    rows = [
        (f"badge B-{n} here, room {n}", [("badge", 6, 8 + len(str(n)))])
        for n in range(100, 160)
    ]
    schema = "text STRING, pii ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    model = train_span_model(
        spark.createDataFrame([*rows, (None, None), ("room 7", None)], schema)
    )
    assert (
        model.spans("my badge B-777 and room 778") == [Span("badge", 9, 14)]
        and np.isfinite(model.weights).all()
    )


def test_redacts_full_text_and_leaves_clean_text_unchanged(spark):
    long_text = generate_text(1, 60_000)
    redactions = {
        f"\U0001f600 {long_text} jo@example.org": f"\U0001f600 {long_text} [EMAIL]",
        "at +4111 1111 1111 116, 10.0.0.1@host.example": "at [PHONE], [EMAIL]",
        'token = "0123456789abcdef0123456789abcdef01234567" ssn 078-05-1120': 'token = "[SECRET]" ssn [SSN]',
    }
    texts = [*EDGE_CASE_TEXTS, long_text, *redactions, *redactions]
    redacted_df = redact_pii(
        with_clashing_columns(create_documents_from_texts(spark, texts)),
        default_span_model(),
    )
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(redacted_df).items()
    } == {i: redactions.get(t, t) for i, t in enumerate(texts)}
    assert_extra_columns_survive(redacted_df)


def test_find_pii_uses_code_point_offsets_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(
        create_documents_from_texts(spark, ["\U0001f600é a@b.c", None]), "pii"
    )
    rows_by_id = collect_by_doc_id(find_pii(docs_df, default_span_model()))
    assert rows_by_id[0].pii == [("email", 3, 8, True)] and rows_by_id[1].pii == []
    assert find_pii(create_documents_df(spark, []), default_span_model()).isEmpty()


def test_pii_spans_query_keeps_all_pattern_spans_and_adds_only_secrets(spark):
    sf_dir = data_dir("sf0.01")
    rows_by_id = collect_by_doc_id(queries.pii_spans(spark, sf_dir))
    for doc in read_table_rows(sf_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert row.spans == "" or re.search("[0-9]", doc["text"])
        assert ("secret" in row.spans) == ('token = "' in doc["text"].lower())
