"""Candidate segment generation and hashed segment-level features for a batch of texts.

A token is an alphanumeric run or any other single non-space character. Segment features are computed as
differences of prefix sums over the tokens, so they take a few array operations regardless of segment length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from feedwright.llm import pii_words
from feedwright.llm.pii_patterns import iban_remainder
from feedwright.llm.words import expand_ranges, hash_spans, mix64

# Separator between texts. It never occurs in valid text, and its length matches the feature lookback in words.
_BOUNDARY_PADDING = "\ud800" * 3
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _UNSPACED, _SPACE, _INNER_UPPER = (
    np.uint8(1 << bit) for bit in range(7)
)
_UNSPACED_SCRIPT_START = 0x2E80
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_LENGTH = 16
_SUFFIX_LENGTH = 5
_START_TOKEN_BATCH_SIZE = 4_096
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")

# Token categories counted per segment. The counters are packed into one prefix sum, _COUNT_BITS bits each.
_COUNT_BITS = 7
(
    _PLAIN_WORDS,
    _CAPITALISED,
    _GAPS,
    _AT_SIGNS,
    _SPELLED_DOTS,
    _ABOVE_255,
    _UNLIKE_CARD,
) = range(7)


@dataclass(frozen=True)
class SpanLimits:
    """Maximum number of tokens and words per entity. Entities cannot span lines; token length is unlimited."""

    max_tokens: int = 16
    max_words: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.max_words <= self.max_tokens < 1 << _COUNT_BITS:
            raise ValueError(
                f"an entity may have 1 to 127 tokens, and no more words than tokens: {self}"
            )


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    characters = code_points.view("U1")
    is_upper = np.strings.isupper(characters)
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    is_letter = np.strings.isalnum(characters) & ~is_digit
    flags = np.where(is_upper, _UPPER, _LOWER) | _NOT_HEX * (
        (code_points | 0x20) > ord("f")
    )
    flags |= _UNSPACED * (code_points >= _UNSPACED_SCRIPT_START)
    return (
        flags * is_letter
        | _DIGIT * is_digit
        | _SPACE * (np.strings.isspace(characters) & (code_points != ord("\n")))
    )


def _word_hashes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word, ignoring the case bit of Latin letters."""
    return hash_spans(
        (code_points | 0x20).astype(np.uint8)
        | (code_points > 0xFF).view(np.uint8) << 7,
        starts,
        ends,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash_word_list(words: list[str]) -> np.ndarray:
    offsets = np.cumsum([0, *map(len, words)])
    return _word_hashes(_code_points("".join(words)), offsets[:-1], offsets[1:])


def _build_lexicon() -> tuple[np.ndarray, ...]:
    """Return sorted word hashes with each word's lowercase class, non-lowercase class and cue id (0 for none)."""
    months = " ".join(f"{month} {month[:3]}" for month in pii_words.MONTHS.split())
    word_lists = [
        (words, "kK", cue)
        for cue, words in enumerate(pii_words.CONTEXT_KEYWORDS.values(), 1)
    ]
    word_lists += [
        (pii_words.GIVEN_NAMES, "gG", 0),
        (months, "\0J", 0),
        (pii_words.STREET_TYPES, "\0S", 0),
    ]
    word_lists += [
        (pii_words.INSTITUTIONS, "\0O", 0),
        (pii_words.NAME_PARTICLES, "v\0", 0),
        (pii_words.COMMON_WORDS, "cC", 0),
    ]
    word_lists += [
        (pii_words.STREET_PREFIXES, "rr", 0),
        ("at", "pp", 0),
        ("dot", "qq", 0),
    ]
    entries = {
        word: (*map(ord, classes), cue)
        for words, classes, cue in word_lists
        for word in words.split()
    }
    hashes = _hash_word_list(list(entries))
    return np.sort(hashes), *np.array(list(entries.values()))[np.argsort(hashes)].T


_LATIN_CHAR_CLASSES = _classify_characters(np.arange(256, dtype=np.uint32))
_LISTED, _LOWER_CLASSES, _UPPER_CLASSES, _CUES = _build_lexicon()
_STREET_SUFFIX_HASHES = _hash_word_list(pii_words.STREET_SUFFIXES.split())


class Tokens:
    """A tokenized batch of texts.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, which begin at ``origins``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self._text = _BOUNDARY_PADDING.join(["", *texts, ""])
        self.origins = np.cumsum(
            [
                len(_BOUNDARY_PADDING),
                *(len(text) + len(_BOUNDARY_PADDING) for text in texts),
            ]
        )
        code_points = _code_points(self._text)
        flags = _LATIN_CHAR_CLASSES[code_points.astype(np.uint8)]
        non_latin_idx = np.flatnonzero(code_points > 0xFF)
        flags[non_latin_idx] = _classify_characters(code_points[non_latin_idx])
        run_type = (flags & _UNSPACED) | ((flags & (_LOWER | _UPPER | _DIGIT)) > 0)
        continues_token = np.concatenate(
            [[False], (run_type[1:] == run_type[:-1]) & (run_type[1:] > 0), [False]]
        )
        is_non_space = flags != _SPACE
        self.starts = np.flatnonzero(is_non_space & ~continues_token[:-1])
        self.ends = np.flatnonzero(is_non_space & ~continues_token[1:]) + 1
        flags |= _INNER_UPPER * (continues_token[:-1] & ((flags & _UPPER) > 0))

        self._is_word, self._hashes = run_type[self.starts] > 0, _word_hashes(
            code_points, self.starts, self.ends
        )
        self._gaps = np.minimum(self.starts - np.roll(self.ends, 1), 2).clip(0)
        self._classify(code_points, np.bitwise_or.reduceat(flags, self.starts))
        self._count(code_points, np.flatnonzero(flags & _DIGIT))
        self._by_shape = _SegmentHash(self._shapes, self._gaps)
        self._by_outline = _SegmentHash(self._classes, self._gaps, merge_repeats=True)
        self._by_skeleton = _SegmentHash(
            np.where(self._is_word, ord("w"), self._classes), self._gaps
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self, limits: SpanLimits) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the first and last token indices of every segment within ``limits``, in ordered batches.

        An entity starts and ends with a letter, a digit, or a symbol commonly found in phone numbers or secrets.
        """
        first_tokens = np.flatnonzero(self._is_word | self._is_any("+("))
        is_valid_end = self._is_word | (self._is_any("=!$#*") & (self._gaps == 0))
        is_break = self._is_any("\0\n")
        has_gap = self._gaps > 0
        next_break = np.flatnonzero(is_break)[np.cumsum(is_break)[first_tokens]]
        gap_idx = np.append(np.flatnonzero(has_gap), [len(self)] * limits.max_words)
        stops = np.minimum(
            next_break, gap_idx[np.cumsum(has_gap)[first_tokens] + limits.max_words - 1]
        )
        last_tokens = np.flatnonzero(is_valid_end)
        n_ends_before = _prefix_sum(is_valid_end)
        counts = (
            n_ends_before[np.minimum(stops, first_tokens + limits.max_tokens)]
            - n_ends_before[first_tokens]
        )
        for batch in (
            slice(offset, offset + _START_TOKEN_BATCH_SIZE)
            for offset in range(0, len(first_tokens), _START_TOKEN_BATCH_SIZE)
        ):
            first_idx, last_idx = expand_ranges(
                n_ends_before[first_tokens[batch]], counts[batch]
            )
            yield first_tokens[batch][first_idx], last_tokens[last_idx]

    def opening_features(self) -> list[np.ndarray]:
        """Return the left-context features for a segment starting at each token."""
        prev_word, second_prev_word = (
            self._hashes[self._word_at(-distance)] for distance in (1, 2)
        )
        boundary = (np.roll(self._classes, 1) << 2 | self._gaps) << 8 | self._classes
        connector = (
            np.roll(self._is_word, 2) & (np.roll(self._gaps, 1) + self._gaps == 0)
        ) * np.roll(self._classes, 1)
        cue_and_shape = self._cues << 16 | self._shapes
        return [
            boundary,
            connector,
            prev_word,
            mix64(prev_word) + second_prev_word,
            cue_and_shape,
            self._cues << 16 | boundary >> 8,
        ]

    def closing_features(self) -> list[np.ndarray]:
        """Return the right-context features for a segment ending at each token."""
        next_gap = np.roll(self._gaps, -1)
        next_class = np.roll(self._classes, -1)
        connector = (
            np.roll(self._is_word, -2) & (np.roll(next_gap, -1) + next_gap == 0)
        ) * next_class
        return [
            (next_class << 2 | next_gap) << 8 | self._classes,
            connector,
            self._hashes[self._word_at(1)],
            self._shapes,
        ]

    def span_features(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[np.ndarray]:
        """Return per-segment features: shape at three granularities, counts, context cue and checksum status."""
        counts = self._counts_through[last_tokens] - self._counts_before[first_tokens]
        n_digits = np.minimum(
            self._digits_before[1:][last_tokens] - self._digits_before[first_tokens], 24
        )
        outline_hash = self._by_outline(first_tokens, last_tokens)
        cues = self._cues[first_tokens]
        n_gaps = _extract_bit_field(counts, _GAPS)
        length_bucket = np.minimum(
            (self.ends[last_tokens] - self.starts[first_tokens]) >> 3, 5
        )
        return [
            self._by_shape(first_tokens, last_tokens),
            outline_hash,
            outline_hash + cues.view(np.uint64),
            self._by_skeleton(first_tokens, last_tokens)
            + (_extract_bit_field(counts, _ABOVE_255) > 0),
            (cues << 8 | n_gaps) << 4 | length_bucket,
            (n_digits << 8 | n_gaps) << 4
            | self._checksums(first_tokens, last_tokens, counts, n_digits),
            _extract_bit_field(counts, _PLAIN_WORDS, through=_GAPS),
            _extract_bit_field(counts, _GAPS, through=_SPELLED_DOTS),
        ]

    def _classify(self, code_points: np.ndarray, flags: np.ndarray) -> None:
        """Assign each token a class, a shape and a context cue.

        The class is the character itself for a symbol, or a letter identifying the word type. The shape
        combines the class with the length of a number or code.
        """
        first_chars = code_points[self.starts]
        lengths = self.ends - self.starts
        case_flags = flags & (_LOWER | _UPPER)
        class_masks = {
            "d": case_flags == 0,
            "h": flags & (_DIGIT | _NOT_HEX) == _DIGIT,
            "x": flags & _DIGIT > 0,
            "W": flags & _UNSPACED > 0,
            "L": lengths >= _LONG_WORD_LENGTH,
            "a": case_flags == _LOWER,
            "I": lengths == 1,
            "U": case_flags == _UPPER,
            "M": flags & _INNER_UPPER > 0,
        }
        symbol_classes = np.where(
            first_chars == ord(_BOUNDARY_PADDING[0]), 0, np.clip(first_chars, 1, 127)
        )
        classes = np.where(
            self._is_word,
            np.select(
                list(class_masks.values()), list(map(ord, class_masks)), ord("T")
            ),
            symbol_classes,
        )
        name_idx = np.flatnonzero((lengths > _SUFFIX_LENGTH) & (flags & _UPPER > 0))
        suffix_hashes = _word_hashes(
            code_points, self.ends[name_idx] - _SUFFIX_LENGTH, self.ends[name_idx]
        )
        classes[name_idx[np.isin(suffix_hashes, _STREET_SUFFIX_HASHES)]] = ord("Z")
        match_idx = np.flatnonzero(
            np.isin(
                self._hashes >> np.uint64(48), _LISTED >> np.uint64(48), kind="table"
            )
        )
        lexicon_idx = np.searchsorted(_LISTED, self._hashes[match_idx]).clip(
            max=len(_LISTED) - 1
        )
        is_match = (_LISTED[lexicon_idx] == self._hashes[match_idx]) & (
            classes[match_idx] != ord("I")
        )
        match_idx = match_idx[is_match]
        lexicon_idx = lexicon_idx[is_match]
        lexicon_classes = np.where(
            classes[match_idx] == ord("a"),
            _LOWER_CLASSES[lexicon_idx],
            _UPPER_CLASSES[lexicon_idx],
        )
        classes[match_idx[lexicon_classes > 0]] = lexicon_classes[lexicon_classes > 0]
        self._classes, self._is_capital_code = classes, (case_flags == _UPPER) & (
            flags & _DIGIT > 0
        )
        length_buckets = np.minimum(lengths >> 2, 5) * self._is_any("hxM")
        self._shapes = (
            np.where(classes == ord("d"), np.minimum(lengths, 20), length_buckets) << 8
            | classes
        )

        token_cues, self._cues = np.zeros((2, len(self)), np.int64)
        token_cues[match_idx] = _CUES[lexicon_idx]
        for distance in range(len(_BOUNDARY_PADDING), 0, -1):
            cues = token_cues[self._word_at(-distance)]
            self._cues = np.where(cues > 0, cues << 1 | (distance > 1), self._cues)

    def _count(self, code_points: np.ndarray, digit_positions: np.ndarray) -> None:
        digits = code_points[digit_positions].astype(np.int64) - ord("0")
        n_digits = np.bincount(
            np.searchsorted(self.ends, digit_positions, "right"), minlength=len(self)
        )
        self._digits_before = _prefix_sum(n_digits)
        doubled = 2 * digits - 9 * (digits > 4)
        is_odd = np.arange(len(digits)) & 1
        self._luhn = np.stack(
            [
                _prefix_sum(np.where(is_odd == parity, doubled, digits))
                for parity in (0, 1)
            ]
        )

        is_number = self._classes == ord("d")
        is_above_255 = is_number & (n_digits > 3)
        three_digit_idx = np.flatnonzero(is_number & (n_digits == 3))
        is_above_255[three_digit_idx] = (
            digits[self._digits_before[three_digit_idx, None] + np.arange(3)]
            @ [100, 10, 1]
            > 255
        )
        field_masks = {
            _PLAIN_WORDS: self._is_any("ack"),
            _CAPITALISED: self._is_any("TGM"),
            _GAPS: self._gaps > 0,
            _AT_SIGNS: self._is_any("@p"),
            _SPELLED_DOTS: self._is_any("q"),
            _ABOVE_255: is_above_255,
            _UNLIKE_CARD: ~self._is_any("d-."),
        }
        packed_counts = sum(
            mask.astype(np.int64) << _COUNT_BITS * field
            for field, mask in field_masks.items()
        )
        self._counts_through = np.cumsum(packed_counts)
        self._counts_before = self._counts_through - (
            packed_counts & ~(1 << _COUNT_BITS * _GAPS)
        )

    def _checksums(
        self,
        first_tokens: np.ndarray,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        n_digits: np.ndarray,
    ) -> np.ndarray:
        """Return a status per segment: 1 valid card, 2 invalid card, 3 valid IBAN, 4 invalid IBAN, otherwise 0."""
        statuses = np.zeros_like(first_tokens)
        candidate_idx = np.flatnonzero(n_digits >= 10)
        card_idx = candidate_idx[
            (_extract_bit_field(counts[candidate_idx], _UNLIKE_CARD) == 0)
            & (n_digits[candidate_idx] >= 13)
        ]
        start = self._digits_before[first_tokens[card_idx]]
        end = self._digits_before[last_tokens[card_idx] + 1]
        statuses[card_idx] = 1 + (
            (self._luhn[end & 1, end] - self._luhn[end & 1, start]) % 10 > 0
        )
        for idx in candidate_idx[self._is_capital_code[first_tokens[candidate_idx]]]:
            iban = self._text[
                self.starts[first_tokens[idx]] : self.ends[last_tokens[idx]]
            ].replace(" ", "")
            statuses[idx] = (
                3 + (iban_remainder(iban) != 1) if _IBAN_PATTERN.fullmatch(iban) else 0
            )
        return statuses

    def _is_any(self, classes: str) -> np.ndarray:
        return np.isin(np.arange(128), list(classes.encode()))[self._classes]

    def _word_at(self, offset: int) -> np.ndarray:
        """Return the index of the word ``offset`` words after each token (before it, if negative)."""
        is_word_or_padding = self._is_word | (self._classes == 0)
        return np.flatnonzero(is_word_or_padding).take(
            np.cumsum(is_word_or_padding)
            + offset
            - (is_word_or_padding if offset < 0 else 1),
            mode="clip",
        )


class _SegmentHash:
    """Polynomial rolling hash over a segment's token codes and the gaps between them."""

    def __init__(
        self, codes: np.ndarray, gaps: np.ndarray, merge_repeats: bool = False
    ) -> None:
        codes_with_gaps = codes << 2 | gaps
        is_included = (
            (codes_with_gaps != np.roll(codes_with_gaps, 1))
            if merge_repeats
            else np.ones(len(codes), bool)
        )
        powers, self._inverses = (
            np.cumprod(
                np.where(
                    is_included,
                    np.uint64(pow(_HASH_MULTIPLIER, exponent, 1 << 64)),
                    np.uint64(1),
                )
            )
            for exponent in (1, -1)
        )
        self._through = np.cumsum(
            mix64(codes_with_gaps.view(np.uint64)) * is_included * powers
        )
        self._lead = mix64(codes.view(np.uint64)) - self._through * self._inverses

    def __call__(self, first_tokens: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
        return (
            self._through[last_tokens] * self._inverses[first_tokens]
            + self._lead[first_tokens]
        )


def _extract_bit_field(
    packed_counts: np.ndarray, field: int, through: int | None = None
) -> np.ndarray:
    n_fields = 1 if through is None else through - field + 1
    return (packed_counts >> _COUNT_BITS * field) & (1 << _COUNT_BITS * n_fields) - 1


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])
