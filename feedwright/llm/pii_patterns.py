"""Rule-based PII detection using regexes and checksums. These spans are never overridden."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
# Each pattern runs in linear time, even on very long runs of letters or digits.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid, leftmost non-overlapping matches of each kind, sorted by start and then kind.

    IPv4 octets must be at most 255, card numbers need 14 to 19 digits and a valid Luhn checksum, and phone
    numbers need a plus sign and 10 to 15 digits. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    spans += (
        Span("ip", *m.span())
        for m in _IP_PATTERN.finditer(text)
        if has_valid_octets(m.group())
    )
    spans += (
        Span("card", *m.span())
        for m in _CARD_PATTERN.finditer(text)
        if passes_luhn_check(extract_digits(m.group()))
    )
    spans += (
        Span("phone", *m.span())
        for m in _PHONE_PATTERN.finditer(text)
        if 10 <= len(extract_digits(m.group())) <= 15
    )
    return sorted(spans, key=lambda span: span.start)


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def has_valid_octets(address: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in address.split(".")
    )


def passes_luhn_check(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an IBAN without spaces. A valid IBAN returns 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        search_start = domain.start() + 1
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
