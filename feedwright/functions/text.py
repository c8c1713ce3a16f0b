"""Column expressions for splitting, measuring and fingerprinting text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on_line_endings(text: Column) -> Column:
    """Split ``text`` on LF, CR and CRLF. No other characters are treated as line endings."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(normalized, "\n", -1)


def split_lines(body: Column) -> Column:
    """Split ``body`` into lines without terminators. Return null for an empty or null body.

    Blank lines and an unterminated last line are included. A trailing terminator does not add a line.
    """
    terminator_length = (
        F.when(body.endswith("\r\n"), 2)
        .when(body.endswith("\n") | body.endswith("\r"), 1)
        .otherwise(0)
    )
    return F.when(
        body != "",
        split_on_line_endings(F.left(body, F.length(body) - terminator_length)),
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_keep_alive(line: Column | str) -> Column:
    """Return whether a line is null, empty, or contains only spaces and tabs."""
    return F.coalesce(F.ltrim(line, F.lit(" \t")) == "", F.lit(True))


def byte_length(text: Column | str) -> Column:
    """Return the length of ``text`` in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 digest of ``text``, for comparing long strings without shuffling or storing them."""
    return F.unhex(F.sha2(text, 256))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
