"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def ingest_timestamp(timestamp: Column | str | None = None) -> Column:
    """Return a record's ingest time: ``timestamp`` (default: the current time) truncated to the second."""
    return F.timestamp_seconds(
        F.unix_seconds(F.current_timestamp() if timestamp is None else timestamp)
    )


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned window of length ``seconds`` that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)
