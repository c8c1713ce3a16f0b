"""Conversions to the RSVP and Alpha feed record schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import ingest_timestamp
from feedwright.schemas import ALPHA_RECORD_SCHEMA, RSVP_RECORD_SCHEMA, enforce_schema


def add_arrival_timestamp(lines: DataFrame) -> DataFrame:
    """Add a ``timestamp`` column containing ``received_at`` truncated to the second."""
    return lines.withColumn("timestamp", ingest_timestamp("received_at"))


def as_rsvp_records(df: DataFrame) -> DataFrame:
    """Bind a table or stream by name to ``(timestamp TIMESTAMP, rsvp STRING)``."""
    return enforce_schema(df, RSVP_RECORD_SCHEMA)


def as_alpha_records(df: DataFrame) -> DataFrame:
    """Bind a table or stream by name to ``(timestamp BIGINT, value STRING)``, in epoch seconds."""
    return enforce_schema(df, ALPHA_RECORD_SCHEMA).withColumn(
        "timestamp", F.unix_seconds("timestamp")
    )
