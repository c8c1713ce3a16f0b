"""Input readers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.rsvps import parse_rsvps
from feedwright.sources.tables import ensure_min_partitions, read_table


def read_rsvps(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return the ID, timestamp and requested ``fields`` of each captured line that parses as an RSVP."""
    return parse_rsvps(
        ensure_min_partitions(read_table(spark, data_dir, "feed_lines")), fields
    )
