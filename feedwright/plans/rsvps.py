"""Batch queries over the RSVPs parsed from raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs.rsvps import load_rsvps
from feedwright.jobs.warehouse import Warehouse
from feedwright.operators import (
    attendance,
    circles,
    estimates,
    overlap,
    rsvps,
    schema_profile,
)
from feedwright.plans.inputs import read_rsvps
from feedwright.sources.tables import ensure_min_partitions, read_table
from feedwright.storage import make_scratch_path


def rsvp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid RSVPs to a typed table, quarantine all other lines, and return the typed table."""
    fields = ("response", "guests", "member_id", "event_id", "event_at")
    fields += ("group_id", "group_name", "topics", "lat", "lon")
    rsvps_df, _ = load_rsvps(
        _lines(spark, data_dir), make_scratch_path(spark, "rsvps"), fields
    )
    return rsvps_df.select("line_id", "feed", "rsvp_id", "modified_at", *fields)


def rsvp_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and four dimension tables, and return the facts joined to their current dimension names."""
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    warehouse.load(_lines(spark, data_dir))
    return warehouse.named_facts()


def rsvp_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the feed lines, including when each was first and last seen."""
    return schema_profile.profile_fields(_lines(spark, data_dir))


def rsvp_response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RSVP's response history as validity intervals (SCD Type 2)."""
    return rsvps.build_response_history(
        read_rsvps(spark, data_dir, "response", "guests")
    )


def late_rsvp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RSVPs that a ten-minute lateness threshold would drop."""
    return rsvps.find_late_rsvps(read_rsvps(spark, data_dir), limit_ms=600_000)


def event_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current response counts and expected attendance for each event."""
    return attendance.event_attendance(
        read_rsvps(spark, data_dir, "response", "guests", "event_id", "event_name")
    )


def rsvp_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily "yes" responses and distinct members by city, with subtotals by country and day."""
    return attendance.rollup_by_location(
        read_rsvps(spark, data_dir, "response", "country", "city", "member_id")
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten topics per day, along with their counts for the previous day."""
    return attendance.topic_trends(
        read_rsvps(spark, data_dir, "response", "topics"), top=10
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of feeds that have RSVP versions in common."""
    return overlap.compute_feed_overlap(read_rsvps(spark, data_dir))


def group_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups into connected components linked by shared members."""
    return circles.group_circles(
        read_rsvps(spark, data_dir, "response", "member_id", "group_id")
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per country, by day and overall."""
    return estimates.estimate_distinct_members(
        read_rsvps(spark, data_dir, "member_id", "country")
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of RSVP delivery latency for each feed."""
    return estimates.estimate_delivery_delay(read_rsvps(spark, data_dir))


def approx_busy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which groups account for at least 5% of a feed's RSVP lines (heavy hitters)."""
    return estimates.estimate_frequent_groups(
        read_rsvps(spark, data_dir, "group_id"), min_share=0.05, tolerance=0.01
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "feed_lines"))
