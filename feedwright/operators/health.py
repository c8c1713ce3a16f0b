"""Endpoint health metrics, feed outage detection and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.clock import HOUR_SECONDS, period_index, add_seconds
from feedwright.functions.json_fields import extract_json_fields
from feedwright.functions.text import is_keep_alive
from feedwright.operators.framing import split_lines
from feedwright.operators.scan import with_running_aggregates, sum_before
from feedwright.storage import materialize


def is_success_status(http_status: str = "http_status") -> Column:
    """Return whether a response has a 2xx status. A null status counts as a failure."""
    return F.coalesce(F.col(http_status).between(200, 299), F.lit(False))


def compute_endpoint_health(responses: DataFrame) -> DataFrame:
    """Count failed and empty responses per feed, and find the longest run of consecutive failures."""
    has_text = F.coalesce(F.col("body").rlike(r"[^\r\n]"), F.lit(False)).alias(
        "has_text"
    )
    outcomes = responses.select(
        "feed", "received_at", "response_id", is_success_status().alias("ok"), has_text
    )
    is_success = F.col("ok")
    runs = (
        with_running_aggregates(
            outcomes,
            ["feed"],
            ["received_at", "response_id"],
            run_no=sum_before(is_success.cast("long")),
        )
        .groupBy("feed", "run_no")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(~is_success).alias("n_failed"),
            F.count_if(is_success & ~F.col("has_text")).alias("n_empty"),
            F.max(F.when(is_success, F.col("received_at"))).alias("success_at"),
        )
    )
    return runs.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in ("n_responses", "n_failed", "n_empty")),
        F.max("n_failed").alias("longest_failure_run"),
        F.max("success_at").alias("last_success_at"),
    )


def find_error_pages(responses: DataFrame) -> DataFrame:
    """Return successful responses that contain text but no JSON objects, such as proxy error pages.

    They pass the status check, so their ``n_lines`` lines of text are ingested as records.
    """
    keys = ["response_id", "feed", "received_at", "http_status"]
    lines = split_lines(
        responses.filter(is_success_status()).select(*keys, "body"), "body"
    )
    return (
        extract_json_fields(lines.filter(~is_keep_alive("line")), "line", {})
        .groupBy(*keys)
        .agg(F.count("*").alias("n_lines"), F.count_if("is_object").alias("n_objects"))
        .filter(F.col("n_objects") == 0)
        .drop("n_objects")
    )


def aggregate_activity_by_period(lines: DataFrame, seconds: int) -> DataFrame:
    """Compute the first arrival, last arrival and line count per feed and period of ``seconds``.

    A gap longer than ``seconds`` cannot fit within one period, so this summary is enough to find
    all such gaps. Its row count per feed is bounded by the time range, regardless of data volume.
    Supports batch and streaming DataFrames.
    """
    return (
        lines.filter(F.col("received_at").isNotNull())
        .groupBy("feed", period_index("received_at", seconds).alias("period"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_lines"),
        )
    )


def find_outages(
    lines: DataFrame, max_silence_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return each feed's gaps in activity that exceed ``max_silence_seconds``.

    An outage is ``ongoing`` if it extends to the latest arrival across all feeds.
    """
    return find_outages_from_activity(
        aggregate_activity_by_period(lines, max_silence_seconds), max_silence_seconds
    )


def find_outages_from_activity(
    activity: DataFrame, max_silence_seconds: int
) -> DataFrame:
    """Find outages in the output of ``aggregate_activity_by_period(lines, max_silence_seconds)``."""
    activity = materialize(activity)
    latest_arrival = activity.agg(F.max("last_at")).scalar()
    gaps = activity.select(
        "feed",
        F.col("last_at").alias("silent_from"),
        F.lead("first_at")
        .over(Window.partitionBy("feed").orderBy("period"))
        .alias("silent_until"),
    )
    is_outage = F.coalesce("silent_until", latest_arrival) > add_seconds(
        "silent_from", max_silence_seconds
    )
    return gaps.filter(is_outage).withColumn("ongoing", F.col("silent_until").isNull())


def merge_sessions(activity: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge the periods from ``aggregate_activity_by_period(lines, max_gap_seconds)`` into sessions."""
    feed_window = Window.partitionBy("feed").orderBy("period")
    continues_session = F.col("first_at") <= add_seconds(
        F.lag("last_at").over(feed_window), max_gap_seconds
    )
    return (
        activity.withColumn("starts", ~F.coalesce(continues_session, F.lit(False)))
        .withColumn("session_no", F.count_if("starts").over(feed_window))
        .groupBy("feed", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_lines").alias("n_lines"),
        )
        .drop("session_no")
    )
