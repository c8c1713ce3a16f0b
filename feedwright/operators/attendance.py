"""Reports on the latest RSVP responses by event, location and topic. The input is parsed RSVPs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.clock import utc_date
from feedwright.functions.text import ascii_lower
from feedwright.operators.rsvps import (
    VERSION_ORDER,
    get_latest_versions,
    is_yes_response,
)
from feedwright.storage import materialize


def event_attendance(rsvps: DataFrame) -> DataFrame:
    """Return each event's latest name, current response counts and expected attendance, including guests."""
    is_no_response = F.col("response") == "no"
    headcount = F.when(is_yes_response(), 1 + F.greatest("guests", F.lit(0))).otherwise(
        0
    )
    return (
        get_latest_versions(rsvps, "response", "guests", "event_id", "event_name")
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.max_by("event_name", F.struct(*VERSION_ORDER)).alias("event_name"),
            F.count_if(is_yes_response()).alias("n_yes"),
            F.count_if(is_no_response).alias("n_no"),
            (F.count("*") - F.count_if(is_yes_response() | is_no_response)).alias(
                "n_other"
            ),
            F.sum(headcount).alias("n_expected"),
        )
    )


def rollup_by_location(rsvps: DataFrame) -> DataFrame:
    """Count daily yes responses and distinct members at each rollup ``level``: city, country and day."""
    day = F.col("day")
    country = F.col("country")
    city = F.col("city")
    level = (
        F.when(F.grouping(country) == 1, "day")
        .when(F.grouping(city) == 1, "country")
        .otherwise("city")
    )
    return (
        _get_yes_responses(rsvps, "country", "city", "member_id")
        .groupingSets([[day, country, city], [day, country], [day]], day, country, city)
        .agg(
            level.alias("level"),
            F.count("*").alias("n_rsvps"),
            F.count_distinct("member_id").alias("n_members"),
        )
        .select("level", "day", "country", "city", "n_rsvps", "n_members")
    )


def topic_trends(rsvps: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` topics by yes responses, with their counts for the previous day.

    Topics are normalized by trimming spaces and lowercasing ASCII letters. Each task keeps only its
    local top topics per day before the ranking shuffle.
    """
    normalized_topics = F.array_distinct(
        F.transform("topics", lambda topic: ascii_lower(F.trim(topic)))
    )
    daily_counts = materialize(
        _get_yes_responses(rsvps, "topics")
        .select("day", F.explode(normalized_topics).alias("topic"))
        .filter(F.col("topic") != "")
        .groupBy("day", "topic")
        .agg(F.count("*").alias("n_rsvps"))
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("n_rsvps"), "topic")
    )
    top_topics = daily_counts.withColumn("place", rank).filter(F.col("place") <= top)
    prev_day_counts = daily_counts.select(
        F.date_add("day", 1).alias("day"),
        "topic",
        F.col("n_rsvps").alias("n_day_before"),
    )
    return (
        top_topics.join(prev_day_counts, ["day", "topic"], "left")
        .fillna(0, ["n_day_before"])
        .select("day", "place", "topic", "n_rsvps", "n_day_before")
    )


def _get_yes_responses(rsvps: DataFrame, *fields: str) -> DataFrame:
    yes_responses = get_latest_versions(rsvps, "response", *fields).filter(
        is_yes_response()
    )
    return yes_responses.select(utc_date("modified_at").alias("day"), *fields)
