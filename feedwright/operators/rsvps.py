"""Parse raw feed lines into typed RSVPs and track their version history.

An RSVP is a line containing a single JSON object with an integer ``rsvp_id`` and a timestamp ``mtime``.
Updates are delivered under the same id; versions are ordered by ``mtime`` and then by ``line_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.json_fields import (
    timestamp_field,
    integer,
    number,
    extract_json_fields,
    string,
    strings,
)
from feedwright.operators.offsets import ARRIVAL_ORDER
from feedwright.operators.scan import (
    max_before,
    min_after,
    with_running_aggregates,
    with_chained_running_aggregates,
)

OK = "ok"
VERSION_ORDER = ("modified_at", "line_id")

_KEY_FIELDS = {"rsvp_id": integer("rsvp_id"), "modified_at": timestamp_field("mtime")}
FIELDS = {
    "response": string("response"),
    "guests": integer("guests"),
    "member_id": integer("member.member_id"),
    "member_name": string("member.member_name"),
    "event_id": integer("event.event_id"),
    "event_name": string("event.event_name"),
    "event_at": timestamp_field("event.time"),
    "group_id": integer("group.group_id"),
    "group_name": string("group.group_name"),
    "city": string("group.group_city"),
    "country": string("group.group_country"),
    "topics": strings("group.group_topics"),
    "venue_id": integer("venue.venue_id"),
    "venue_name": string("venue.venue_name"),
    "lat": number("venue.lat"),
    "lon": number("venue.lon"),
}


def parse_lines(lines: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Add ``rsvp_id``, ``modified_at``, the given ``fields`` and a ``verdict``: ``ok``, ``not_json`` or ``not_rsvp``.

    Missing or wrongly typed fields are null. Selecting fewer of ``FIELDS`` speeds up parsing. Supports
    batch and streaming DataFrames.
    """
    parsed = extract_json_fields(
        lines, "rsvp", _KEY_FIELDS | {name: FIELDS[name] for name in fields}
    )
    parse_status = (
        F.when(~F.col("is_object"), "not_json")
        .when(_is_rsvp(), OK)
        .otherwise("not_rsvp")
    )
    return parsed.withColumn("verdict", parse_status).drop("is_object")


def parse_rsvps(lines: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Return the valid RSVPs, with typed fields in place of the raw text. Duplicates are kept."""
    return parse_lines(lines, fields).filter(_is_rsvp()).drop("rsvp", "verdict")


def is_yes_response() -> Column:
    return F.col("response") == "yes"


def get_latest_versions(rsvps: DataFrame, *fields: str) -> DataFrame:
    """Return the latest version of each ``rsvp_id`` across all feeds, with the given ``fields``."""
    latest_version = F.max_by(
        F.struct(*VERSION_ORDER, *fields), F.struct(*VERSION_ORDER)
    )
    return (
        rsvps.groupBy("rsvp_id")
        .agg(latest_version.alias("version"))
        .select("rsvp_id", "version.*")
    )


def build_response_history(rsvps: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each RSVP's ``response`` and ``guests``.

    ``valid_to`` is exclusive, and null for the current period. Most RSVPs have few versions, but
    some may have very many. To avoid skew, the whole table is processed as one sorted sequence,
    and an adjacent row is considered only if it has the same id.
    """
    versions = rsvps.groupBy("rsvp_id", "modified_at").agg(
        F.max_by(F.struct("response", "guests"), "line_id").alias("answer")
    )
    sort_keys = ["rsvp_id", "modified_at"]
    is_same_rsvp = F.col("before.rsvp_id").eqNullSafe(F.col("rsvp_id"))
    is_period_start = ~(is_same_rsvp & (F.col("before.answer") == F.col("answer")))
    periods = with_chained_running_aggregates(
        versions,
        [],
        sort_keys,
        {"before": max_before(F.struct(*sort_keys, "answer"))},
        {"next": min_after(F.when(is_period_start, F.struct(*sort_keys)))},
    )
    return periods.filter(is_period_start).select(
        "rsvp_id",
        F.col("modified_at").alias("valid_from"),
        F.when(
            F.col("next.rsvp_id") == F.col("rsvp_id"), F.col("next.modified_at")
        ).alias("valid_to"),
        "answer.*",
    )


def find_late_rsvps(rsvps: DataFrame, limit_ms: int = 600_000) -> DataFrame:
    """Return the RSVPs that a per-feed watermark delay of ``limit_ms`` would drop, with their lateness."""
    arrivals = rsvps.select(
        "feed", *ARRIVAL_ORDER, "rsvp_id", F.unix_millis("modified_at").alias("mtime")
    ).distinct()
    lateness_ms = F.col("newest_mtime") - F.col("mtime")
    return (
        with_running_aggregates(
            arrivals, ["feed"], ARRIVAL_ORDER, newest_mtime=max_before("mtime")
        )
        .filter(lateness_ms > limit_ms)
        .select("line_id", "feed", "rsvp_id", lateness_ms.alias("behind_ms"))
    )


def _is_rsvp() -> Column:
    return F.col("rsvp_id").isNotNull() & F.col("modified_at").isNotNull()
