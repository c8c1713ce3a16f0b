"""Cluster groups into connected components (circles), linked by members who responded yes to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.components import connected_components
from feedwright.operators.rsvps import get_latest_versions, is_yes_response
from feedwright.operators.spread import lookup_join
from feedwright.storage import materialize


def group_circles(rsvps: DataFrame) -> DataFrame:
    """Return each group's ``circle_id`` (its component's lowest group ID) and the component's group and member counts.

    Each of a member's groups gets an edge to the one with the lowest ID. This yields the same components
    as connecting all pairs, with only one edge per response.
    """
    yes_responses = get_latest_versions(
        rsvps, "response", "member_id", "group_id"
    ).filter(is_yes_response())
    links = materialize(
        yes_responses.select("member_id", "group_id").dropna().distinct()
    )
    anchors = links.groupBy("member_id").agg(F.min("group_id").alias("anchor"))
    edges = materialize(
        lookup_join(links, anchors, ["member_id"])
        .groupBy("group_id", "anchor")
        .agg(F.count("*").alias("n_members"))
    )
    components = connected_components(edges.select("group_id", "anchor")).toDF(
        "group_id", "root"
    )
    n_anchored_members = F.when(
        F.col("anchor") == F.col("group_id"), F.col("n_members")
    ).otherwise(0)
    groups = materialize(
        edges.groupBy("group_id")
        .agg(F.sum(n_anchored_members).alias("n_anchored"))
        .join(components, "group_id", "left")
        .select(
            "group_id", F.coalesce("root", "group_id").alias("circle_id"), "n_anchored"
        )
    )
    component_sizes = groups.groupBy("circle_id").agg(
        F.count("*").alias("n_groups"), F.sum("n_anchored").alias("n_members")
    )
    return lookup_join(groups, component_sizes, ["circle_id"]).select(
        "group_id", "circle_id", "n_groups", "n_members"
    )
