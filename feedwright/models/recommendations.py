"""Recommend groups to members using community detection.

Members tend to stay within a community (the ``scene`` column): a few groups in one city with
overlapping membership. Communities are detected by label propagation, and each member is recommended
the most popular groups in their communities that they have not joined yet. Every step is linear in
the number of member-group links; there are no all-pairs member-group or group-group comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.rsvps import is_yes_response
from feedwright.operators.scan import (
    count_before,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from feedwright.operators.spread import explode_range, lookup_join
from feedwright.storage import materialize

# Weight of a group's share of all links, relative to its share within a member's only community.
_OUTSIDE_COMMUNITY_WEIGHT = 0.5


def build_member_group_links(rsvps: DataFrame) -> DataFrame:
    """Return one row per member-group pair with any yes response, with one of its reported ``city`` values."""
    yes_responses = rsvps.filter(is_yes_response()).dropna(
        subset=["member_id", "group_id"]
    )
    return yes_responses.groupBy("member_id", "group_id").agg(
        F.max("city").alias("city")
    )


def recommend_groups(
    links: DataFrame, top: int = 5, n_iterations: int = 2
) -> DataFrame:
    """Return each member's ``top`` highest-scoring groups that they have no link to; ``place`` 1 is best.

    A group's score is its share of its community's links times the share of the member's links in
    that community, or its down-weighted overall popularity if that is higher. For a member with ``k``
    links in a ranking, the best new groups are among its first ``top + k``, so fetching only those is exact.
    """
    links = materialize(links)
    communities = _detect_communities(links, n_iterations)
    labeled_links = lookup_join(
        links, communities.select("group_id", "scene"), ["group_id"]
    )
    link_counts = materialize(
        _explode_ranking_scopes(labeled_links)
        .groupBy("member_id", "ranking")
        .agg(F.count("*").alias("n_links"))
    )
    member_totals = link_counts.filter(F.col("ranking.overall")).select(
        "member_id", F.col("n_links").alias("n_all_links")
    )
    weight = F.when(F.col("ranking.overall"), _OUTSIDE_COMMUNITY_WEIGHT).otherwise(
        F.col("n_links") / F.col("n_all_links")
    )
    rank_ranges = lookup_join(link_counts, member_totals, ["member_id"]).select(
        "member_id",
        "ranking",
        weight.alias("weight"),
        F.lit(0).cast("long").alias("first"),
        (F.col("n_links") + top - 1).alias("last"),
    )
    candidates = (
        lookup_join(
            explode_range(rank_ranges, "first", "last", "rank"),
            _rank_groups_by_popularity(communities),
            ["ranking", "rank"],
            "inner",
        )
        .groupBy("member_id", "group_id")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
        .join(links, ["member_id", "group_id"], "left_anti")
    )
    score_rank = F.row_number().over(
        Window.partitionBy("member_id").orderBy(F.desc("score"), "group_id")
    )
    return candidates.select("member_id", score_rank.alias("place"), "group_id").filter(
        F.col("place") <= top
    )


def _detect_communities(links: DataFrame, n_iterations: int) -> DataFrame:
    """Return each group's community label (``scene``) and ``n_members``, using label propagation.

    Every group starts with its own label. In each iteration, a member takes the most frequent label among
    their groups in a city, then a group takes the most frequent among its members. Members with one group
    in that city would only reinforce its label, so they matter only for groups with no other members.
    """
    city_links = links.fillna("", ["city"])
    labeled_links = city_links.withColumn("scene", F.col("group_id"))
    for _ in range(n_iterations):
        member_labels = materialize(
            _select_majority_community(
                labeled_links.withColumn("votes", F.lit(1)), ["member_id", "city"]
            )
        )
        votes = lookup_join(
            city_links, member_labels, ["member_id", "city"]
        ).withColumn("votes", (F.col("n_rows") > 1).cast("int"))
        group_labels = materialize(_select_majority_community(votes, ["group_id"]))
        labeled_links = lookup_join(
            city_links, group_labels.drop("n_rows"), ["group_id"]
        )
    return group_labels.withColumnRenamed("n_rows", "n_members")


def _select_majority_community(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    vote_counts = votes.groupBy(*keys, "scene").agg(
        F.sum("votes").alias("votes"), F.count("*").alias("n_rows")
    )
    majority_label = F.min_by("scene", F.struct(-F.col("votes"), "scene"))
    return vote_counts.groupBy(*keys).agg(
        majority_label.alias("scene"), F.sum("n_rows").alias("n_rows")
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its community's ``ranking`` and once for the overall ranking."""
    community_scope = F.struct(F.lit(False).alias("overall"), F.col("scene"))
    overall_scope = F.struct(
        F.lit(True).alias("overall"), F.lit(0).cast("long").alias("scene")
    )
    return df.withColumn("ranking", F.explode(F.array(community_scope, overall_scope)))


def _rank_groups_by_popularity(communities: DataFrame) -> DataFrame:
    """Return each group's zero-based ``rank`` by descending popularity and ``share`` of links, per ranking."""
    ranked = with_running_aggregates(
        _explode_ranking_scopes(communities).withColumn(
            "obscurity", -F.col("n_members")
        ),
        ["ranking"],
        ["obscurity", "group_id"],
        rank=count_before(),
        above=sum_before("n_members"),
        below=sum_after("n_members"),
    )
    share = F.col("n_members") / (F.col("above") + F.col("n_members") + F.col("below"))
    return materialize(
        ranked.select("ranking", "rank", "group_id", share.alias("share"))
    )
