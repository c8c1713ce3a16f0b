"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected components in MapReduce and beyond", 2014. Each step needs
only the minimum of a node's neighbourhood, which is aggregated map-side and joined back with hot nodes
salted. Adjacency lists are therefore never collected, even for the hub of a giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.spread import lookup_join
from feedwright.session import get_broadcast_threshold
from feedwright.storage import materialize

_BYTES_PER_NODE = 32


def find_star_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for every non-root node, where the parent is its component's smallest node.

    ``edges`` must have two ``BIGINT`` columns and is read several times. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. A single aggregation serves both the step and the convergence
    check, and steps that would not change any edge are skipped.
    """
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    is_large = False
    while True:
        nodes = materialize(_summarise_neighbourhoods(edges))
        n_parents, n_forks = nodes.agg(
            F.count_if("is_parent"), F.count_if("is_fork")
        ).first()
        if not n_parents and not n_forks:
            return nodes.select("node", F.col("smallest").alias("parent"))
        is_large = n_parents > 0 and (not is_large or n_forks == 0)
        edges = materialize(
            _large_star(edges, nodes, n_parents)
            if is_large
            else _small_star(edges, nodes, n_forks)
        )


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour of each node that has a smaller neighbour.

    ``is_fork`` flags nodes with multiple smaller neighbours, and ``is_parent`` flags nodes with a larger one.
    """
    parent_marker = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints = edges.select(
        F.inline(F.array(F.struct("node", "parent"), parent_marker))
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("smallest"),
        (F.min("parent") < F.max("parent")).alias("is_fork"),
        F.bool_or(F.isnull("parent")).alias("is_parent"),
    )
    return nodes.dropna(subset="smallest")


def _large_star(edges: DataFrame, nodes: DataFrame, n_parents: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = _join_min_neighbour(edges, "parent", nodes.filter("is_parent"), n_parents)
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, nodes: DataFrame, n_forks: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = _join_min_neighbour(edges, "node", nodes.filter("is_fork"), n_forks)
    node = F.when(F.col("parent") > F.col("smallest"), F.col("parent")).otherwise(
        F.col("node")
    )
    return joined.select(
        node.alias("node"), F.coalesce("smallest", "parent").alias("parent")
    )


def _join_min_neighbour(
    edges: DataFrame, join_key: str, nodes: DataFrame, n_nodes: int
) -> DataFrame:
    """Left join ``smallest`` from ``nodes`` on ``join_key``, broadcasting if ``n_nodes`` is small enough."""
    lookup = nodes.select(F.col("node").alias(join_key), "smallest")
    if n_nodes * _BYTES_PER_NODE <= get_broadcast_threshold(edges.sparkSession):
        return edges.join(F.broadcast(lookup), join_key, "left")
    return lookup_join(edges, lookup, [join_key])
