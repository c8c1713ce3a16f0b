"""Distributed connected components for arbitrary graphs, without collecting a component in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.spread import lookup_join
from feedwright.session import register_modules_by_value
from feedwright.storage import materialize

register_modules_by_value(__name__)

_EDGES = "node BIGINT, parent BIGINT"
_EDGES_AT_ONCE = 1 << 21


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` for each non-root node, where the parent is its component's smallest node.

    ``edges`` has two ``BIGINT`` columns. Each iteration rewrites the edges while preserving connectivity:
    every task merges its local edges into stars, before and after a shuffle by node, and pointer
    jumping then redirects each edge to its grandparent. This halves path lengths in every iteration.
    Edges are never grouped by parent, so a giant component does not cause skew.
    """
    edges = edges.toDF("node", "parent")
    while True:
        edges = materialize(
            merge_components_per_partition(
                merge_components_per_partition(edges).repartition("node")
            )
        )
        if is_star_forest(edges):
            return edges
        parents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("grandparent")
        )
        with_grandparent = lookup_join(
            edges.withColumnRenamed("parent", "via"), parents, ["via"]
        )
        edges = with_grandparent.select(
            "node", F.coalesce("grandparent", "via").alias("parent")
        )


def merge_components_per_partition(edges: DataFrame) -> DataFrame:
    """Merge each partition's edges into stars, independently of the input row order.

    A task retried after executor loss must be deterministic: downstream tasks may read a mix of both
    attempts' output, and combining parts of two different forests can break connectivity.
    """
    return edges.sortWithinPartitions("node", "parent").mapInArrow(
        _merge_into_stars, _EDGES
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    root = np.arange(n_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no parent is also a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    n_as_child = F.count_if(F.col("is_parent") == 0)
    n_as_parent = F.count_if(F.col("is_parent") == 1)
    violation_flags = endpoints.groupBy("id").agg(
        (n_as_child + F.least(n_as_parent, F.lit(1)) > 1).alias("unsettled")
    )
    return not violation_flags.agg(F.bool_or("unsettled")).first()[0]


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer edges in bounded chunks and link each node to the smallest node connected to it within the chunk."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= _EDGES_AT_ONCE:
            yield _build_star_edges(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    ids, indexes = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    root = find_component_roots(*indexes.reshape(2, -1), len(ids))
    is_child = root != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_child], "parent": ids[root[is_child]]})
