"""Compute how far a feed can be replayed by chaining batches that each start where the previous one ended.

Offsets are the nodes of a DAG and batches are its edges, which always point to a higher offset.
Traversing it with joins would take one Spark job per edge of the longest chain. Instead, a large feed
is partitioned into blocks, and each block is contracted to shortcut edges between its boundary offsets
(those shared with other blocks). Adjacent blocks are then merged, so the feed fits in one block after
a logarithmic number of passes. If too many edges cross blocks for contraction to help, chains span few
blocks, and distances are propagated between them iteratively. No task holds more than one block of a feed.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.offsets import coalesce_position
from feedwright.operators.scan import count_before, with_running_aggregates
from feedwright.operators.spread import lookup_join
from feedwright.session import register_modules_by_value
from feedwright.storage import materialize

register_modules_by_value(__name__)

Edge = tuple[int, int, int]
AdjacencyList = dict[int, list[tuple[int, int]]]

_LINKS = "feed STRING, start BIGINT, end BIGINT, hops BIGINT"
_REACH = "feed STRING, reach_seq BIGINT, n_batches BIGINT"
_DISTANCES = "feed STRING, start BIGINT, distance BIGINT"
_MAX_STEPS_PER_LINK = 16
_MAX_SWEPT_ENTRIES = 512
_MAX_WIDENING = 64
_MAX_WIDENED_LINKS = 1 << 19


def compute_chain_reach(batches: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Return the highest offset reachable from each feed's lowest start offset.

    ``n_batches`` is the length of the shortest chain to ``reach_seq``, and ``complete`` is true if
    no batch ends above it. ``block_size`` is the number of edges that one task processes at a time.
    Blocks that are too small to contract are enlarged, up to 64 times and half a million edges.
    """
    valid_ranges = batches.select(
        "feed",
        coalesce_position("start_seq").alias("start"),
        F.col("end_seq").alias("end"),
    ).where(F.col("end") > F.col("start"))
    edges = materialize(
        valid_ranges.distinct().withColumn("hops", F.lit(1).cast("long"))
    )
    offset_bounds = edges.groupBy("feed").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    reach_by_feed = _compute_reach_recursively(
        edges, block_size, widest=min(_MAX_WIDENING * block_size, _MAX_WIDENED_LINKS)
    )
    return offset_bounds.join(reach_by_feed, "feed").select(
        "feed",
        "first_start",
        "reach_seq",
        "n_batches",
        (F.col("reach_seq") == F.col("last_end")).alias("complete"),
    )


def _compute_reach_recursively(
    edges: DataFrame, block_size: int, prev_n_edges: float = math.inf, widest: int = 0
) -> DataFrame:
    """Traverse the feeds that fit in one block. Contract the others while each pass halves their edge count."""
    large_feeds = materialize(
        edges.groupBy("feed").count().where(F.col("count") > block_size)
    )
    n_edges = large_feeds.agg(F.sum("count")).first()[0]
    if n_edges is None:
        return (
            edges.repartition("feed")
            .sortWithinPartitions("feed", "start")
            .mapInPandas(_follow_feeds, _REACH)
        )
    large_feed_edges, small_feed_edges = (
        lookup_join(edges, large_feeds, ["feed"], how)
        for how in ("left_semi", "left_anti")
    )
    if n_edges > prev_n_edges / 2:
        return _compute_reach_recursively(small_feed_edges, block_size).unionByName(
            _relax_blocks(large_feed_edges, block_size)
        )
    blocks = _cut_into_blocks(large_feed_edges, block_size)
    if (
        block_size < widest
        and block_size
        < (required_size := _count_max_boundary_offsets(blocks) ** 2)
        <= widest
    ):
        return _compute_reach_recursively(edges, required_size)
    shortcuts = blocks.groupBy("feed", "block").applyInPandas(
        _compute_block_shortcuts, _LINKS
    )
    contracted = materialize(
        shortcuts.groupBy("feed", "start", "end").agg(F.min("hops").alias("hops"))
    )
    return _compute_reach_recursively(small_feed_edges, block_size).unionByName(
        _compute_reach_recursively(contracted, block_size, n_edges)
    )


def _count_max_boundary_offsets(blocks: DataFrame) -> int:
    """Return the maximum number of boundary offsets in any block.

    Half of them are entries and half exits, so a block with ``n`` has about ``n**2 / 4`` shortcuts.
    """
    boundary_endpoints = F.array(
        *(F.when(F.col(f"{side}_shared"), F.col(side)) for side in ("start", "end"))
    )
    offsets_by_block = blocks.select(
        "feed", "block", F.explode(boundary_endpoints).alias("offset")
    ).groupBy("feed", "block")
    return (
        offsets_by_block.agg(F.count_distinct("offset").alias("n_shared"))
        .agg(F.max("n_shared"))
        .first()[0]
    )


def _relax_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Run Bellman-Ford across blocks. Each iteration relaxes only the blocks with an improved distance."""
    indexed = with_running_aggregates(
        edges, ["feed"], ["start", "end"], place=count_before()
    )
    blocks = materialize(
        indexed.withColumn("block", F.floor(F.col("place") / block_size))
    )
    distances = frontier = materialize(
        blocks.groupBy("feed").agg(
            F.min("start").alias("start"), F.lit(0).alias("distance")
        )
    )
    while not frontier.isEmpty():
        with_distances = materialize(lookup_join(blocks, frontier, ["feed", "start"]))
        active_blocks = (
            with_distances.dropna(subset="distance").select("feed", "block").distinct()
        )
        edges_by_block = lookup_join(
            with_distances, active_blocks, ["feed", "block"], "left_semi"
        ).groupBy("feed", "block")
        candidates = edges_by_block.applyInPandas(
            _compute_block_distances, _DISTANCES
        ).withColumn("is_new", F.lit(True))
        distances_by_offset = (
            distances.withColumn("is_new", F.lit(False))
            .unionByName(candidates)
            .groupBy("feed", "start")
        )
        merged = materialize(
            distances_by_offset.agg(
                F.min(F.struct("distance", "is_new")).alias("best")
            ).select("*", "best.*")
        )
        distances, frontier = (
            df.select("feed", "start", "distance")
            for df in (merged, merged.where("is_new"))
        )
    return distances.groupBy("feed").agg(
        F.max("start").alias("reach_seq"),
        F.max_by("distance", "start").alias("n_batches"),
    )


def _compute_block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum hop count to each offset reachable from the block's offsets with a known ``distance``."""
    block, sources = block.sort_values("start"), block.dropna(subset="distance")
    distances = dict(
        zip(sources["start"].tolist(), sources["distance"].astype("int64").tolist())
    )
    for start, end, hops in zip(
        block["start"].tolist(), block["end"].tolist(), block["hops"].tolist()
    ):
        if start in distances:
            distances[end] = min(distances.get(end, math.inf), distances[start] + hops)
    return pd.DataFrame(
        {
            "feed": block["feed"].iat[0],
            "start": list(distances),
            "distance": list(distances.values()),
        }
    )


def _cut_into_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Assign each edge a ``block`` and flag whether its start and end are shared with another block.

    Replays from a feed's lowest offset are common, so those edges are assigned by their end offset.
    """
    roots = edges.groupBy("feed").agg(F.min("start").alias("root"))
    sort_key = F.when(F.col("start") == F.col("root"), F.col("end")).otherwise(
        F.col("start")
    )
    with_sort_key = lookup_join(edges, roots, ["feed"]).withColumn("near", sort_key)
    indexed = with_running_aggregates(
        with_sort_key, ["feed"], ["near", "start", "end"], place=count_before()
    )
    blocks = materialize(
        indexed.withColumn("block", F.floor(F.col("place") / block_size))
    )
    boundary_offsets = materialize(
        blocks.select(
            "feed", "block", F.explode(F.array("start", "end")).alias("offset")
        )
        .groupBy("feed", "offset")
        .agg((F.min("block") < F.max("block")).alias("shared"))
        .where("shared")
    )
    for side in ("start", "end"):
        flags = boundary_offsets.select(
            "feed", F.col("offset").alias(side), F.col("shared").alias(f"{side}_shared")
        )
        blocks = lookup_join(blocks, flags, ["feed", side]).fillna(
            False, [f"{side}_shared"]
        )
    return blocks


def _compute_block_shortcuts(block: pd.DataFrame) -> pd.DataFrame:
    """Return shortcut edges from each entry offset to the next boundary offsets and its highest reachable offset.

    Ascending offset order is a topological order, so a distance is final once all lower offsets are visited.
    If contraction would not reduce the edge count, the original edges are returned.
    """
    adjacency = defaultdict(list)
    for start, end, hops in zip(
        block["start"].tolist(), block["end"].tolist(), block["hops"].tolist()
    ):
        adjacency[start].append((end, hops))
    boundary_offsets = {
        *block["start"][block["start_shared"]].tolist(),
        *block["end"][block["end_shared"]].tolist(),
    }
    entries = sorted(
        (boundary_offsets | {int(block["root"].iat[0])}) & adjacency.keys()
    )
    shortcuts = _find_shortcuts_per_entry(
        entries, adjacency, boundary_offsets, _MAX_STEPS_PER_LINK * len(block)
    )
    if shortcuts is None and len(entries) <= _MAX_SWEPT_ENTRIES:
        shortcuts = list(
            islice(
                _find_shortcuts_vectorized(entries, adjacency, boundary_offsets),
                len(block),
            )
        )
    if shortcuts is None or len(shortcuts) >= len(block):
        return block[["feed", "start", "end", "hops"]]
    return pd.DataFrame(
        shortcuts, columns=["start", "end", "hops"], dtype="int64"
    ).assign(feed=block["feed"].iat[0])


def _find_shortcuts_per_entry(
    entries: list[int],
    adjacency: AdjacencyList,
    boundary_offsets: set[int],
    step_budget: int,
) -> list[Edge] | None:
    """Search from each entry separately, which is cheap if few edges overlap. Return None if over ``step_budget``."""
    shortcuts = []
    for entry in entries:
        distances, frontier = {entry: 0}, [entry]
        while frontier:
            offset = heapq.heappop(frontier)
            step_budget -= len(adjacency.get(offset, ()))
            if step_budget < 0:
                return None
            for end, hops in adjacency.get(offset, ()):
                if end not in distances and end not in boundary_offsets:
                    heapq.heappush(frontier, end)
                distances[end] = min(
                    distances.get(end, distances[offset] + hops),
                    distances[offset] + hops,
                )
        shortcuts += [
            (entry, end, distances[end])
            for end in (distances.keys() & boundary_offsets | {max(distances)})
            - {entry}
        ]
    return shortcuts


def _find_shortcuts_vectorized(
    entries: list[int], adjacency: AdjacencyList, boundary_offsets: set[int]
) -> Iterator[Edge]:
    """Yield shortcuts in one pass over the edges, tracking the distances from all entries as one vector."""
    sources = np.array(entries)
    inf_distances = np.full(len(entries), np.inf)
    furthest = sources.copy()
    hops_to_furthest = np.zeros(len(entries))
    pending_distances = {}
    for offset in sorted(
        adjacency.keys() | {end for edges in adjacency.values() for end, _ in edges}
    ):
        distances = pending_distances.pop(offset, inf_distances)
        is_reached = distances < np.inf
        furthest[is_reached], hops_to_furthest[is_reached] = (
            offset,
            distances[is_reached],
        )
        if offset in boundary_offsets or offset == entries[0]:
            yield from zip(
                sources[is_reached].tolist(),
                repeat(offset),
                map(int, distances[is_reached]),
            )
            distances = np.where(sources == offset, 0, np.inf)
        for end, hops in adjacency.get(offset, ()):
            pending_distances[end] = np.minimum(
                pending_distances.get(end, inf_distances), distances + hops
            )
    has_advanced = furthest > sources
    yield from zip(
        sources[has_advanced].tolist(),
        furthest[has_advanced].tolist(),
        map(int, hops_to_furthest[has_advanced]),
    )


def _follow_feeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Traverse each feed's edges from its lowest start offset. The input must be sorted by feed and start."""
    current_feed, distances = None, {}

    def get_reach_rows() -> list[tuple[str, int, int]]:
        return (
            [(current_feed, max(distances), distances[max(distances)])]
            if distances
            else []
        )

    for edges in frames:
        result_rows = []
        for feed, start, end, hops in zip(
            *(edges[column].tolist() for column in ("feed", "start", "end", "hops"))
        ):
            if feed != current_feed:
                result_rows += get_reach_rows()
                current_feed, distances = feed, {start: 0}
            if start in distances:
                distances[end] = min(
                    distances.get(end, distances[start] + hops), distances[start] + hops
                )
        yield pd.DataFrame(result_rows, columns=["feed", "reach_seq", "n_batches"])
    yield pd.DataFrame(get_reach_rows(), columns=["feed", "reach_seq", "n_batches"])
