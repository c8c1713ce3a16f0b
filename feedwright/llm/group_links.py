"""Find connected components under a pairwise predicate, within groups of any size.

Pairs are never materialized as rows. Each task flood-fills a bounded-size *tile*, testing one member against
all unvisited ones, so a tile of near duplicates takes a single step. A large group is split into partitions,
each of which is first compared with a few *hub* members of the group. The largest resulting component is the
*core*, whose members are not compared with each other again. Only the *residual* members outside the core are
then compared with all partitions, so no link is missed and near duplicates take linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import limit_arrow_batch_size
from feedwright.operators.spread import lookup_join
from feedwright.session import get_shuffle_partitions
from feedwright.storage import materialize

# Takes a tile's payloads and returns a predicate that tests one member against an array of others.
PairPredicateFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILE = ("group", "low", "high")
_MEMBER = ("group", "doc_id", "weight", "is_unfinished")
_MEMBERS_PER_HUB = 16


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: PairPredicateFactory,
    part_size: int,
) -> DataFrame:
    """Return ``(doc_id, root)`` edges with the same connectivity as the within-group pairs matching the predicate.

    ``members`` has distinct ``(group, doc_id, weight)`` rows with positive weights, and each partition has a total
    weight of about ``part_size``. ``payloads`` has one ``(doc_id, payload)`` row per member; the join is skipped
    if ``members`` already has a ``payload`` column. Both tables are scanned several times.
    """
    group_stats = members.groupBy("group").agg(
        F.sum("weight").alias("group_weight"), F.min("doc_id").alias("first_id")
    )
    sized_members = lookup_join(
        members, group_stats.filter(F.col("group_weight") > part_size), ["group"]
    )
    return link_within_sized_groups(sized_members, payloads, make_predicate, part_size)


def link_within_sized_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: PairPredicateFactory,
    part_size: int,
) -> DataFrame:
    """Like ``link_within_groups``, for members that already have ``group_weight`` and ``first_id`` columns.

    Both may be null for a single-partition group. ``members`` is scanned once.
    """
    n_parts = F.coalesce(_num_partitions(F.col("group_weight"), part_size), F.lit(1))
    components = _flood_tiles(
        _build_hub_tiles(members.withColumn("n_parts", n_parts)),
        payloads,
        make_predicate,
    )
    unfinished = components.filter("is_unfinished")
    cores = materialize(_find_core_components(unfinished, part_size))
    if not cores.isEmpty():
        tiles = _build_residual_tiles(
            lookup_join(unfinished, cores, ["group"], "inner")
        )
        components = components.unionAll(_flood_tiles(tiles, payloads, make_predicate))
    return components.filter(F.col("doc_id") != F.col("root")).select("doc_id", "root")


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per partition, replicating the group's hubs to each. A component with a hub has a hub as root.

    In a multi-partition group, each member is flagged ``is_unfinished`` only in the tile of its own partition.
    """
    n_parts, low = F.col("n_parts"), F.col("low")
    is_sampled = _partition_id(n_parts * _MEMBERS_PER_HUB) == 0
    is_hub = (n_parts > 1) & (is_sampled | (F.col("doc_id") == F.col("first_id")))
    part_ids = F.when(is_hub, F.sequence(F.lit(0), n_parts - 1)).otherwise(
        F.array(_partition_id(n_parts))
    )
    return members.withColumn("low", F.explode(part_ids)).withColumns(
        {
            "high": low,
            "side": F.col("doc_id"),
            "goes_first": is_hub,
            "is_unfinished": (n_parts > 1) & (low == _partition_id(n_parts)),
        }
    )


def _find_core_components(members: DataFrame, part_size: int) -> DataFrame:
    """For each group with residual members, return the ``core`` root and the core and residual partition counts."""
    component_weights = members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    cores = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "root")).root.alias("core"),
        _num_partitions(F.max("weight"), part_size).alias("n_core_parts"),
        _num_partitions(F.sum("weight") - F.max("weight"), part_size).alias(
            "n_stray_parts"
        ),
    )
    return cores.filter(F.col("n_stray_parts") > 0)


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each residual-residual and residual-core partition pair. Core partitions are numbered last."""
    n_residual_parts = F.col("n_stray_parts")
    n_core_parts = F.col("n_core_parts")
    is_residual = F.col("root") != F.col("core")
    part_id = F.when(is_residual, _partition_id(n_residual_parts)).otherwise(
        n_residual_parts + _partition_id(n_core_parts)
    )
    n_partners = n_residual_parts + F.when(is_residual, n_core_parts).otherwise(0)
    paired = members.withColumns(
        {"own": part_id, "partner": F.explode(F.sequence(F.lit(0), n_partners - 1))}
    )
    return paired.withColumns(
        {
            "low": F.least("own", "partner"),
            "high": F.greatest("own", "partner"),
            "side": F.when(F.col("own") == F.col("partner"), F.col("doc_id")).otherwise(
                F.col("own")
            ),
            "goes_first": is_residual,
            "is_unfinished": F.lit(False),
        }
    )


def _num_partitions(weight: Column, part_size: int) -> Column:
    return F.ceil(weight / part_size)


def _partition_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_parts)


def _flood_tiles(
    tiles: DataFrame, payloads: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    """Flood-fill each tile and return its unfinished or non-root members, with their ``root`` in that tile."""

    def flood_fill_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in _rebatch_by_tile(batches):
            ids = table["doc_id"].to_numpy()
            sides = table["side"].to_numpy()
            payload = table["payload"].combine_chunks()
            roots = np.arange(len(ids))
            for start, end in zip(offsets, offsets[1:]):
                if (sides[start:end] != sides[start]).any():
                    roots[start:end] = start + find_component_roots(
                        sides[start:end], make_predicate(payload[start:end])
                    )
            output_mask = (ids[roots] != ids) | table["is_unfinished"].to_numpy()
            yield from table.select(_MEMBER).append_column(
                "root", pa.array(ids[roots])
            ).filter(output_mask).to_batches()

    with_payloads = (
        tiles
        if "payload" in tiles.columns
        else tiles.join(payloads.hint("merge"), "doc_id")
    )
    sorted_tiles = (
        with_payloads.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE)
        .sortWithinPartitions(*_TILE, F.desc("goes_first"), "doc_id")
        .select(*_MEMBER, "low", "high", "side", "payload")
    )
    schema = tiles.select(*_MEMBER, F.col("doc_id").alias("root")).schema
    return materialize(
        limit_arrow_batch_size(sorted_tiles).mapInArrow(flood_fill_batches, schema)
    )


def find_component_roots(
    sides: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest index in each member's connected component. Members on the same side are not compared."""
    roots = np.arange(len(sides))
    unvisited = np.arange(len(sides))
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            member = frontier.pop()
            is_neighbor = sides[unvisited] != sides[member]
            if is_neighbor.any():
                is_neighbor[is_neighbor] = is_linked(member, unvisited[is_neighbor])
                roots[unvisited[is_neighbor]] = roots[member]
                frontier += unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
    return roots


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, and yield each table with its tile offsets."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        )
        keys = np.stack([table[name].to_numpy() for name in _TILE])
        offsets = np.concatenate(
            [[0], 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))]
        )
        if offsets[-1]:
            yield table[: offsets[-1]], offsets
        remainder = table[offsets[-1] :]
    if remainder:
        yield remainder, np.array([0, len(remainder)])
