"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With all sets sorted in one global order, two sufficiently similar sets share a shingle within short
prefixes. If the prefixes are extended by ``m - 1``, they share ``m`` (Wang, Li and Feng, "Can we beat
the prefix filtering?", 2012). Each document chooses its own ``m`` by estimated cost, and a pair is
verified only if its prefixes share at least the smaller of the two values.

Document pairs are never materialized as rows. Identical sets are deduplicated first. The rest are
grouped into *families* by a blocking key: a prefix shingle that near-duplicates usually share. Spark
joins families on their prefixes, and each candidate family pair is split into *tiles* of bounded size.
A task filters and verifies a tile with matrix operations and returns a spanning forest of its links
(pairs that meet the threshold).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.columns import unique_column_name, sanitize_text
from feedwright.llm.shingle_sets import (
    LEVEL_SHIFT,
    map_sorted_shingle_sets,
    summarise_shingle_sets,
)
from feedwright.operators.components import connected_components, find_component_roots
from feedwright.operators.spread import explode_range, lookup_join
from feedwright.storage import materialize

_PREFIXED_SETS = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "n_shingles",
                "n_copies",
                "family",
                "matches",
                "n_short",
            )
        ),
        ("prefix", pa.list_(pa.int64())),
        ("keys", pa.binary()),
    ]
)
_PREFIXED_SETS_DDL = (
    "doc_id BIGINT, n_shingles BIGINT, n_copies BIGINT, family BIGINT, matches BIGINT, n_short BIGINT, "
    "prefix ARRAY<BIGINT>, keys BINARY"
)
_LINKS = "doc_id BIGINT, root BIGINT, n_links BIGINT"
_KEYS_PER_PLACE = 1_024
_COLUMNS_AT_ONCE = 4_096
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: words per shingle, similarity threshold, maximum prefix matches, documents per tile side.

    A-Z are lower-cased. A text shorter than one shingle yields a single shingle; a null text or one
    without words yields none and is never linked. Shingles are compared by their 56-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    tile_side: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.max_matches, self.tile_side) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the other settings positive: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def jaccard_components(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of the similarity graph.

    Returns one row per integer id, with ``doc_id``, ``n_shingles``, ``n_rows`` and ``component_id``, the
    smallest id in the component.

    ``count_links`` adds ``n_links``, the number of other documents that meet the threshold. This requires
    verifying every tile of a large family. Otherwise, such a family is first compared with one of its own
    partitions, and documents connected in that pass are not compared again, which makes its cost linear.

    Duplicate rows count as one document, with the row count in ``n_rows``. An id whose texts have different
    shingle sets is never linked. Rows with a null id are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    summaries = materialize(summarise_shingle_sets(texts, join.shingle_words))
    is_comparable = (F.min("digest") == F.max("digest")) & (F.max("n_shingles") > 0)
    doc_digests = summaries.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.count("*").alias("n_rows"),
        F.when(is_comparable, F.min("digest")).alias("digest"),
    )
    doc_digests = materialize(doc_digests)
    distinct_sets = materialize(
        doc_digests.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_shingles").alias("n_shingles"),
            F.count("*").alias("n_copies"),
        )
    )

    def add_prefixes(batch: pa.Table, keys: list[np.ndarray]) -> pa.Table:
        return _choose_prefixes(batch, keys, join)

    sets = map_sorted_shingle_sets(
        texts,
        summaries,
        distinct_sets.drop("digest"),
        join.shingle_words,
        add_prefixes,
        _PREFIXED_SETS_DDL,
    )
    links = _find_links(materialize(sets), join, count_links)
    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    components_by_digest = (
        distinct_sets.join(roots, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    return lookup_join(doc_digests, components_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "n_rows",
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Texts without words and rows with a null id are retained. Among rows that share an id, the one whose
    text sorts first is kept. Up to a million affected ids are broadcast; beyond that, a shuffle join is used.
    """
    components = jaccard_components(docs, join, id_col=id_col, text_col=text_col)
    key_col = unique_column_name(docs, "id")
    is_representative = F.col("component_id") == F.col("doc_id")
    affected = materialize(
        components.filter(~is_representative | (F.col("n_rows") > 1)).select(
            F.col("doc_id").alias(key_col), is_representative.alias("stays")
        )
    )
    n_affected, n_duplicate_ids = affected.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    maybe_broadcast = (
        F.broadcast if n_affected <= _MAX_BROADCAST_IDS else lambda ids: ids
    )
    same_id = F.col(id_col) == F.col(key_col)
    unaffected = docs.join(
        maybe_broadcast(affected.select(key_col)), same_id, "left_anti"
    )
    if not n_duplicate_ids:
        return unaffected
    duplicate_rows = docs.join(
        maybe_broadcast(affected.filter("stays").select(key_col)), same_id, "left_semi"
    )
    deduplicated = duplicate_rows.groupBy(id_col).agg(
        F.min_by(F.struct("*"), sanitize_text(text_col)).alias(key_col)
    )
    return unaffected.unionAll(deduplicated.select(f"{key_col}.*"))


def choose_min_matches(
    levels: np.ndarray, base_prefix_len: int, n_shingles: int, max_matches: int
) -> int:
    """Return the required number of prefix matches that minimizes a set's estimated cost.

    The base prefix is the set's first ``base_prefix_len`` shared keys. Filtering costs one probe per
    other document under each prefix key. At most one in ``m`` probes yields a candidate with ``m``
    matches, and verifying a candidate costs roughly the size of the set. The prefix is therefore
    extended over rare shingles and stops before frequent ones.
    """
    filter_costs = np.cumsum(np.exp2(levels[: base_prefix_len + max_matches - 1]) - 1)[
        base_prefix_len - 1 :
    ]
    return 1 + int(
        np.argmin(filter_costs * (1 + n_shingles / np.arange(1, len(filter_costs) + 1)))
    )


def _choose_prefixes(
    docs: pa.Table, shared_keys: list[np.ndarray], join: JaccardJoin
) -> pa.Table:
    """Compute the prefix and family of each set that has enough shared shingles to reach the threshold."""
    numerator, denominator = join.ratio
    rows = []
    for doc, keys in zip(
        docs.select(["doc_id", "n_shingles", "n_copies"]).to_pylist(), shared_keys
    ):
        size = doc["n_shingles"]
        base_prefix_len = len(keys) - _ceil_div(numerator * size, denominator) + 1
        if base_prefix_len < 1:
            continue
        levels = (keys >> LEVEL_SHIFT).view(np.int64)
        min_matches = choose_min_matches(
            levels, base_prefix_len, size, join.max_matches
        )
        rows.append(
            doc
            | {
                "family": int(
                    keys[np.searchsorted(levels, levels[base_prefix_len - 1])]
                ),
                "matches": min_matches,
                # The smaller set of a pair must overlap by a larger fraction, so a shorter prefix suffices.
                "n_short": len(keys)
                - _ceil_div(2 * numerator * size, numerator + denominator)
                + min_matches,
                "prefix": keys[: base_prefix_len + min_matches - 1].view(np.int64),
                "keys": keys.tobytes(),
            }
        )
    return pa.Table.from_pylist(rows, _PREFIXED_SETS)


def _find_links(sets: DataFrame, join: JaccardJoin, count_links: bool) -> DataFrame:
    """Return one ``(doc_id, root, n_links)`` row per linked set per tile."""
    sets, parts = sets.withColumn(
        "settled", F.lit(None).cast("long")
    ), _count_family_partitions(sets, join)
    if count_links or parts.isEmpty():
        return _verify(
            sets,
            parts,
            _build_tiles(_find_candidate_family_pairs(sets, join), parts),
            join,
        )
    partitions = explode_range(
        parts.withColumns({"first": F.lit(0), "last": F.col("n_parts") - 1}),
        "first",
        "last",
        "part",
    )
    first_pass_tiles = partitions.select(
        _partition_key("family", F.lit(0)).alias("left"),
        _partition_key("family", "part").alias("right"),
    )
    first_pass_links = _verify(sets, parts, first_pass_tiles, join)
    roots = connected_components(first_pass_links.select("doc_id", "root"))
    known_components = roots.unionAll(roots.select("parent", "parent").distinct()).toDF(
        "doc_id", "settled"
    )
    regrouped = lookup_join(sets.drop("settled"), known_components, ["doc_id"])
    regrouped = regrouped.withColumn("family", F.xxhash64("family", "settled"))
    parts = _count_family_partitions(regrouped, join)
    return first_pass_links.unionAll(
        _verify(
            regrouped,
            parts,
            _build_tiles(_find_candidate_family_pairs(regrouped, join), parts),
            join,
        )
    )


def _count_family_partitions(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``n_parts`` for each family that exceeds one tile side. A large set counts as several small ones."""
    set_weight = F.greatest(F.octet_length("keys") / (8 * _KEYS_PER_PLACE), F.lit(1.0))
    parts = sets.groupBy("family").agg(
        F.ceil(F.sum(set_weight) / join.tile_side).alias("n_parts")
    )
    return materialize(parts.filter(F.col("n_parts") > 1))


def _find_candidate_family_pairs(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the family pairs whose prefixes share enough keys, excluding those already known to be connected.

    Set sizes are bucketed into bands wide enough that the larger set of a link is in the smaller one's band
    or the next. Hot keys, which many families share, are salted by the hashes of both families to limit skew.
    """
    band = F.floor(F.log("n_shingles") / math.log(1.001 / join.threshold))
    prefix_keys = materialize(
        sets.select(
            "*", band.alias("band"), F.posexplode("prefix").alias("place", "key")
        )
        .groupBy("key", "band", "family", "settled")
        .agg(
            F.min("matches").alias("matches"),
            F.bool_or(F.col("place") < F.col("n_short")).alias("is_short"),
            F.count("*").alias("n_sets"),
        )
    )
    hot_keys = (
        prefix_keys.groupBy("key")
        .agg(F.ceil(F.count("*") / join.tile_side).alias("n_parts"))
        .filter("n_parts > 1")
    )
    keys_with_parts = lookup_join(prefix_keys, hot_keys, ["key"]).fillna(1, ["n_parts"])

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.withColumn(f"{side}_part", F.pmod(F.xxhash64("family"), "n_parts"))
        return salted.withColumn(
            f"{other_side}_part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        ).alias(side)

    short_prefix_keys = keys_with_parts.filter("is_short").withColumn(
        "meets_in", F.explode(F.array("band", F.col("band") + 1))
    )
    small = salt_and_replicate(short_prefix_keys, "small", "large")
    large = salt_and_replicate(
        keys_with_parts.withColumn("meets_in", F.col("band")), "large", "small"
    )
    has_two_sets = F.expr(
        "small.family <> large.family OR small.band <> large.band OR large.n_sets > 1"
    )
    is_connected = F.coalesce(
        F.col("small.settled") == F.col("large.settled"), F.lit(False)
    )
    return (
        small.join(large.hint("merge"), ["key", "meets_in", "small_part", "large_part"])
        .filter(has_two_sets & ~is_connected)
        .groupBy(
            F.col("small.family").alias("one"), F.col("large.family").alias("other")
        )
        .agg(
            (F.count("*") >= F.min(F.least("small.matches", "large.matches"))).alias(
                "is_match"
            )
        )
        .filter("is_match")
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )


def _build_tiles(family_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    tiles = materialize(family_pairs)
    for side in ("left", "right"):
        tiles_with_parts = lookup_join(tiles, parts.toDF(side, "n_parts"), [side])
        part = F.explode(F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1))
        tiles = tiles_with_parts.withColumn(f"{side}_part", part).drop("n_parts")
    unique_tiles = tiles.filter(
        (F.col("left") != F.col("right")) | (F.col("left_part") <= F.col("right_part"))
    )
    return unique_tiles.select(
        _partition_key("left", "left_part").alias("left"),
        _partition_key("right", "right_part").alias("right"),
    )


def _partition_key(family: str, part: Column | str) -> Column:
    part = F.col(part) if isinstance(part, str) else part
    return F.struct(F.col(family).alias("family"), part.cast("long").alias("part"))


def _verify(
    sets: DataFrame, parts: DataFrame, tiles: DataFrame, join: JaccardJoin
) -> DataFrame:
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("n_parts", F.lit(1)))
    partitioned_sets = lookup_join(sets, parts, ["family"]).select(
        _partition_key("family", part).alias("cell"),
        *("doc_id", "n_shingles", "n_copies", "matches", "keys"),
        F.size("prefix").alias("n_prefix"),
    )
    tile_sides = tiles.withColumn(
        "cell", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tile_members = tile_sides.join(partitioned_sets, "cell").withColumns(
        {
            "is_left": F.col("cell") == F.col("left"),
            "is_right": F.col("cell") == F.col("right"),
        }
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, join)

    return materialize(
        tile_members.drop("cell")
        .groupBy("left", "right")
        .applyInArrow(join_tile, _LINKS)
    )


def _join_tile(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    numerator, denominator = join.ratio
    column_names = (
        "doc_id",
        "n_shingles",
        "n_copies",
        "matches",
        "n_prefix",
        "is_left",
        "is_right",
    )
    ids, sizes, n_copies, min_matches, prefix_lens, is_left, is_right = (
        tile[name].to_numpy() for name in column_names
    )
    keys = [np.frombuffer(value, np.uint64) for value in tile["keys"].to_pylist()]
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)

    prefix_overlaps = _intersection_sizes(
        [set_keys[:n] for set_keys, n in zip(keys, prefix_lens)], left, right
    )
    is_candidate = prefix_overlaps >= np.minimum.outer(
        min_matches[left], min_matches[right]
    )
    min_sizes = np.minimum.outer(sizes[left], sizes[right])
    max_sizes = np.maximum.outer(sizes[left], sizes[right])
    is_candidate &= denominator * min_sizes >= numerator * max_sizes
    if (is_left & is_right).any():
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    is_candidate = is_candidate[row_mask][:, column_mask]

    is_similar = (numerator + denominator) * _intersection_sizes(
        keys, left, right
    ) >= numerator * np.add.outer(sizes[left], sizes[right])
    src, dst = np.nonzero(is_candidate & is_similar)
    src, dst = left[src], right[dst]
    n_links = np.bincount(src, n_copies[dst], len(ids)) + np.bincount(
        dst, n_copies[src], len(ids)
    )
    is_linked = n_links > 0
    roots = ids[find_component_roots(src, dst, len(ids))]
    return pa.table(
        {
            "doc_id": ids[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked].astype(np.int64),
        }
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Self-pairs may be undercounted."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    set_indices = np.union1d(left, right)
    if not overlaps.size:
        return overlaps
    row = np.repeat(set_indices, [len(sets[index]) for index in set_indices])
    _, key_ids, n_sets = np.unique(
        np.concatenate([sets[index] for index in set_indices]),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = n_sets > 1
    row = row[is_shared[key_ids]]
    column = (np.cumsum(is_shared) - 1)[key_ids[is_shared[key_ids]]]
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_AT_ONCE):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, n_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _COLUMNS_AT_ONCE)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
