"""Pairwise feed overlap, for detecting mirrored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.spread import lookup_join
from feedwright.session import get_shuffle_partitions
from feedwright.storage import materialize

_VERSION_KEY = ["rsvp_id", "modified_at"]


def compute_feed_overlap(rsvps: DataFrame, tile_size: int = 512) -> DataFrame:
    """Compute the shared RSVP version count and Jaccard similarity for each pair of overlapping feeds.

    Mirrored feeds share millions of versions, so pairs are not generated per version. Versions are first
    grouped by their set of feeds, and pairs are generated once per set, weighted by its version count.
    Every generated pair contributes to an output row.
    """
    feed_versions = materialize(rsvps.select("feed", *_VERSION_KEY).distinct())
    shared_counts = (
        _generate_feed_pairs(_get_distinct_feed_sets(feed_versions), tile_size)
        .groupBy("feed_a", "feed_b")
        .agg(F.sum("n_versions").alias("n_shared"))
    )
    pairs = materialize(shared_counts)
    feed_counts = materialize(feed_versions.groupBy("feed").count())
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            feed_counts.toDF(f"feed_{side}", f"n_{side}"),
            [f"feed_{side}"],
            "inner",
        )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(
        "feed_a", "feed_b", "n_shared", "n_a", "n_b", jaccard.alias("jaccard")
    )


def _get_distinct_feed_sets(feed_versions: DataFrame) -> DataFrame:
    """Return the feeds of one representative version for each distinct set of two or more feeds.

    A set is identified by its size and an order-independent 128-bit hash, so its members never
    have to be collected into a single row.
    """
    hash_columns = [
        F.bit_xor(F.xxhash64(F.lit(seed), "feed")).alias(f"digest_{seed}")
        for seed in (0, 1)
    ]
    representatives = (
        feed_versions.groupBy(*_VERSION_KEY)
        .agg(F.count("*").alias("n_feeds"), *hash_columns)
        .filter(F.col("n_feeds") > 1)
        .groupBy("n_feeds", "digest_0", "digest_1")
        .agg(
            F.min(F.struct(*_VERSION_KEY)).alias("example"),
            F.count("*").alias("n_versions"),
        )
        .select("example.*", "n_feeds", "n_versions")
    )
    return lookup_join(
        feed_versions, materialize(representatives), _VERSION_KEY, "inner"
    )


def _generate_feed_pairs(feed_sets: DataFrame, tile_size: int) -> DataFrame:
    """Pair the feeds of each set with a tiled self-join, which distributes large sets across tasks."""
    n_tiles = F.ceil(F.col("n_feeds") / tile_size)
    tiled = feed_sets.select(
        *_VERSION_KEY,
        "feed",
        "n_versions",
        F.pmod(F.xxhash64("feed"), n_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    join_keys = [*_VERSION_KEY, "row", "column"]
    n_partitions = get_shuffle_partitions(feed_sets.sparkSession)
    left = tiled.withColumnsRenamed({"feed": "feed_a", "own": "row", "other": "column"})
    right = tiled.withColumnsRenamed(
        {"feed": "feed_b", "own": "column", "other": "row"}
    ).drop("n_versions")
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right, join_keys)
        .filter(F.col("feed_a") < F.col("feed_b"))
    )
