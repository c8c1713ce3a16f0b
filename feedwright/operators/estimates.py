"""Single-pass approximate aggregations over parsed RSVPs, using mergeable sketches.

Only bounded-size sketches are shuffled, so a high-volume feed or country does not cause
task skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import utc_date


def estimate_distinct_members(rsvps: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct members per ``country`` and ``day``, plus a per-country total with a null day.

    Each output row is a union of daily theta sketches. A union retains exactly the ``2**precision_bits``
    smallest member hashes, so the estimate is unaffected by duplicates, row order or partitioning.
    With 14 bits it is exact up to 16,384 members, and has a standard error of 0.8 percent above
    that.
    """
    daily_sketches = (
        rsvps.filter(F.col("member_id").isNotNull())
        .groupBy("country", utc_date("modified_at").alias("day"))
        .agg(F.theta_sketch_agg("member_id", precision_bits).alias("sketch"))
    )
    country, day = F.col("country"), F.col("day")
    return daily_sketches.groupingSets([[country, day], [country]], country, day).agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", precision_bits)).alias(
            "n_members"
        )
    )


def estimate_delivery_delay(rsvps: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate per-feed quantiles of the delay from ``modified_at`` to ``received_at``, in milliseconds.

    A quantile's rank is off by at most ``rank_error`` of the feed's rows. The count and maximum are exact.
    """
    delay_ms = F.unix_millis("received_at") - F.unix_millis("modified_at")
    percents = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay_ms, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        rsvps.filter(F.col("received_at").isNotNull())
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_delays"),
            *(
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percents)
            ),
            F.max(delay_ms).alias("max_ms"),
        )
    )


def estimate_frequent_groups(
    rsvps: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Return the groups with at least ``min_share`` of a feed's RSVP lines, with estimated counts.

    A frequent-items sketch that tracks ``k`` groups is off by at most ``3.5 / k`` of the feed's lines. It
    is sized for an error of half the ``tolerance``, and the threshold is set that far below ``min_share``.
    This guarantees no false negatives, and no false positives more than ``tolerance`` below ``min_share``.
    """
    max_error = tolerance / 2
    threshold = min_share - max_error
    max_candidates = math.ceil(1 / (threshold - max_error))
    max_items_tracked = max(math.ceil(3.5 / max_error), max_candidates)
    top_k = F.call_function(
        "approx_top_k",
        F.col("group_id"),
        F.lit(max_candidates),
        F.lit(max_items_tracked),
    )
    return (
        rsvps.filter(F.col("group_id").isNotNull())
        .groupBy("feed")
        .agg(top_k.alias("frequent"), F.count("*").alias("n_feed"))
        .select("feed", F.inline("frequent").alias("group_id", "n_lines"), "n_feed")
        .filter(F.col("n_lines") >= threshold * F.col("n_feed"))
    )
