"""Predict the probability that a yes RSVP is later cancelled."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import DAY_SECONDS
from feedwright.operators.rsvps import VERSION_ORDER, is_yes_response
from feedwright.operators.spread import lookup_join
from feedwright.storage import materialize

# RSVP fields required to build an example.
EXAMPLE_FIELDS = ("response", "event_at", "guests", "group_id", "venue_id", "lat")

# Smoothing: at this many examples, a group's own rate has the same weight as the overall rate.
_PRIOR_WEIGHT = 10
_MAX_LEAD_DAYS = 60


def build_cancellation_examples(rsvps: DataFrame) -> DataFrame:
    """Return the first version of each RSVP that began as a yes, labeled ``cancelled`` if its latest is a no."""
    version_order = F.struct(*VERSION_ORDER)
    is_online = (F.col("venue_id").isNull() & F.col("lat").isNull()).alias("online")
    version_fields = F.struct(
        "response", "modified_at", "event_at", "guests", "group_id", is_online
    )
    return (
        rsvps.groupBy("rsvp_id")
        .agg(
            F.min_by(version_fields, version_order).alias("first"),
            F.max_by("response", version_order).eqNullSafe("no").alias("cancelled"),
        )
        .select("rsvp_id", "first.*", "cancelled")
        .filter(is_yes_response())
    )


def train_and_score_holdout(examples: DataFrame, held_out: Column) -> DataFrame:
    """Train on the examples that are not ``held_out`` and return the rest with a ``score`` from 0 to 1.

    The model is a logistic regression on the response's lead time, whether it includes guests,
    whether the event is online, and the group's cancellation rate. Holdout labels never leak
    into any score.
    """
    examples = materialize(
        examples.withColumns(
            {"held_out": held_out, "label": F.col("cancelled").cast("double")}
        )
    )
    training = examples.filter(~F.col("held_out"))
    n_examples, n_cancelled = training.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    overall_rate = (n_cancelled + 1) / (n_examples + 2)
    if n_cancelled in (0, n_examples):
        return examples.filter("held_out").select(
            "rsvp_id", "cancelled", F.lit(overall_rate).alias("score")
        )

    group_stats = training.groupBy("group_id").agg(
        F.count("*").alias("n_seen"), F.sum("label").alias("n_withdrawn")
    )
    features = _build_features(overall_rate)
    with_features = lookup_join(examples, group_stats, ["group_id"]).withColumns(
        features
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        with_features
    )
    regression = LogisticRegression(regParam=1 / n_examples, tol=1e-4, maxIter=50)
    scored = regression.fit(vectors.filter(~F.col("held_out"))).transform(
        vectors.filter("held_out")
    )
    return scored.select(
        "rsvp_id", "cancelled", vector_to_array("probability")[1].alias("score")
    )


def _build_features(overall_rate: float) -> dict[str, Column]:
    """Build the feature columns. The group rate uses leave-one-out encoding to prevent target leakage."""
    in_group_stats = ~F.col("held_out") & F.col("n_seen").isNotNull()
    n_examples = F.coalesce("n_seen", F.lit(0)) - in_group_stats.cast("int")
    n_cancelled = F.coalesce("n_withdrawn", F.lit(0)) - F.when(
        in_group_stats, F.col("label")
    ).otherwise(0)
    group_rate = (n_cancelled + _PRIOR_WEIGHT * overall_rate) / (
        n_examples + _PRIOR_WEIGHT
    )
    lead_days = (
        F.unix_seconds("event_at") - F.unix_seconds("modified_at")
    ) / DAY_SECONDS
    return {
        "lead_days": F.least(F.greatest(lead_days, F.lit(0)), F.lit(_MAX_LEAD_DAYS)),
        "undated": F.col("event_at").isNull(),
        "brings_guests": F.coalesce(F.col("guests") > 0, F.lit(False)),
        "is_online": F.col("online"),
        "group_log_odds": F.log(group_rate / (1 - group_rate)),
    }
