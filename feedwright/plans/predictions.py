"""Queries that train a model on part of the data and make predictions for the rest."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.models.cancellations import (
    EXAMPLE_FIELDS,
    build_cancellation_examples,
    train_and_score_holdout,
)
from feedwright.models.forecast import backtest_last_day
from feedwright.models.recommendations import build_member_group_links, recommend_groups
from feedwright.plans.inputs import read_rsvps
from feedwright.sources.tables import read_table

RECOMMEND_AS_OF = datetime(2024, 3, 18, tzinfo=UTC)


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly line counts per feed for the last day, training on the earlier days."""
    return backtest_last_day(read_table(spark, data_dir, "feed_lines"))


def rsvp_cancel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability for a 20% holdout of "yes" responses, training on the rest."""
    examples = build_cancellation_examples(read_rsvps(spark, data_dir, *EXAMPLE_FIELDS))
    return train_and_score_holdout(examples, held_out=F.col("rsvp_id") % 5 == 0)


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new groups per member, training on the responses before ``RECOMMEND_AS_OF``."""
    rsvps = read_rsvps(spark, data_dir, "response", "member_id", "group_id", "city")
    train_df = rsvps.filter(F.col("modified_at") < F.lit(RECOMMEND_AS_OF))
    return recommend_groups(build_member_group_links(train_df), top=5)
