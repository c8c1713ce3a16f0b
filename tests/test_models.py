"""Tests for model accuracy on holdout data and for data leakage from the holdout set."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedwright.models.cancellations import (
    EXAMPLE_FIELDS,
    build_cancellation_examples,
    train_and_score_holdout,
)
from feedwright.models.forecast import backtest_last_day
from feedwright.models.recommendations import recommend_groups
from feedwright.plans import predictions
from feedwright.plans.inputs import read_rsvps
from feedwright.plans.rsvps_sql import RSVPS
from tests.support import (
    timestamp_at,
    data_dir,
    collect_multiset,
    run_sql,
    read_table_rows,
    create_df,
)

SCALES = ["sf0.01", "sf0.1"]


def get_validated_forecast(spark, input_dir: str) -> pd.DataFrame:
    """Validate the forecast and return it with each feed's historical hourly mean as the ``flat`` baseline column."""
    lines = {
        (line["line_id"], line["feed"], line["received_at"])
        for line in read_table_rows(input_dir, "feed_lines")
    }
    hourly_counts = Counter(
        (feed, ts.replace(minute=0, second=0, microsecond=0))
        for _, feed, ts in lines
        if ts
    )
    first_day, last_day = (
        agg(hour for _, hour in hourly_counts).replace(hour=0) for agg in (min, max)
    )
    train_counts = Counter(
        feed for feed, hour in hourly_counts.elements() if hour < last_day
    )
    hours = [last_day + timedelta(hours=hour) for hour in range(24)]
    rows = collect_multiset(
        predictions.feed_volume_forecast(spark, input_dir)
    ).elements()
    result = pd.DataFrame(rows, columns=["feed", "hour", "actual", "forecast"])
    expected = Counter(
        (feed, hour, hourly_counts[feed, hour])
        for feed in train_counts
        for hour in hours
    )
    assert Counter(zip(result.feed, result.hour, result.actual)) == expected
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    return result.assign(
        flat=result.feed.map(train_counts)
        / ((last_day - first_day) / timedelta(hours=1))
    )


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_mean_baseline(spark, scale):
    result = get_validated_forecast(spark, data_dir(scale))
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (result.flat - result.actual) ** 2
    ).sum()
    totals = result.groupby("hour").sum(numeric_only=True)
    assert (totals.forecast - totals.actual).abs().mean() <= 0.8 * (
        totals.flat - totals.actual
    ).abs().mean()


def test_forecast_handles_edge_case_rows(spark, odd_dir):
    get_validated_forecast(spark, odd_dir)
    assert backtest_last_day(
        create_df(
            spark, "feed_lines", [(1, "f", timestamp_at(0), ""), (2, "f", None, "")]
        )
    ).isEmpty()


def test_holdout_day_does_not_leak_into_forecast(spark):
    history = [(i, "f", timestamp_at(i * 3_000), "") for i in range(50)]
    spike = [(100 + i, "f", timestamp_at(2 * 86_400 + i), "") for i in range(500)]
    normal_df, spike_df = (
        backtest_last_day(create_df(spark, "feed_lines", history + day))
        for day in (spike[:1], spike)
    )
    assert collect_multiset(normal_df.drop("actual")) == collect_multiset(
        spike_df.drop("actual")
    )


def get_validated_scores(spark, input_dir: str) -> pd.DataFrame:
    labels = run_sql(
        f"""WITH {RSVPS}
            SELECT rsvp_id, last(response ORDER BY modified_at, line_id) IS NOT DISTINCT FROM 'no' FROM rsvps
            WHERE rsvp_id % 5 = 0 GROUP BY rsvp_id HAVING first(response ORDER BY modified_at, line_id) = 'yes'""",
        input_dir,
    )
    scores = predictions.rsvp_cancel_model(spark, input_dir).toPandas()
    assert Counter(zip(scores.rsvp_id, scores.cancelled)) == Counter(
        zip(*labels.to_pydict().values())
    )
    assert scores.score.between(0, 1).all()
    return scores


@pytest.mark.parametrize("scale", SCALES)
def test_cancellation_scores_meet_auc_and_calibration_thresholds(spark, scale):
    scores = get_validated_scores(spark, data_dir(scale))
    n_positive = scores.cancelled.sum()
    n_negative = (~scores.cancelled).sum()
    concordant_pairs = (
        scores.score.rank()[scores.cancelled].sum() - n_positive * (n_positive + 1) / 2
    )
    area_under_roc = concordant_pairs / (n_positive * n_negative)
    assert area_under_roc >= 0.6
    assert abs(scores.score.mean() - scores.cancelled.mean()) <= 0.05


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir):
    get_validated_scores(spark, odd_dir)
    examples = build_cancellation_examples(read_rsvps(spark, odd_dir, *EXAMPLE_FIELDS))
    is_holdout = F.col("rsvp_id") % 5 == 0
    flipped = examples.withColumn("cancelled", F.col("cancelled") != is_holdout)
    original_scores, flipped_scores = (
        dict(train_and_score_holdout(df, is_holdout).drop("cancelled").collect())
        for df in (examples, flipped)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


def test_empty_training_set_yields_default_scores(spark, odd_dir):
    scores = train_and_score_holdout(
        build_cancellation_examples(read_rsvps(spark, odd_dir, *EXAMPLE_FIELDS)),
        F.lit(True),
    )
    assert set(collect_multiset(scores.select("score"))) == {(0.5,)}


def validate_recommendations(
    recommendations, known_groups: dict[int, set[int]]
) -> dict[int, set[int]]:
    all_groups = set().union(*known_groups.values())
    ranks = defaultdict(list)
    recommended = defaultdict(set)
    for member, rank, group in recommendations.collect():
        ranks[member].append(rank)
        recommended[member].add(group)
    assert set(recommended) <= set(known_groups)
    for member, groups in known_groups.items():
        assert recommended[member] <= all_groups - groups
        assert len(recommended[member]) == min(5, len(all_groups - groups))
        assert sorted(ranks[member]) == list(range(1, len(recommended[member]) + 1))
    return recommended


def get_groups_by_member(input_dir: str, condition: str) -> dict[int, set[int]]:
    member_groups = run_sql(
        f"""WITH {RSVPS} SELECT member_id, list(group_id) FROM rsvps
            WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL AND {condition} GROUP BY 1""",
        input_dir,
    )
    return {
        member: set(groups)
        for member, groups in zip(*member_groups.to_pydict().values())
    }


@pytest.mark.parametrize("scale", SCALES)
def test_recommendation_hit_rate_is_at_least_twice_the_popularity_baseline(
    spark, scale
):
    input_dir = data_dir(scale)
    cutoff = f"TIMESTAMPTZ '{predictions.RECOMMEND_AS_OF}'"
    train, holdout = (
        get_groups_by_member(input_dir, f"modified_at {op} {cutoff}")
        for op in ("<", ">=")
    )
    recommended = validate_recommendations(
        predictions.group_recommendations(spark, input_dir), train
    )
    popularity = Counter(group for groups in train.values() for group in groups)
    ranking = sorted(popularity, key=lambda group: (-popularity[group], group))
    hits = baseline_hits = 0
    for member in train.keys() & holdout.keys():
        baseline = [
            group
            for group in ranking[: 5 + len(train[member])]
            if group not in train[member]
        ][:5]
        hits += bool(holdout[member] & recommended[member])
        baseline_hits += bool(holdout[member] & set(baseline))
    assert hits >= 2 * baseline_hits


def test_members_in_nearly_every_group_are_recommended_the_remaining_groups(
    spark, as_if_large
):
    known_groups = {1: set(range(40)), 2: set(range(2, 40)), 3: {0}, 4: {38, 39}}
    interactions = [
        (member, group, [None, "a", "b"][group % 3])
        for member, groups in known_groups.items()
        for group in groups
    ]
    recommendations = recommend_groups(
        create_df(spark, "member_id BIGINT, group_id BIGINT, city STRING", interactions)
    )
    validate_recommendations(recommendations, known_groups)
