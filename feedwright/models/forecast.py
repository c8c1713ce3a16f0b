"""Forecast hourly line counts per feed for capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.clock import HOUR_SECONDS, period_index
from feedwright.storage import materialize

HOURS_PER_DAY = 24


def count_lines_by_hour(lines: DataFrame) -> DataFrame:
    """Count deduplicated lines as ``n_lines`` per ``feed``, UTC ``day`` (since the epoch) and ``hour``."""
    epoch_hour = period_index("received_at", HOUR_SECONDS)
    return (
        lines.filter(F.col("received_at").isNotNull())
        .select("line_id", "feed", "received_at")
        .distinct()
        .groupBy(
            "feed",
            F.floor(epoch_hour / HOURS_PER_DAY).alias("day"),
            F.pmod(epoch_hour, HOURS_PER_DAY).alias("hour"),
        )
        .agg(F.count("*").alias("n_lines"))
    )


def forecast_day(
    hourly_counts: DataFrame, day: int, half_life_days: float = 7.0
) -> DataFrame:
    """Forecast each feed's 24 hours of ``day`` from the ``count_lines_by_hour`` output for earlier days.

    A forecast is the feed's daily volume times the hour's share of a day. The volume is an
    exponentially weighted mean, so it adapts to feeds that start or stop. The shares are pooled over
    all feeds, since most have too few lines to estimate their own daily seasonality.
    """
    history = hourly_counts.filter(F.col("day") < day)
    hourly_totals = (
        history.groupBy("hour")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("day").alias("first_day"))
        .collect()
    )
    shares = _smooth_hourly_shares(
        {row["hour"]: row["n_lines"] for row in hourly_totals}
    )
    n_days = day - min((row["first_day"] for row in hourly_totals), default=day - 1)
    decay = 0.5 ** (1 / half_life_days)
    weight = (
        F.pow(F.lit(decay), day - 1 - F.col("day")) * (1 - decay) / (1 - decay**n_days)
    )
    volumes = history.groupBy("feed").agg(
        F.sum(weight * F.col("n_lines")).alias("volume")
    )
    return volumes.select(
        "feed", "volume", F.posexplode(F.lit(shares)).alias("hour", "share")
    ).select(
        "feed",
        _to_hour_timestamp(F.lit(day), F.col("hour")).alias("hour_start"),
        (F.col("volume") * F.col("share")).alias("forecast"),
    )


def backtest_last_day(lines: DataFrame) -> DataFrame:
    """Hold out the last day with data and return its forecast joined with the ``actual`` counts."""
    hourly_counts = materialize(count_lines_by_hour(lines))
    last_day = hourly_counts.agg(F.max("day")).first()[0] or 0
    actuals = hourly_counts.filter(F.col("day") == last_day).select(
        "feed",
        _to_hour_timestamp(F.col("day"), F.col("hour")).alias("hour_start"),
        F.col("n_lines").alias("actual"),
    )
    with_actuals = forecast_day(hourly_counts, last_day).join(
        actuals, ["feed", "hour_start"], "left"
    )
    return with_actuals.fillna(0, ["actual"]).select(
        "feed", "hour_start", "actual", "forecast"
    )


def _smooth_hourly_shares(lines_by_hour: dict[int, int]) -> list[float]:
    """Return each hour's share of the day, smoothed over adjacent hours to dampen one-off bursts."""
    smoothed = [
        sum(
            weight * lines_by_hour.get((hour + offset) % HOURS_PER_DAY, 0)
            for offset, weight in ((-1, 1), (0, 2), (1, 1))
        )
        for hour in range(HOURS_PER_DAY)
    ]
    return [count / (sum(smoothed) or 1) for count in smoothed]


def _to_hour_timestamp(day: Column, hour: Column) -> Column:
    return F.timestamp_seconds((day.cast("long") * HOURS_PER_DAY + hour) * HOUR_SECONDS)
