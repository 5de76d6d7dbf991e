"""Forecast next week's hourly event counts for every event type.

Weekly seasonality, trend and one-off spikes are estimated from overall traffic. Each type blends
the global profile, scaled to its volume, with its own profile, weighted by how consistent its past
weeks are. High-volume types thus keep their own profile, while rare ones shrink to the global one.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from eventlake.functions.columns import double_array, all_not_null, sum_or_zero
from eventlake.functions.times import (
    HOUR,
    WEEK,
    bucket_start,
    elapsed,
    timestamp_literal,
    to_micros,
    shift_timestamp,
)
from eventlake.sources.workspace import materialize

MAX_WEEKLY_CHANGE = 0.2

_WEEK_HOURS = WEEK // HOUR
# Fraction of past weekly growth that is expected to continue.
_TREND_DAMPING = 0.8
# A spike must exceed the upper quartile for its hour of day by this many interquartile ranges.
_OUTLIER_THRESHOLD_FACTOR = 3
# Counts up to this are only a session or two, so they are never spikes, however low the baseline.
_MIN_SPIKE_EVENTS = 30


@dataclass(frozen=True)
class SeasonalProfile:
    """Seasonality and adjustment factors shared by all event types."""

    # Share of weekly events in each hour of the week.
    shares: np.ndarray
    # Multiplier for each historical hour that removes spikes and scales it to next week's level.
    factors: np.ndarray


def hourly_counts(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count events per non-null type and `hour_start`, from `start` (inclusive) to `end` (exclusive)."""
    time = col("event_time")
    filtered = events.filter(
        all_not_null("event_type")
        & (time >= timestamp_literal(start))
        & (time < timestamp_literal(end))
    )
    by_hour = filtered.groupBy(
        "event_type", bucket_start(time, HOUR).alias("hour_start")
    )
    return by_hour.agg(F.count("*").alias("events"))


def forecast_week(
    events: DataFrame,
    start: datetime,
    weeks: int = 4,
    max_change: float | None = MAX_WEEKLY_CHANGE,
) -> DataFrame:
    """Forecast each type's events for the 168 hours from `start`, using only the preceding `weeks`.

    The weekly total stays within a fraction `max_change` of the previous week's, so that one outlier
    week is not mistaken for a trend. Raise it, or pass None, for traffic that really changes faster.
    """
    if weeks < 2:
        raise ValueError("telling rhythm from noise takes at least two weeks")
    history_start = start - weeks * WEEK
    hour_index = F.round(
        elapsed(timestamp_literal(history_start), "hour_start", HOUR)
    ).cast("int")
    history = materialize(
        hourly_counts(events, history_start, start).withColumn("hour", hour_index)
    )
    hourly_totals = np.zeros(weeks * _WEEK_HOURS)
    for past_hour, count in history.groupBy("hour").agg(F.sum("events")).collect():
        hourly_totals[past_hour] = count
    seasonality = fit_seasonal_profile(hourly_totals, max_change)

    adjusted = col("events") * double_array(seasonality.factors)[col("hour")]
    slot_stats = history.groupBy(
        "event_type", pmod("hour", _WEEK_HOURS).alias("slot")
    ).agg(
        (F.sum(adjusted) / weeks).alias("mean"),
        (F.sum(adjusted * adjusted) / weeks).alias("mean_square"),
    )
    mean = col("mean")
    share = double_array(seasonality.shares)[col("slot")]
    level = F.sum(mean)
    # Compute the squared distance between a type's profile and the global one, and the part of it
    # explained by week-to-week noise. Empty slots need no rows in these sums.
    sum_squared_shares = float(seasonality.shares @ seasonality.shares)
    distance = (
        F.sum(mean * mean)
        - 2 * level * F.sum(mean * share)
        + level * level * sum_squared_shares
    )
    noise = F.sum(col("mean_square") - mean * mean) / (weeks - 1)
    type_weight = least(greatest(1 - try_divide(noise, distance), lit(0.0)), lit(1.0))
    type_profiles = slot_stats.groupBy("event_type").agg(
        level.alias("level"),
        type_weight.alias("trust"),
        map_from_entries(collect_list(struct("slot", "mean"))).alias("profile"),
    )

    global_forecast = col("level") * share
    type_forecast = zeroifnull(col("profile")[col("slot")])
    hour_start = unix_micros(timestamp_literal(start)) + col("slot") * to_micros(HOUR)
    return type_profiles.withColumn(
        "slot", explode(sequence(lit(0), lit(_WEEK_HOURS - 1)))
    ).select(
        "event_type",
        timestamp_micros(hour_start).alias("hour_start"),
        F.round(
            global_forecast + col("trust") * (type_forecast - global_forecast), 6
        ).alias("forecast"),
    )


def fit_seasonal_profile(
    hourly_totals: np.ndarray, max_change: float | None = MAX_WEEKLY_CHANGE
) -> SeasonalProfile:
    """Fit a seasonal profile to hourly event totals covering a whole number of weeks."""
    if not hourly_totals.any():
        return SeasonalProfile(np.zeros(_WEEK_HOURS), np.zeros_like(hourly_totals))
    history = hourly_totals.reshape(-1, 7, 24)
    # A spike must be an outlier both for its hour of day and for the same hour in other weeks.
    q1, q3 = np.percentile(history, [25, 75], axis=(0, 1))
    baseline = np.median(history, axis=0)
    spike_threshold = np.maximum(
        q3 + _OUTLIER_THRESHOLD_FACTOR * (q3 - q1), 2 * baseline + history.mean()
    )
    cleaned = np.where(
        history > np.maximum(spike_threshold, _MIN_SPIKE_EVENTS), baseline, history
    )
    cleaned = cleaned if cleaned.any() else history

    weekly_totals = cleaned.sum(axis=(1, 2))
    # Extrapolate from the last week rather than a fitted line to avoid overshooting as growth slows.
    expected_total = max(
        0, weekly_totals[-1] + _TREND_DAMPING * np.median(np.diff(weekly_totals))
    )
    if max_change is not None:
        last_total = hourly_totals[-_WEEK_HOURS:].sum()
        expected_total = np.clip(
            expected_total, last_total * (1 - max_change), last_total * (1 + max_change)
        )

    # Redistribute the weight of empty weeks, such as those before a launch, to the other weeks.
    weekly_target = (
        expected_total * len(weekly_totals) / np.count_nonzero(weekly_totals)
    )
    scales = np.divide(
        weekly_target,
        weekly_totals,
        out=np.zeros_like(weekly_totals),
        where=weekly_totals > 0,
    )
    factors = (cleaned * scales[:, None, None]).ravel() / np.maximum(hourly_totals, 1)
    shares = np.outer(cleaned.sum(axis=(0, 2)), cleaned.sum(axis=(0, 1))).ravel()
    return SeasonalProfile(shares / shares.sum(), factors)


def backtest_week(events: DataFrame, start: datetime, weeks: int = 4) -> DataFrame:
    """Join the forecast for a past week with its `actual` counts and the `last_week` baseline."""
    is_previous_week = col("hour_start") < timestamp_literal(start)
    aligned_hour = when(
        is_previous_week, shift_timestamp("hour_start", WEEK)
    ).otherwise(col("hour_start"))
    observed = (
        hourly_counts(events, start - WEEK, start + WEEK)
        .groupBy("event_type", aligned_hour.alias("hour_start"))
        .agg(
            sum_or_zero(when(~is_previous_week, col("events"))).alias("actual"),
            sum_or_zero(when(is_previous_week, col("events"))).alias("last_week"),
        )
    )
    forecast = forecast_week(events, start, weeks)
    comparison = forecast.join(observed, ["event_type", "hour_start"], "left")
    return comparison.fillna({"actual": 0, "last_week": 0})
