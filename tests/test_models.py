"""Tests for model accuracy on held-out events and the absence of data leakage."""

import random
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventlake.functions.times import HOUR, WEEK, timestamp_literal
from eventlake.models.automation import compute_automation_scores
from eventlake.models.reach import (
    ConvergenceError,
    solve_absorption_probabilities,
    compute_reach_probability,
)
from eventlake.models.returning import predict_return_probability
from eventlake.models.segments import segment_users
from eventlake.models.traffic import backtest_week, forecast_week, fit_seasonal_profile
from eventlake.plans.predictions import HOLDOUT_START, predict_robot_users
from eventlake.sources.extracts import read_extract
from tests.building import DAY_ONE, bronze, event, rows
from tests.comparing import assert_same_rows


@pytest.fixture(params=["sf0.01", "sf0.1"])
def events(request, spark, data_root):
    return read_extract(spark, str(data_root / request.param), "bronze_events")


def exclude_holdout(events):
    return events.where(col("event_time") < timestamp_literal(HOLDOUT_START))


def make_session_events(user_id: str, event_types, gap_seconds=None) -> list[dict]:
    offsets = accumulate(gap_seconds or [1] * len(event_types))
    return [
        event(DAY_ONE + timedelta(seconds=s), event_type, user_id)
        for s, event_type in zip(offsets, event_types)
    ]


def roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(events):
    backtest = backtest_week(events, HOLDOUT_START).toArrow()
    forecast, actual, last_week = (
        backtest[name].to_numpy() for name in backtest.column_names[2:]
    )
    assert np.sum((forecast - actual) ** 2) < 0.7 * np.sum((last_week - actual) ** 2)
    assert forecast.sum() == pytest.approx(last_week.sum(), rel=0.25)
    without_holdout = forecast_week(exclude_holdout(events), HOLDOUT_START).toArrow()
    assert_same_rows(backtest.select(without_holdout.column_names), without_holdout)


def test_forecast_preserves_per_type_seasonality_and_ignores_spikes(spark):
    steady_events = [event(DAY_ONE + hour * HOUR) for hour in range(4 * 168)] * 3
    weekly_events = [
        event(DAY_ONE + week * WEEK + 5 * HOUR, "report") for week in range(4)
    ] * 4
    spike_events = [event(DAY_ONE + WEEK + 30 * HOUR)] * 500
    forecast = forecast_week(
        bronze(spark, steady_events + weekly_events + spike_events), DAY_ONE + 4 * WEEK
    )
    reports, views = np.reshape([row[2] for row in rows(forecast)], (2, 168))
    assert reports[5] == pytest.approx(reports.sum(), abs=0.05) == 4
    assert views == pytest.approx(3, abs=0.5)


@pytest.mark.parametrize(
    "levels", [(100, 103, 106, 109, 112), (100, 106, 108, 109, 109.5)]
)
def test_forecast_level_tracks_linear_and_damped_trends(levels):
    hourly_counts = np.repeat(np.array(levels[:4], dtype=float), 168)
    assert hourly_counts * fit_seasonal_profile(hourly_counts).factors == pytest.approx(
        levels[4], rel=0.015
    )


def test_weekly_change_cap_can_be_disabled():
    hourly_counts = np.repeat([100.0, 300, 500, 700], 168)
    assert hourly_counts * fit_seasonal_profile(hourly_counts).factors == pytest.approx(
        840
    )
    assert hourly_counts * fit_seasonal_profile(
        hourly_counts, max_change=None
    ).factors == pytest.approx(860)


def test_return_probability_beats_recency_baseline_without_leakage(events):
    predictions = predict_return_probability(events, HOLDOUT_START.date()).toArrow()
    users = predictions.to_pandas()
    recency_auc = roc_auc(users.last_seen, users.returned)
    assert roc_auc(users.probability, users.returned) > recency_auc
    assert users.probability.mean() == pytest.approx(users.returned.mean(), abs=0.1)
    without_holdout = predict_return_probability(
        exclude_holdout(events), HOLDOUT_START.date()
    ).toArrow()
    assert_same_rows(
        predictions.drop_columns("returned"), without_holdout.drop_columns("returned")
    )


def test_segments_are_compact_converged_and_ordered_by_activity(events):
    users = segment_users(events).toArrow().to_pandas()
    features = np.log1p(users[["views", "clicks", "purchases", "others"]].to_numpy())
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), users.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


@pytest.mark.parametrize("kinds", [1, 3])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    events = [
        row
        for user in range(6)
        for row in make_session_events(f"u{user}", ["view"] * (1 + user % kinds))
    ]
    segments = set(rows(segment_users(bronze(spark, events)), "views", "segment"))
    assert segments == {(segment + 1, segment) for segment in range(kinds)}


def test_reach_probability_handles_self_loops_cycles_and_dead_ends(spark):
    sessions = [
        ["a", "a", "b", "a", "b", "c", "purchase"],
        ["d", "c", "e", "e"],
        ["f", "a"],
    ]
    events = [
        row
        for i, event_types in enumerate(sessions)
        for row in make_session_events(f"u{i}", event_types)
    ]
    result_df = compute_reach_probability(bronze(spark, events))
    probabilities = dict(rows(result_df, "event_type", "probability"))
    assert probabilities.pop("e") == 0
    expected = {
        "a": 1 / 4,
        "b": 3 / 8,
        "c": 1 / 2,
        "d": 1 / 2,
        "f": 1 / 4,
        "purchase": 1,
    }
    assert probabilities == pytest.approx(expected, abs=1e-11)


def make_transitions_df(spark, transitions):
    return spark.createDataFrame(
        transitions, "state STRING, target STRING, weight BIGINT"
    )


def test_solver_converges_on_nearly_closed_cycles_and_long_chains(spark):
    cycle = [("0", "1", 1), ("1", "0", 2**25 - 2), ("1", "2", 1), ("1", None, 1)]
    chain = [(str(state), str(state + 1), 1) for state in range(2, 3001)]
    probabilities = dict(
        rows(
            solve_absorption_probabilities(
                make_transitions_df(spark, cycle + chain), "3000", 1e-14, max_cycles=1
            )
        )
    )
    solution = [probabilities[str(state)] for state in range(3001)]
    assert solution == pytest.approx(np.r_[0.5, 0.5, np.ones(2999)], abs=1e-8)


def test_solver_raises_when_not_converged(spark):
    transitions = [
        (str(state), str(state + step), 1) for state in range(40) for step in (1, 2)
    ]
    with pytest.raises(ConvergenceError):
        solve_absorption_probabilities(
            make_transitions_df(spark, transitions), "39", 1e-14, max_cycles=1
        )


def test_automation_scores_flag_only_crawlers_and_fixed_interval_bots(spark):
    rng = random.Random(4)
    mixed_types = rng.choices(["view", "view", "click", "scroll", "search"], k=200)
    irregular_gaps = [rng.lognormvariate(3, 1.5) for _ in mixed_types]
    events = make_session_events(
        "person", mixed_types, irregular_gaps
    ) + make_session_events("passer-by", ["view"] * 4)
    events += make_session_events(
        "crawler", ["view"] * 200, irregular_gaps
    ) + make_session_events("timer", mixed_types, [300] * 200)
    events += make_session_events("guest", ["view"] * 200)
    flagged_df = compute_automation_scores(bronze(spark, events)).where("automated")
    assert rows(flagged_df, "user_id") == [("crawler",), ("timer",)]


def test_robot_classifier_generalizes_to_held_out_users(spark, data_root):
    users = predict_robot_users(spark, str(data_root / "sf0.1"))
    held_out_users = users.where("held_out").dropna().toArrow().to_pandas()
    assert roc_auc(held_out_users.probability, held_out_users.verdict == "robot") > 0.95
