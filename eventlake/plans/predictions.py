"""Queries that train and apply models on the raw events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from eventlake.models import automation, reach, returning, robots, segments, traffic
from eventlake.sources.extracts import read_extract

# Models are trained on events before this time and evaluated on the following week.
HOLDOUT_START = datetime(2025, 3, 24, tzinfo=UTC)


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast a week of hourly event counts per type, with actual and prior-week counts."""
    return traffic.backtest_week(read_extract(spark, data_dir, "bronze_events"), start)


def predict_returning_users(
    spark: SparkSession, data_dir: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each known user's activity probability and actual outcome for the holdout week."""
    events = read_extract(spark, data_dir, "bronze_events")
    return returning.predict_return_probability(events, start.date())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by view, click and purchase activity."""
    return segments.segment_users(read_extract(spark, data_dir, "bronze_events"))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a session reaches a purchase from each event type."""
    return reach.compute_reach_probability(
        read_extract(spark, data_dir, "bronze_events")
    )


def detect_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users for automated activity based on event timing and event type distribution."""
    return automation.compute_automation_scores(
        read_extract(spark, data_dir, "bronze_events")
    )


def predict_robot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on reviews and return each portal user's prediction and `verdict`.

    Reviews for one in five users are excluded from training for evaluation (`held_out`).
    """
    is_holdout = pmod(xxhash64("user_id"), 5) == 0
    events = read_extract(spark, data_dir, "portal_events")
    reviews = read_extract(spark, data_dir, "user_reviews")
    predictions = robots.predict_bot_probability(events, reviews.filter(~is_holdout))
    labeled_predictions = predictions.join(
        robots.get_majority_verdicts(reviews), "user_id", "left"
    )
    return labeled_predictions.withColumn("held_out", is_holdout)
