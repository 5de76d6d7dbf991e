"""Dashboard queries: audience, trends, attributes and user journeys."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.reprocessing import write_user_sketches
from eventlake.operators import (
    attributes,
    audience,
    estimates,
    identity,
    journeys,
    trends,
)
from eventlake.operators.revenue import daily_campaign_revenue
from eventlake.sources.extracts import read_extract
from eventlake.sources.lake import Lake


def distinct_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per hour, day and week, overall and by source."""
    return audience.active_users(_read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active users and product stickiness."""
    return audience.trailing_active_users(_read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    sketches = write_user_sketches(_read_events(spark, data_dir), Lake.scratch(spark))
    return estimates.active_users_from_sketches(sketches.read())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user ids that account for at least 0.5% of all traffic."""
    return estimates.heavy_users(_read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    return audience.retention_by_cohort(_read_events(spark, data_dir))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly active user growth into new, retained, returning and churned users."""
    return audience.growth_by_week(_read_events(spark, data_dir))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user activity by day of week and hour of day."""
    return audience.weekly_heatmap(_read_events(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users for each dashboard filter combination of day, source and event type."""
    return audience.dashboard_cube(_read_events(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's active period, activity volume and longest streak."""
    return audience.user_profiles(_read_events(spark, data_dir))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into households based on shared devices."""
    return identity.resolve_households(_read_events(spark, data_dir))


def event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly event counts and a 24-hour moving average, overall and per type."""
    return trends.hourly_trends(read_extract(spark, data_dir, "silver_counts"))


def daily_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types within each day, with their share and week-over-week growth."""
    return trends.daily_ranking(read_extract(spark, data_dir, "silver_counts"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes and drops per event type against the previous week's baseline."""
    return trends.hourly_anomalies(read_extract(spark, data_dir, "silver_counts"))


def metadata_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's metadata keys, with their first occurrence and inferred data type."""
    return attributes.profile_metadata_keys(_read_events(spark, data_dir))


def top_metadata_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of every metadata key, such as the top pages."""
    return attributes.top_values(_read_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return journeys.sessionize(_read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between event types, with the time to the next event."""
    return journeys.count_transitions(_read_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the view, click and purchase funnel."""
    return journeys.daily_funnel(_read_events(spark, data_dir))


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily USD revenue per campaign using last-touch attribution."""
    lookup_tables = (
        read_extract(spark, data_dir, name) for name in ("campaigns", "exchange_rates")
    )
    return daily_campaign_revenue(_read_events(spark, data_dir), *lookup_tables)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "bronze_events")
