"""Platform monitoring queries: freshness, delivery, lateness and data quality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import (
    checkpoints,
    lake_listing,
    log_audit,
    quality,
    validation,
)
from eventlake.sources.extracts import read_extract
from eventlake.sources.lake import BRONZE_PREFIX, SILVER_PREFIX

CHECK_TIME = datetime(2025, 3, 31, tzinfo=UTC)
MONITORED_PREFIXES = (BRONZE_PREFIX, "bronze/events_raw/", SILVER_PREFIX)
CHECKPOINT_FOLDER = "checkpoints/spark"
MONITORED_SINKS = ("bronze", "silver", "es")


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Check whether any object was written under the silver prefix in the last ten minutes."""
    objects = read_extract(spark, data_dir, "lake_objects")
    return lake_listing.freshness(objects, [SILVER_PREFIX], as_of).drop("prefix")


def dataset_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Check each dataset for recently written data files, ignoring empty commits."""
    files = lake_listing.data_files(read_extract(spark, data_dir, "lake_objects"))
    freshness = lake_listing.freshness(files, MONITORED_PREFIXES, as_of)
    return freshness.withColumnRenamed("objects", "data_files")


def freshness_history(
    spark: SparkSession, data_dir: str, until: datetime = CHECK_TIME
) -> DataFrame:
    """Reconstruct the freshness history of bronze and silver at five-minute intervals."""
    files = lake_listing.data_files(read_extract(spark, data_dir, "lake_objects"))
    return lake_listing.freshness_over_time(
        files, [BRONZE_PREFIX, SILVER_PREFIX], until
    )


def checkpoint_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = CHECK_TIME
) -> DataFrame:
    """Classify each sink as committing, lagging, paused or stalled based on its checkpoint."""
    objects = read_extract(spark, data_dir, "lake_objects")
    return checkpoints.stream_health(objects, CHECKPOINT_FOLDER, MONITORED_SINKS, as_of)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's partitions with their sizes, small files and last write times."""
    return lake_listing.partitions(read_extract(spark, data_dir, "lake_objects"))


def bronze_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day of bronze events for malformed rows, missing fields and duplicate ids."""
    return quality.daily_quality(read_extract(spark, data_dir, "bronze_events"))


def reconcile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-minute windows whose silver counts do not match bronze."""
    bronze = read_extract(spark, data_dir, "bronze_events")
    return quality.find_count_mismatches(
        bronze, read_extract(spark, data_dir, "silver_counts")
    )


def silver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours missing from silver and the bronze events that a backfill would add."""
    bronze = read_extract(spark, data_dir, "bronze_events")
    return quality.find_outages(bronze, read_extract(spark, data_dir, "silver_counts"))


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly request rejection rates and invalid fields to help detect faulty clients."""
    return validation.hourly_acceptance(
        read_extract(spark, data_dir, "ingest_requests")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted events that are missing or duplicated in the log."""
    requests = read_extract(spark, data_dir, "ingest_requests")
    return log_audit.delivery_status(
        requests, read_extract(spark, data_dir, "topic_messages")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's load, offset gaps and hottest key."""
    return log_audit.partition_health(read_extract(spark, data_dir, "topic_messages"))


def watermark_delay_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events each candidate watermark delay could drop, per source."""
    return log_audit.loss_by_delay(read_extract(spark, data_dir, "topic_messages"))


def future_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated events and count the on-time events they push behind the watermark."""
    return log_audit.clock_pushers(read_extract(spark, data_dir, "topic_messages"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentiles of the lag from event time to log arrival, per hour and source."""
    return log_audit.arrival_lag(read_extract(spark, data_dir, "topic_messages"))
