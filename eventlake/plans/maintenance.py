"""Lake table maintenance: backfills, merges, rollups and catalog registration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlake.functions.times import timestamp_literal
from eventlake.jobs import daily_metrics, reprocessing
from eventlake.jobs.evolution import append_with_promoted_columns
from eventlake.operators.codec import decode_timestamped_events
from eventlake.operators.windows import count_per_window, flatten_silver
from eventlake.sources.catalog import register_table
from eventlake.sources.extracts import read_extract
from eventlake.sources.lake import Lake
from eventlake.sources.workspace import materialize, new_scratch_path

BACKFILL_FIRST = date(2025, 2, 26)
BACKFILL_LAST = date(2025, 3, 30)
PROMOTED_FROM = datetime(2025, 3, 17, 12, tzinfo=UTC)
PROMOTED_KEYS = {"app_version": "STRING", "duration_ms": "INT"}

_TABLE_SUMMARY_SQL = """
    SELECT 'bronze' AS table_name, date, count(*) AS row_count, count(*) AS events,
           count(DISTINCT event_type) AS event_types,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM IDENTIFIER(:bronze) GROUP BY date
    UNION ALL
    SELECT 'silver', date, count(*), sum(event_count), count(DISTINCT event_type),
           min(window.start), max(window.start)
    FROM IDENTIFIER(:silver) GROUP BY date
"""


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze events per minute and type, using the same windows as the stream."""
    return count_per_window(read_extract(spark, data_dir, "bronze_events"))


def backfill_silver(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range of silver from bronze and return the full table."""
    silver = Lake.scratch(spark).silver
    silver.create(read_extract(spark, data_dir, "silver_counts"))
    reprocessing.backfill(
        read_extract(spark, data_dir, "bronze_events"), silver, first, last
    )
    return flatten_silver(silver.read())


def rollup_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly, daily and weekly rollups per event type."""
    silver = read_extract(spark, data_dir, "silver_counts")
    return reprocessing.write_rollups(silver, Lake.scratch(spark)).read()


def merge_topic_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into bronze on event id and return each message's merge outcome."""
    lake = Lake.scratch(spark)
    lake.bronze.create(read_extract(spark, data_dir, "bronze_events"))
    return reprocessing.merge_messages(
        read_extract(spark, data_dir, "topic_messages"), lake
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return bronze events deduplicated by id, with copy counts and conflict flags."""
    bronze = read_extract(spark, data_dir, "bronze_events")
    deduplicated = reprocessing.write_deduplicated_events(
        bronze, new_scratch_path(spark, "unique")
    ).read()
    return deduplicated.select(
        "event_id",
        "event_time",
        "user_id",
        "event_type",
        "source",
        "copies",
        "conflicting",
    )


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily metrics from bronze, apply log events incrementally and return the changes."""
    lake = Lake.scratch(spark)
    daily_metrics.apply_delivery(
        read_extract(spark, data_dir, "bronze_events"), 0, "bronze", lake
    )
    messages = read_extract(spark, data_dir, "topic_messages")
    daily_metrics.apply_delivery(
        decode_timestamped_events(messages, "event_type", "user_id"), 0, "log", lake
    )
    return daily_metrics.read_changes_excluding_origin(lake, "bronze")


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register bronze and silver, and summarise their partitions in SQL."""
    lake = Lake.scratch(spark)
    lake.bronze.create(read_extract(spark, data_dir, "bronze_events"))
    lake.silver.create(read_extract(spark, data_dir, "silver_counts"))
    with _temp_table_name(spark) as bronze_name, _temp_table_name(spark) as silver_name:
        register_table(lake.bronze, bronze_name)
        register_table(lake.silver, silver_name)
        return materialize(
            spark.sql(
                _TABLE_SUMMARY_SQL, args={"bronze": bronze_name, "silver": silver_name}
            )
        )


def evolve_bronze_schema(
    spark: SparkSession, data_dir: str, promoted_from: datetime = PROMOTED_FROM
) -> DataFrame:
    """Add two bronze columns starting at `promoted_from` and aggregate across both schemas."""
    bronze = Lake.scratch(spark).bronze
    events = read_extract(spark, data_dir, "bronze_events")
    uses_new_schema = (
        col("event_time") >= timestamp_literal(promoted_from)
    ).eqNullSafe(True)
    with _temp_table_name(spark) as table_name:
        bronze.create(events.filter(~uses_new_schema))
        register_table(bronze, table_name)
        register_table(
            append_with_promoted_columns(
                events.filter(uses_new_schema), bronze, PROMOTED_KEYS
            ),
            table_name,
        )
        version_groups = spark.table(table_name).groupBy("date", "app_version")
        report = version_groups.agg(
            count("*").alias("events"),
            count("duration_ms").alias("timed_events"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
        return materialize(report)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name; drop the table on exit so it cannot outlive its scratch data."""
    table_name = f"eventlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
