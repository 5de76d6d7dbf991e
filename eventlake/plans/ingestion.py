"""Ingestion queries: convert requests to keyed messages and decode messages into events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    size,
    when,
)

from eventlake import schemas
from eventlake.functions.maps import map_to_string
from eventlake.jobs.ingestion import (
    import_events,
    ingest,
    get_request_statuses,
    republish,
)
from eventlake.operators.codec import decode_events
from eventlake.operators.joins import null_safe_join
from eventlake.operators.metrics import served_metrics
from eventlake.operators.validation import posted_times, request_problems
from eventlake.sources.extracts import read_extract
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import FileLog, open_log
from eventlake.sources.tables import LakeTable
from eventlake.streaming.intake import ingestion_outputs
from eventlake.streaming.pipeline import bronze_output, pipeline_outputs
from eventlake.streaming.replay import Replay
from eventlake.streaming.runner import run


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing or invalid field in the ingest requests."""
    return request_problems(read_extract(spark, data_dir, "ingest_requests"))


def coerce_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input format and parsed UTC timestamp of each request's event time."""
    return posted_times(read_extract(spark, data_dir, "ingest_requests"))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the requests and return each request's status and resulting message."""
    lake = Lake.scratch(spark)
    log = FileLog(spark, lake.path("log"))
    ingest(
        read_extract(spark, data_dir, "ingest_requests"), log, lake.rejected_requests
    )
    return get_request_statuses(log, lake.rejected_requests).select(
        "request_id",
        "status",
        "message_key",
        "event_id",
        when(~col("id_assigned"), col("event_id")).alias("given_id"),
        "event_type",
        "source",
        "event_time",
        map_to_string("metadata").alias("metadata_text"),
    )


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests with a restart halfway and return counts by status and source."""
    lake = Lake.scratch(spark)
    log = FileLog(spark, lake.path("log"))
    replay = Replay.in_halves(
        read_extract(spark, data_dir, "ingest_requests"), "received_at"
    )
    requests = LakeTable(
        spark, replay.inbox, schemas.REQUEST_SCHEMA, partition_by=()
    ).read_stream()
    replay.feed_with_restarts(*ingestion_outputs(requests, log, lake))
    return (
        get_request_statuses(log, lake.rejected_requests)
        .groupBy("status", "source")
        .agg(
            count("*").alias("requests"),
            count_distinct("message_key").alias("users"),
            count_distinct("event_id").alias("event_ids"),
        )
    )


def broker_round_trip(
    spark: SparkSession, data_dir: str, address: str | None = None
) -> DataFrame:
    """Publish the valid requests, consume the log from the earliest offset and count the events.

    Pass `kafka://HOST:PORT/TOPIC` as the address to use a broker. Without an address, the same
    pipeline runs against a scratch file log.
    """
    lake = Lake.scratch(spark)
    log = open_log(spark, address or lake.path("log"))
    ingest(
        read_extract(spark, data_dir, "ingest_requests"), log, lake.rejected_requests
    )
    run(bronze_output(log, lake))
    grouped_events = lake.bronze.read().groupBy("source", "event_type")
    return grouped_events.agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )


def requests_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requests through the log, lake and serving store and return the four metrics."""
    lake = Lake.scratch(spark)
    log = FileLog(spark, lake.path("log"))
    ingest(
        read_extract(spark, data_dir, "ingest_requests"), log, lake.rejected_requests
    )
    run(*pipeline_outputs(log, lake))
    return served_metrics(lake.running_counts.read())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every log message on a best-effort basis."""
    return decode_events(read_extract(spark, data_dir, "topic_messages")).select(
        *schemas.LOG_POSITION,
        "readable",
        *schemas.SCALAR_FIELDS,
        map_to_string("metadata").alias("metadata_text"),
    )


def replay_bronze_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish complete bronze events and return each message with its parsed payload."""
    log = FileLog(spark, Lake.scratch(spark).path("log"))
    republish(read_extract(spark, data_dir, "bronze_events"), log)
    string_fields_ddl = ", ".join(f"{name} STRING" for name in schemas.SCALAR_FIELDS)
    event = from_json(
        "message_value", f"{string_fields_ddl}, metadata MAP<STRING, STRING>"
    )
    messages = log.read().selectExpr(
        "string(key) AS message_key", "string(value) AS message_value"
    )
    return messages.withColumn("event", event).select(
        "message_key",
        "message_value",
        "event.event_id",
        "event.event_type",
        "event.source",
        col("event.event_time").alias("event_time_text"),
        map_to_string("event.metadata").alias("metadata_text"),
    )


def import_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the external `events` table into a new lake and summarise it by date and type."""
    lake = Lake.scratch(spark)
    import_events(read_extract(spark, data_dir, "events"), lake)
    group_keys = ("date", "event_type")
    bronze_groups, silver_groups = (
        table.read().groupBy(*group_keys) for table in (lake.bronze, lake.silver)
    )
    event_stats = bronze_groups.agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_if(size("metadata") > 0).alias("with_metadata"),
    )
    window_stats = silver_groups.agg(
        count("*").alias("windows"), F.max("event_count").alias("peak_count")
    )
    report = null_safe_join(event_stats, window_stats, group_keys, "left").fillna(
        {"windows": 0, "peak_count": 0}
    )
    return report.select(
        *group_keys, "events", "users", "windows", "peak_count", "with_metadata"
    )
