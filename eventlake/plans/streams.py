"""Queries that run the streaming applications over an archived message log.

The archive is either processed as a single backlog, in which case no event is late, or replayed in
batches, so that earlier batches advance the watermark and can make events in later batches late.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from eventlake.functions.maps import map_to_string
from eventlake.functions.times import HOUR, MINUTE, bucket_start, timestamp_literal
from eventlake.jobs.compaction import compact_in_place
from eventlake.jobs.recovery import recover
from eventlake.operators.joins import null_safe_join
from eventlake.operators.windows import flatten_silver, window_totals
from eventlake.schemas import LOG_POSITION, SCALAR_FIELDS, WINDOW_KEY
from eventlake.sources.extracts import extract_path, read_extract
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import FileLog
from eventlake.streaming import (
    intake,
    late_events,
    live_metrics,
    pipeline,
    serving,
    users,
)
from eventlake.streaming.progress import Checkpoint
from eventlake.streaming.replay import Replay
from eventlake.streaming.runner import Application, run

RESTART_AT = datetime(2025, 4, 1, tzinfo=UTC)
CHECKPOINT_LOST_AT = datetime(2025, 3, 31, 23, tzinfo=UTC)
RECOVERED_AT = datetime(2025, 4, 1, 1, tzinfo=UTC)


def stream_three_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline and aggregate each of its three sinks by date and event type."""
    lake = Lake.scratch(spark)
    run(*pipeline.pipeline_outputs(_open_archive_log(spark, data_dir), lake))

    def select_sink_rows(sink: str, df: DataFrame, event_count: Column) -> DataFrame:
        return df.select(
            lit(sink).alias("sink"), "date", "event_type", event_count.alias("n")
        )

    return (
        select_sink_rows("bronze", lake.bronze.read(), lit(1))
        .union(select_sink_rows("silver", lake.silver.read(), col("event_count")))
        .union(
            select_sink_rows("serving", lake.running_counts.read(), col("event_count"))
        )
        .groupBy("sink", "date", "event_type")
        .agg(count("*").alias("row_count"), F.sum("n").alias("events"))
    )


def stream_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Run the main pipeline up to `stop_at`, restart on the rest, then restart with no new data.

    The result compares the bronze, serving and silver counts for every minute.
    """
    lake = Lake.scratch(spark)
    messages = read_extract(spark, data_dir, "topic_messages")
    replay = Replay(
        messages, when(col("appended_at") < timestamp_literal(stop_at), 1).otherwise(2)
    )
    outputs = pipeline.pipeline_outputs(FileLog(spark, replay.inbox), lake)
    for batch_number in (1, 2, 3):
        replay.release(batch_number)
        run(*outputs)
    return _compare_sink_counts(lake).filter(isnotnull("window_start"))


def recover_and_resume(
    spark: SparkSession,
    data_dir: str,
    lost_at: datetime = CHECKPOINT_LOST_AT,
    recovered_at: datetime = RECOVERED_AT,
) -> DataFrame:
    """Stream into an existing lake, simulate checkpoint loss, then recover, compact and resume.

    The result compares the bronze, serving and silver counts for every minute.
    """
    lake = Lake.scratch(spark)
    lake.bronze.create(read_extract(spark, data_dir, "bronze_events"))
    cutoff_flags = (
        (col("appended_at") >= timestamp_literal(cutoff)).cast("int")
        for cutoff in (lost_at, recovered_at)
    )
    replay = Replay(read_extract(spark, data_dir, "topic_messages"), sum(cutoff_flags))
    log = FileLog(spark, replay.inbox)

    replay.release(0)
    run(*(outputs := pipeline.pipeline_outputs(log, lake)))
    for output in outputs:
        Checkpoint(lake, output.name).retire()
    replay.release(1)
    recover(log, lake, recovered_at)
    compact_in_place(lake.bronze)
    replay.release(2)
    run(*pipeline.pipeline_outputs(log, lake))
    return _compare_sink_counts(lake)


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog into bronze and return the table."""
    bronze = _process_backlog(spark, data_dir, pipeline.bronze_output).bronze.read()
    return bronze.select(
        *SCALAR_FIELDS, map_to_string("metadata").alias("metadata_text"), "date"
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the backlog into silver and return the closed one-minute windows."""
    return flatten_silver(
        _process_backlog(spark, data_dir, pipeline.silver_output).silver.read()
    )


def stream_serving_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches and return every revision of each running count."""
    lake = _replay_hourly(spark, data_dir, pipeline.changelog_output)
    delivery_hour = bucket_start("last_arrival", HOUR).alias("delivery_hour")
    return lake.running_counts.revisions.read().select(
        delivery_hour, "window_start", "window_end", "event_type", "event_count", "date"
    )


def stream_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches, upsert counts by minute and type and return the table."""
    lake = _replay_hourly(spark, data_dir, serving.upsert_output)
    return lake.current_counts.read().drop("window_end", "hour")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches and return the late events dropped from the counts."""
    lake = _replay_hourly(spark, data_dir, late_events.late_output)
    return late_events.open_late_events(lake).read().drop("revision")


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in hourly batches and return serving counts that late events would raise."""
    lake = _replay_hourly(
        spark, data_dir, pipeline.changelog_output, pipeline.bronze_output
    )
    return late_events.corrected_counts(lake)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the backlog and return the quarantined messages with their payloads."""
    lake = _process_backlog(
        spark, data_dir, intake.valid_events_output, intake.quarantine_output
    )
    quarantined = intake.open_quarantine(lake).read()
    return quarantined.select(
        *LOG_POSITION, "reason", F.hex("value").alias("payload_hex")
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the backlog's events, enriched with derived and lookup attributes."""
    lake = Lake.scratch(spark)
    lake.campaigns.create(read_extract(spark, data_dir, "campaigns"))
    lake.exchange_rates.create(read_extract(spark, data_dir, "exchange_rates"))
    run(intake.enrichment_output(_open_archive_log(spark, data_dir), lake))
    return intake.open_enriched_events(lake).read().drop("metadata")


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the backlog's events per minute and type after deduplicating redeliveries."""
    lake = _process_backlog(spark, data_dir, live_metrics.distinct_counts_output)
    return live_metrics.read_distinct_counts(lake)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the backlog's distinct users per minute and per hour."""
    lake = _process_backlog(spark, data_dir, live_metrics.live_users_output)
    return live_metrics.open_live_users(lake).read()


def stream_sliding_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's traffic and error rate per source in sliding five-minute windows."""
    lake = _process_backlog(spark, data_dir, live_metrics.live_trends_output)
    return live_metrics.open_live_trends(lake).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that have closed by the end of the backlog."""
    return users.open_finished_sessions(
        _process_backlog(spark, data_dir, users.sessions_output)
    ).read()


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log with a restart halfway and return each user's totals and latest event."""
    lake = Lake.scratch(spark)
    replay = Replay.in_halves(
        read_extract(spark, data_dir, "topic_messages"), "appended_at"
    )
    replay.feed_with_restarts(
        users.user_states_output(FileLog(spark, replay.inbox), lake)
    )
    return users.open_user_states(lake).read()


def stream_click_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each backlog purchase to the user's last click in the preceding ten minutes."""
    lake = _process_backlog(spark, data_dir, users.attribution_output)
    return users.open_attributed_purchases(lake).read().drop("arrived_late")


def _compare_sink_counts(lake: Lake) -> DataFrame:
    def select_counts(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*WINDOW_KEY, col("event_count").alias(alias))

    window_start = bucket_start("event_time", MINUTE).alias("window_start")
    bronze_groups = lake.bronze.read().groupBy(window_start, "event_type")
    bronze_counts = bronze_groups.agg(count("*").alias("bronze_events"))
    serving_counts = select_counts(lake.running_counts.read(), "serving_events")
    silver_counts = select_counts(window_totals(lake.silver.read()), "silver_events")
    return null_safe_join(
        null_safe_join(bronze_counts, serving_counts, WINDOW_KEY, "left"),
        silver_counts,
        WINDOW_KEY,
        "left",
    )


def _open_archive_log(spark: SparkSession, data_dir: str) -> FileLog:
    return FileLog(spark, extract_path(data_dir, "topic_messages"))


def _process_backlog(
    spark: SparkSession, data_dir: str, *applications: Application
) -> Lake:
    log = _open_archive_log(spark, data_dir)
    lake = Lake.scratch(spark)
    run(*(application(log, lake) for application in applications))
    return lake


def _replay_hourly(
    spark: SparkSession, data_dir: str, *applications: Application
) -> Lake:
    lake = Lake.scratch(spark)
    replay = Replay.hourly(
        read_extract(spark, data_dir, "topic_messages"), "appended_at"
    )
    replay.feed(
        *(
            application(FileLog(spark, replay.inbox), lake)
            for application in applications
        )
    )
    return lake
