"""Streaming metrics beyond the per-minute counts. All pre-aggregate before the shuffle."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from eventlake.functions.columns import is_non_empty, all_not_null
from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.functions.sketches import estimate_distinct_count, build_id_sketch
from eventlake.functions.times import HOUR, MINUTE, bucket_start
from eventlake.jobs.daily_metrics import apply_delivery, open_delivery_ledger
from eventlake.operators.codec import decode_timestamped_events
from eventlake.schemas import LOG_POSITION, WINDOW_KEY
from eventlake.sources.changelog import BatchedTable, Changelog
from eventlake.sources.lake import WINDOW_DAY, Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import Sink
from eventlake.streaming.clock import (
    shifted_window,
    to_event_time,
    with_shifted_watermark,
)
from eventlake.streaming.runner import Output


def read_distinct_counts(lake: Lake) -> DataFrame:
    """Read distinct event counts per minute and event type, including open windows."""
    grouped = _open_new_event_counts(lake).read().groupBy(*WINDOW_KEY)
    return grouped.agg(F.sum("new_events").alias("event_count"))


def distinct_counts_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Count events per minute and event type, deduplicating redelivered messages.

    The deduplication key is event ID, time and type; events without an ID are never deduplicated.
    Each event stays in state until its window closes. This uses an aggregation rather than
    `dropDuplicates`, which would shuffle every copy of a heavily duplicated event to one task.
    """

    def write_new_event_counts(updates_df: DataFrame, batch_id: int) -> None:
        new_events_df = updates_df.filter(col("first_batch") == col("last_batch"))
        grouped = new_events_df.groupBy(
            to_event_time("window.start").alias("window_start"), "event_type"
        )
        _open_new_event_counts(lake).write(
            grouped.agg(count("*").alias("new_events")), batch_id
        )

    events_df = with_shifted_watermark(
        decode_timestamped_events(log.read_stream(), "event_id", "event_type"), lateness
    )
    fallback_keys = (
        when(~is_non_empty("event_id"), col(name)).alias(name) for name in LOG_POSITION
    )
    # In a stream, current_timestamp() is the checkpointed batch time, so it is stable on replay.
    deduplicated_df = (
        events_df.withColumn("batch_time", current_timestamp())
        .groupBy(
            shifted_window(MINUTE),
            "event_type",
            "event_time",
            "event_id",
            *fallback_keys
        )
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    writer = deduplicated_df.writeStream.outputMode("update").foreachBatch(
        write_new_event_counts
    )
    return Output(
        lake, "distinct_counts", Sink(writer, _open_new_event_counts(lake).commits)
    )


def _open_new_event_counts(lake: Lake) -> BatchedTable:
    schema = "window_start TIMESTAMP, event_type STRING, new_events BIGINT"
    return lake.batched("serving/new_event_counts", schema)


def daily_metrics_output(log: MessageLog, lake: Lake) -> Output:
    """Apply each micro-batch to the exact daily metrics. Recomputes whole dates, so run hourly."""
    events_df = decode_timestamped_events(log.read_stream(), "event_type", "user_id")
    writer = events_df.select("event_time", "event_type", "user_id").writeStream
    writer = writer.foreachBatch(partial(apply_delivery, origin="stream", lake=lake))
    return Output(
        lake, "daily_metrics", Sink(writer, open_delivery_ledger(lake).commits)
    )


def open_live_users(lake: Lake) -> Changelog:
    """Open the table of approximate active user counts per minute and per hour."""
    schema = "grain STRING, window_start TIMESTAMP, events BIGINT, active_users BIGINT"
    return lake.changelog(
        "serving/live_users", schema, ("grain", "window_start"), WINDOW_DAY
    )


def live_users_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Estimate distinct users per minute and per hour, using one bounded-size sketch per window.

    Minute windows stay open until their hour closes, so both grains always cover the same events.
    """
    events_df = decode_timestamped_events(log.read_stream(), "user_id").filter(
        all_not_null("user_id")
    )
    grains = (
        struct(
            lit(grain).alias("grain"),
            bucket_start("event_time", duration).alias("window_start"),
        )
        for grain, duration in {"minute": MINUTE, "hour": HOUR}.items()
    )
    estimates_df = (
        with_shifted_watermark(events_df, lateness)
        .select("*", inline(array(*grains)))
        .groupBy(shifted_window(HOUR), "grain", "window_start")
        .agg(
            count("*").alias("events"),
            estimate_distinct_count(build_id_sketch("user_id")).alias("active_users"),
        )
    )
    return Output(
        lake,
        "live_users",
        open_live_users(lake).upsert_stream(estimates_df),
        small_state=True,
    )


def open_live_trends(lake: Lake) -> Changelog:
    """Open the table of sliding-window event and error counts per source."""
    schema = (
        "window_start TIMESTAMP, window_end TIMESTAMP, source STRING, events BIGINT, "
        "errors BIGINT, error_share DOUBLE"
    )
    return lake.changelog(
        "serving/live_trends", schema, ("window_start", "source"), WINDOW_DAY
    )


def live_trends_output(
    log: MessageLog,
    lake: Lake,
    lateness: timedelta = ALLOWED_LATENESS,
    length: timedelta = 5 * MINUTE,
) -> Output:
    """Count events and errors per source in sliding windows with a one-minute slide."""
    trends_df = (
        with_shifted_watermark(
            decode_timestamped_events(log.read_stream(), "source", "event_type"),
            lateness,
        )
        .groupBy(shifted_window(length, slide=MINUTE), "source")
        .agg(
            count("*").alias("events"),
            count_if(col("event_type") == "error").alias("errors"),
        )
        .withColumns(
            {
                "window_start": to_event_time("window.start"),
                "window_end": to_event_time("window.end"),
                "error_share": col("errors") / col("events"),
            }
        )
    )
    return Output(
        lake,
        "live_trends",
        open_live_trends(lake).upsert_stream(trends_df),
        small_state=True,
    )
