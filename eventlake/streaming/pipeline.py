"""Main pipeline: stream one message log into raw events, final counts and running counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.functions.times import MINUTE
from eventlake.operators.codec import decode_events, decode_timestamped_events
from eventlake.operators.frames import with_event_date
from eventlake.operators.windows import to_silver, with_bounds
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.streaming.clock import (
    WATERMARK_COLUMN,
    to_shifted_time,
    shifted_window,
    to_event_time,
    with_shifted_watermark,
)
from eventlake.streaming.progress import Checkpoint, ResumePoint
from eventlake.streaming.runner import Output


def pipeline_outputs(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> list[Output]:
    """Return the bronze, silver and serving outputs, to be started together with `run`.

    Each reads the log independently, so one can lag or be rebuilt without blocking the others.
    """
    count_outputs = silver_output(log, lake, lateness), changelog_output(
        log, lake, lateness
    )
    return [bronze_output(log, lake), *count_outputs]


def bronze_output(log: MessageLog, lake: Lake) -> Output:
    """Append one row per message to bronze, including late, duplicate and malformed messages."""
    messages_df = log.read_stream()
    resume_point = Checkpoint(lake, "bronze").resume_point()
    events_df = decode_events(
        resume_point.later_messages(messages_df) if resume_point else messages_df
    )
    return Output(lake, "bronze", lake.bronze.append_stream(with_event_date(events_df)))


def silver_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Append one final count per minute and event type when the window closes."""
    counts_df = running_counts(
        log.read_stream(), lateness, Checkpoint(lake, "silver").resume_point()
    )
    sink = lake.silver.append_stream(to_silver(counts_df))
    return Output(lake, "silver", sink, emits_on_close=True, small_state=True)


def changelog_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Append the cumulative counts per minute and event type that changed in each micro-batch."""
    resume_point = Checkpoint(lake, "running_counts").resume_point()
    sink = lake.running_counts.upsert_stream(
        running_counts(log.read_stream(), lateness, resume_point)
    )
    return Output(lake, "running_counts", sink, small_state=True)


def running_counts(
    messages_df: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    resume_point: ResumePoint | None = None,
) -> DataFrame:
    """Count a stream of messages per minute and event type.

    A window closes once the max event time is `lateness` past its end, and events that arrive
    after that are dropped. Counts are pre-aggregated before the shuffle, so a skewed event type
    or minute shuffles only one row per task.
    """
    events_df = decode_timestamped_events(
        resume_point.later_messages(messages_df) if resume_point else messages_df,
        "event_type",
    )
    watermarked_df = with_shifted_watermark(
        resume_point.punctual_events(events_df) if resume_point else events_df, lateness
    )
    increments_df = watermarked_df.select(
        WATERMARK_COLUMN, "event_type", expr("1L AS event_count"), "appended_at"
    )
    if resume_point:
        # Recovered open-window counts arrive in the first batch but do not advance the watermark.
        recovered_df = resume_point.open_counts.read_stream().select(
            to_shifted_time("window_start").alias(WATERMARK_COLUMN),
            "event_type",
            "event_count",
        )
        increments_df = increments_df.unionByName(
            recovered_df, allowMissingColumns=True
        )
    counts_df = increments_df.groupBy(shifted_window(MINUTE), "event_type").agg(
        F.sum("event_count").alias("event_count"),
        F.max("appended_at").alias("last_arrival"),
    )
    return with_bounds(
        counts_df.withColumn("window_start", to_event_time("window.start")).drop(
            "window"
        )
    )
