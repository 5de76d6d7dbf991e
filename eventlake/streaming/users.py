"""Per-user streaming outputs: sessionization, latest state and purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, struct, when

from eventlake.functions.columns import all_not_null
from eventlake.functions.lateness import ALLOWED_LATENESS
from eventlake.functions.times import shift_timestamp
from eventlake.operators.codec import decode_timestamped_events
from eventlake.operators.journeys import (
    CLICK_LOOKBACK,
    SESSION_GAP,
    last_click_before_purchase,
)
from eventlake.schemas import LOG_POSITION
from eventlake.sources.changelog import Changelog
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import LakeTable, Sink
from eventlake.streaming.clock import (
    WATERMARK_COLUMN,
    format_duration,
    with_shifted_watermark,
)
from eventlake.streaming.handover import BatchState
from eventlake.streaming.runner import Output


def open_finished_sessions(lake: Lake) -> LakeTable:
    """Open the table of completed sessions."""
    schema = (
        "user_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, "
        "purchases BIGINT"
    )
    return lake.table("silver/sessions", schema, partition_by=())


def sessions_output(
    log: MessageLog,
    lake: Lake,
    lateness: timedelta = ALLOWED_LATENESS,
    gap: timedelta = SESSION_GAP,
) -> Output:
    """Append each session once the watermark closes it. Open sessions stay in the state store."""
    sessions_df = (
        with_shifted_watermark(_read_user_events(log, "event_type"), lateness)
        .groupBy("user_id", session_window(WATERMARK_COLUMN, format_duration(gap)))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
        )
    )
    # Merge sessions locally to avoid shuffling all of a user's events to the task with their state.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    sink = open_finished_sessions(lake).append_stream(sessions_df)
    return Output(
        lake, "sessions", sink, emits_on_close=True, settings=local_merge_settings
    )


def open_user_states(lake: Lake) -> Changelog:
    """Open the table of each user's totals and latest event."""
    schema = (
        "user_id STRING, events BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, "
        "last_type STRING, last_source STRING"
    )
    return lake.changelog("serving/user_states", schema, ("user_id",))


def user_states_output(log: MessageLog, lake: Lake) -> Output:
    """Upsert the state of each user in a micro-batch. Accepts all late and out-of-order events."""
    latest_event = F.max(struct("event_time", *LOG_POSITION, "event_type", "source"))
    states_df = (
        _read_user_events(log, "event_type", "source")
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("first_seen"),
            latest_event.event_time.alias("last_seen"),
            latest_event.event_type.alias("last_type"),
            latest_event.source.alias("last_source"),
        )
    )
    return Output(lake, "user_states", open_user_states(lake).upsert_stream(states_df))


def open_attributed_purchases(lake: Lake) -> Changelog:
    """Open the table of purchases and their attributed clicks."""
    schema = (
        "log_partition BIGINT, log_offset BIGINT, user_id STRING, purchase_time TIMESTAMP, "
        "click_time TIMESTAMP, seconds_since_click DOUBLE, arrived_late BOOLEAN"
    )
    day_expr = "unix_seconds(purchase_time) DIV 86400"
    return lake.changelog("silver/attributed_purchases", schema, LOG_POSITION, day_expr)


def attribution_output(
    log: MessageLog,
    lake: Lake,
    lateness: timedelta = ALLOWED_LATENESS,
    reach: timedelta = CLICK_LOOKBACK,
) -> Output:
    """Emit each purchase's last-click attribution immediately; update it if a later click arrives.

    A stream-stream join would pair all clicks and purchases of a high-volume user and delay the
    latest purchases. Instead, recent events are kept in state and rematched in each micro-batch.
    A purchase that exceeds the allowed lateness is still emitted, but flagged `arrived_late`
    because its click may have been evicted from state.
    """
    stream_name = "attributed_purchases"
    event_time = col("event_time")
    events_df = _read_user_events(log, "event_type").filter(
        col("event_type").isin("click", "purchase")
    )
    events_df = events_df.select(*LOG_POSITION, "user_id", "event_type", "event_time")
    batch_state = BatchState(lake, stream_name)
    table = open_attributed_purchases(lake)

    def attribute_purchases(batch_df: DataFrame, batch_id: int) -> None:
        previous_state_df = batch_state.rows_before(batch_id, batch_df.schema.toDDL())
        cutoff = shift_timestamp(
            previous_state_df.agg(F.max(event_time)).scalar(), -lateness
        )
        expires_at = when(
            col("event_type") == "click", shift_timestamp(event_time, reach)
        ).otherwise(event_time)
        state_df = batch_state.save_rows(
            previous_state_df.filter(expires_at >= cutoff).union(batch_df), batch_id
        )
        attributed_df = last_click_before_purchase(state_df, reach).withColumns(
            {
                "purchase_time": event_time,
                "arrived_late": (event_time < cutoff).eqNullSafe(True),
            }
        )
        table.upsert(attributed_df, batch_id)

    return Output(
        lake,
        stream_name,
        Sink(
            events_df.writeStream.foreachBatch(attribute_purchases),
            table.revisions.commits,
        ),
    )


def _read_user_events(log: MessageLog, *fields: str) -> DataFrame:
    return decode_timestamped_events(log.read_stream(), "user_id", *fields).filter(
        all_not_null("user_id")
    )
