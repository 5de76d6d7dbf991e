"""Side output for late events dropped by the per-minute counts. Spark itself only counts them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from eventlake.functions.lateness import ALLOWED_LATENESS, is_late
from eventlake.functions.times import MILLISECOND, bucket_start, shift_timestamp
from eventlake.operators.codec import decode_timestamped_events
from eventlake.operators.joins import null_safe_join
from eventlake.operators.windows import count_per_window
from eventlake.schemas import LOG_POSITION, WINDOW_KEY
from eventlake.sources.changelog import BatchedTable
from eventlake.sources.lake import Lake
from eventlake.sources.message_log import MessageLog
from eventlake.sources.tables import Sink
from eventlake.streaming.handover import BatchState
from eventlake.streaming.runner import Output

_STREAM_NAME = "late_events"


def open_late_events(lake: Lake) -> BatchedTable:
    """Open the table of late events, each with the watermark (`cutoff`) that rejected it."""
    return lake.batched(
        "rejected/late_events",
        "log_partition BIGINT, log_offset BIGINT, event_id STRING, event_type STRING, "
        "event_time TIMESTAMP, cutoff TIMESTAMP",
    )


def corrected_counts(lake: Lake) -> DataFrame:
    """Reconcile serving against bronze and return undercounted windows with their correct counts.

    Bronze stores each event once, so this never overcounts, regardless of micro-batch boundaries.
    While serving lags behind bronze, the `late_events` column also includes unprocessed events.
    """
    served_df = lake.running_counts.read().select(
        *WINDOW_KEY, col("event_count").alias("served")
    )
    joined_df = null_safe_join(
        count_per_window(lake.bronze.read()), served_df, WINDOW_KEY, "left"
    )
    return joined_df.select(
        *WINDOW_KEY,
        zeroifnull("served").alias("served_count"),
        (col("event_count") - zeroifnull("served")).alias("late_events"),
        "event_count",
    ).filter("late_events > 0")


def late_output(
    log: MessageLog, lake: Lake, lateness: timedelta = ALLOWED_LATENESS
) -> Output:
    """Record events whose one-minute window closed before their micro-batch.

    The cutoff is computed the same way as Spark's watermark, so given the same micro-batches these
    are exactly the events that the count outputs drop.
    """
    batch_state = BatchState(lake, _STREAM_NAME)

    def write_late_events(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_micros = batch_state.number_before(batch_id)
        max_micros = greatest(
            F.max(unix_micros("event_time")), lit(previous_max_micros)
        ).alias("newest")
        if previous_max_micros is None:
            batch_state.save_number(batch_df.agg(max_micros).first().newest, batch_id)
            return
        cutoff = bucket_start(
            shift_timestamp(timestamp_micros(lit(previous_max_micros)), -lateness),
            MILLISECOND,
        )
        # Observe the max event time during the write so the batch is parsed only once.
        observation = Observation()
        observed_df = batch_df.observe(observation, max_micros).withColumn(
            "cutoff", cutoff
        )
        open_late_events(lake).write(
            observed_df.filter(is_late("event_time", "cutoff")), batch_id
        )
        batch_state.save_number(observation.get["newest"], batch_id)

    fields = ("event_id", "event_type")
    events_df = decode_timestamped_events(log.read_stream(), *fields).select(
        *LOG_POSITION, *fields, "event_time"
    )
    sink = Sink(
        events_df.writeStream.foreachBatch(write_late_events),
        open_late_events(lake).commits,
    )
    return Output(lake, _STREAM_NAME, sink)
