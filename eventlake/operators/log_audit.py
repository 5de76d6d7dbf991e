"""Message log audits: delivery status, partition load and the impact of out-of-order events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    shiftright,
    struct,
    when,
)

from eventlake.functions.columns import is_non_empty, sum_or_zero
from eventlake.functions.lateness import ALLOWED_LATENESS, is_late
from eventlake.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    elapsed,
    shift_timestamp,
)
from eventlake.operators.codec import decode_events, decode_timestamped_events
from eventlake.operators.ordering import with_greatest_before
from eventlake.operators.validation import check_requests, is_valid
from eventlake.schemas import LOG_POSITION
from eventlake.sources.workspace import materialize

DELAY_CHOICES_MINUTES = (0, 1, 2, 5, 10, 30, 60)
LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def delivery_status(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile accepted events that have a client-supplied id against the log.

    The status is delivered, repeated (more messages than requests), lost, or pending if the event
    was received after the log's last message.
    """
    accepted = (
        check_requests(requests)
        .filter(is_valid() & is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(count("*").alias("requests"), F.min("received_at").alias("first_received"))
    )
    logged = (
        decode_events(messages, ["event_id"])
        .groupBy("event_id")
        .agg(count("*").alias("messages"), F.min("appended_at").alias("first_appended"))
    )
    last_appended_at = messages.agg(F.max("appended_at")).scalar()
    status = (
        when(col("messages") > col("requests"), "repeated")
        .when(col("messages") > 0, "delivered")
        .when(col("first_received") <= last_appended_at, "lost")
        .otherwise("pending")
    )
    joined = accepted.join(logged, "event_id", "left").fillna({"messages": 0})
    return joined.withColumn("status", status)


def partition_health(messages: DataFrame) -> DataFrame:
    """Report the load, offset gaps and most frequent key of each log partition."""
    value_bytes = octet_length("value").alias("value_bytes")
    messages = materialize(messages.select(*LOG_POSITION, "key", value_bytes))
    key_stats = messages.groupBy("log_partition", "key").agg(
        count("*").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    ranked_key = when(
        isnotnull("key"), struct((-col("messages")).alias("rarity"), "key")
    )
    partition_stats = key_stats.groupBy("log_partition").agg(
        F.sum("messages").alias("messages"),
        sum_or_zero("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min(ranked_key).alias("top"),
    )
    mean_load = messages.groupBy("log_partition").count().agg(avg("count")).scalar()
    offset_span = col("last_offset") - col("first_offset") + 1
    return partition_stats.join(_count_offset_runs(messages), "log_partition").select(
        "log_partition",
        "messages",
        "value_bytes",
        (col("messages") / mean_load).alias("load_ratio"),
        "first_offset",
        "last_offset",
        (col("runs") - 1).alias("holes"),
        (offset_span - col("messages")).alias("missing_offsets"),
        F.hex("top.key").alias("top_key_hex"),
        coalesce(-col("top.rarity"), lit(0)).alias("top_key_messages"),
    )


def _count_offset_runs(messages: DataFrame) -> DataFrame:
    """Count the runs of contiguous offsets in each partition without sorting it.

    Offsets are packed into a bitmap of 64-bit words. A run starts at each set bit whose predecessor
    is unset, and the highest bit of each word is carried into the next word.
    """
    bitmap_words = messages.groupBy(
        "log_partition", shiftright("log_offset", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, int(log_offset & 63)))").alias("bits"))
    with_predecessors = bitmap_words.selectExpr(
        "log_partition",
        "stack(2, word, bits, shiftleft(bits, 1), word + 1, 0L, shiftrightunsigned(bits, 63))"
        " AS (word, bits, preceded)",
    )
    run_starts = with_predecessors.groupBy("log_partition", "word").agg(
        expr("bit_count(bit_or(bits) & ~bit_or(preceded))").alias("starts")
    )
    return run_starts.groupBy("log_partition").agg(F.sum("starts").alias("runs"))


def loss_by_delay(
    messages: DataFrame, delays_minutes: Sequence[int] = DELAY_CHOICES_MINUTES
) -> DataFrame:
    """Count the events that a stream could drop as late, per source and watermark delay.

    Assumes the worst case, in which the watermark is updated after every message.
    """
    # Simultaneous arrivals are ordered by event time, so none of them can make another late.
    order_cols = ["appended_at", "event_time", *LOG_POSITION]
    events = decode_timestamped_events(messages, "source").select(*order_cols, "source")
    late_counts = (
        struct(
            lit(delay).alias("delay_minutes"),
            count_if(
                is_late("event_time", shift_timestamp("front", -delay * MINUTE))
            ).alias("at_risk"),
        )
        for delay in delays_minutes
    )
    source_stats = (
        with_greatest_before(events, order_cols, "event_time", "front")
        .groupBy("source")
        .agg(count("*").alias("events"), array(*late_counts).alias("losses"))
        .select("source", "events", inline("losses"))
    )
    share = (col("at_risk") / col("events")).alias("share")
    return source_stats.select("delay_minutes", "source", "events", "at_risk", share)


def clock_pushers(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find future-dated events that advance the watermark, and count the events they make late.

    `victims` counts the events that arrive within the allowed lateness but fall behind the
    watermark set by the future-dated event.
    """
    order_cols = ["appended_at", *LOG_POSITION]
    events = decode_timestamped_events(messages, "user_id").select(
        *order_cols, "event_time", "user_id"
    )
    event_time = col("event_time")
    prev_max_time = col("front")
    skews_watermark = (prev_max_time.isNull() | (event_time > prev_max_time)) & (
        event_time > shift_timestamp("appended_at", lateness)
    )
    is_on_time = col("appended_at") <= shift_timestamp(event_time, lateness)
    is_falsely_late = is_on_time & is_late(
        event_time, shift_timestamp(prev_max_time, -lateness)
    )
    ahead_seconds = elapsed("appended_at", event_time).alias("ahead_seconds")
    details = struct(*LOG_POSITION, "user_id", "event_time", ahead_seconds)
    # The maximum event time only increases, so each value identifies the event that set it.
    watermark_stats = (
        with_greatest_before(events, order_cols, "event_time", "front")
        .filter(skews_watermark | is_falsely_late)
        .groupBy(greatest(event_time, prev_max_time))
        .agg(
            F.max(when(skews_watermark, details)).alias("pusher"),
            count_if(is_falsely_late).alias("victims"),
        )
    )
    return watermark_stats.filter(isnotnull("pusher")).select("pusher.*", "victims")


def arrival_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarise the lag in seconds from event time to log append, per arrival hour and source.

    Quantiles are approximated with mergeable summaries whose rank error is about `1 / accuracy`.
    """
    lag = elapsed("event_time", "appended_at")
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), accuracy)
    return (
        decode_timestamped_events(messages, "source")
        .groupBy(bucket_start("appended_at", HOUR).alias("arrival_hour"), "source")
        .agg(
            count("*").alias("events"),
            F.min(lag).alias("min_lag"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max(lag).alias("max_lag"),
        )
    )
