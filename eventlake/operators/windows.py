"""Counts per time window and event type, and their coarser rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    isnotnull,
    struct,
    timestamp_micros,
    unix_micros,
)

from eventlake.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    grain_buckets,
    shift_timestamp,
    utc_date,
)


def count_per_window(events: DataFrame, duration: timedelta = MINUTE) -> DataFrame:
    """Count events per tumbling window and type, excluding events with a null `event_time`."""
    start = bucket_start("event_time", duration).alias("window_start")
    by_window = events.filter(isnotnull("event_time")).groupBy(start, "event_type")
    return with_bounds(by_window.agg(count("*").alias("event_count")), duration)


def with_bounds(counts: DataFrame, duration: timedelta = MINUTE) -> DataFrame:
    """Add `window_end` and the partition date, both derived from `window_start`."""
    other_cols = [name for name in counts.columns if name != "window_start"]
    end = shift_timestamp("window_start", duration)
    date = utc_date("window_start")
    return counts.select(
        "window_start", end.alias("window_end"), *other_cols, date.alias("date")
    )


def to_silver(counts: DataFrame) -> DataFrame:
    """Nest the flat window bounds in the silver table's `window` struct."""
    window = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    return counts.select(window.alias("window"), "event_type", "event_count", "date")


def flatten_silver(silver: DataFrame) -> DataFrame:
    """Flatten the silver `window` struct into `window_start` and `window_end`."""
    start = col("window.start")
    end = col("window.end")
    return silver.select(
        start.alias("window_start"),
        end.alias("window_end"),
        "event_type",
        "event_count",
        "date",
    )


def window_totals(silver: DataFrame) -> DataFrame:
    """Sum silver counts per window and type, since separate runs may write rows for the same key."""
    by_window = silver.groupBy(col("window.start").alias("window_start"), "event_type")
    return by_window.agg(F.sum("event_count").alias("event_count"))


def roll_up(silver: DataFrame) -> DataFrame:
    """Roll up minute counts by hour, day and week, with each period's peak minute."""
    # Negate the timestamp so that max() breaks ties on count in favor of the earliest minute.
    peak = struct("event_count", (-unix_micros("window_start")).alias("earliness"))
    hourly_totals = (
        window_totals(silver)
        .groupBy(bucket_start("window_start", HOUR).alias("hour"), "event_type")
        .agg(
            F.sum("event_count").alias("events"),
            count("*").alias("minutes"),
            F.max(peak).alias("peak"),
        )
    )
    return (
        hourly_totals.select(inline(grain_buckets("hour")), "*")
        .groupBy("grain", "bucket_start", "event_type")
        .agg(
            F.sum("events").alias("events"),
            F.sum("minutes").alias("active_minutes"),
            F.max("peak").event_count.alias("peak_count"),
            timestamp_micros(-F.max("peak").earliness).alias("peak_minute"),
        )
    )
