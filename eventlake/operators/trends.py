"""Traffic trends computed from the silver counts.

Every window function here runs over a single series of hourly or daily totals, so its partition
size is bounded by the time range rather than by traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from eventlake.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    to_micros,
    shift_timestamp,
    utc_date,
)
from eventlake.operators.frames import explode_time_range
from eventlake.operators.joins import salted_lookup
from eventlake.session import shuffle_partitions
from eventlake.sources.workspace import materialize


def hourly_trends(silver: DataFrame) -> DataFrame:
    """Compute zero-filled hourly event counts and a 24-hour moving average, overall and per type."""
    series_keys = ("scope", "event_type")
    scopes = stack(lit(2), lit("type"), "event_type", lit("all"), lit(None))
    hourly_totals = (
        silver.select(scopes.alias(*series_keys), _hour(), "event_count")
        .groupBy(*series_keys, "hour")
        .agg(F.sum("event_count").alias("events"))
        # Gap filling multiplies the rows, so prevent AQE from coalescing these small partitions.
        .repartition(shuffle_partitions(silver.sparkSession), *series_keys)
    )
    next_active_hour = lead("hour").over(
        Window.partitionBy(*series_keys).orderBy("hour")
    )
    intervals = hourly_totals.withColumn(
        "until", coalesce(shift_timestamp(next_active_hour, -HOUR), "hour")
    )
    events = when(col("hour_start") == col("hour"), col("events")).otherwise(0)
    filled = explode_time_range(intervals, "hour_start", "hour", "until", HOUR)
    filled = filled.select(*series_keys, "hour_start", events.alias("events"))
    # A sliding frame is recomputed for every row; subtracting two running totals is equivalent.
    series_window = Window.partitionBy(*series_keys).orderBy("hour_start")
    running_total = F.sum("events").over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_24h = col("so_far") - lag("so_far", 24, 0).over(series_window)
    average_24h = total_24h / least(row_number().over(series_window), lit(24))
    return (
        filled.withColumn("so_far", running_total)
        .withColumn("average_24h", average_24h)
        .drop("so_far")
    )


def daily_ranking(silver: DataFrame) -> DataFrame:
    """Rank event types within each day, with their share and week-over-week growth.

    A day can have any number of types but few distinct totals: k distinct totals require at least
    k(k-1)/2 events. The distinct totals are therefore ranked and then joined back to the types.
    """
    daily = silver.groupBy(utc_date("window.start").alias("date"), "event_type")
    daily = materialize(daily.agg(F.sum("event_count").alias("events")))
    events = col("events")
    tie_count = col("count")
    week_ago_events = col("week_ago_events")
    day_window = Window.partitionBy("date")
    distinct_totals = daily.groupBy("date", "events").count()
    distinct_totals = distinct_totals.select(
        "date",
        "events",
        try_divide(events, F.sum(events * tie_count).over(day_window)).alias("share"),
        (
            F.sum(tie_count).over(day_window.orderBy(events.desc())) - tie_count + 1
        ).alias("day_rank"),
    )
    week_ago_window = (
        Window.partitionBy("event_type").orderBy(unix_date("date")).rangeBetween(-7, -7)
    )
    return (
        salted_lookup(
            daily, distinct_totals, ["date", "events"], spread_by=["event_type"]
        )
        .withColumn(
            "week_ago_events", coalesce(F.sum(events).over(week_ago_window), lit(0))
        )
        .withColumn("growth", try_divide(events - week_ago_events, week_ago_events))
    )


def hourly_anomalies(
    silver: DataFrame, baseline_days: int = 7, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Flag hours in which an event type's count is over `factor` times above or below its baseline.

    The baseline is the mean for the same hour of day over the previous `baseline_days` days. The
    larger of the count and the baseline must reach `min_events`. Each active hour is exploded to
    the later hours whose baseline includes it, which detects outages without a cross join of all
    types and hours.
    """
    events = col("events")
    baseline_total = col("usual_total")
    day_offset = explode(sequence(lit(0), lit(baseline_days))).alias("days_later")
    is_same_day = col("days_later") == 0
    target_hour = timestamp_micros(
        unix_micros("hour") + col("days_later") * to_micros(DAY)
    )
    first_hour = shift_timestamp(F.min("hour"), baseline_days * DAY)
    last_hour = F.max("hour")
    bounds = (
        silver.select(_hour())
        .agg(struct(first_hour.alias("first"), last_hour.alias("last")))
        .scalar()
    )
    hourly_totals = (
        silver.groupBy("event_type", _hour())
        .agg(F.sum("event_count").alias("events"))
        .select("*", day_offset)
        .filter(target_hour.between(bounds["first"], bounds["last"]))
        .groupBy("event_type", target_hour.alias("hour_start"))
        .agg(
            F.sum(when(is_same_day, events).otherwise(0)).alias("events"),
            F.sum(when(is_same_day, 0).otherwise(events)).alias("usual_total"),
        )
    )
    # Scale both sides by the number of days to keep the comparisons in integer arithmetic.
    scaled_events = events * baseline_days
    scaled_min = min_events * baseline_days
    is_spike = (scaled_events >= scaled_min) & (scaled_events > baseline_total * factor)
    is_drop = (baseline_total >= scaled_min) & (scaled_events * factor < baseline_total)
    return hourly_totals.filter(is_spike | is_drop).select(
        "event_type",
        "hour_start",
        "events",
        (baseline_total / baseline_days).alias("baseline"),
        when(is_spike, "spike").otherwise("drop").alias("kind"),
    )


def _hour() -> Column:
    return bucket_start("window.start", HOUR).alias("hour")
