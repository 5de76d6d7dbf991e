"""User journey analysis: sessions, event transitions, funnels and attribution.

A single user id can account for a third of all events, so these operators avoid sorting a hot
user's events in one task. They process short time buckets first, then combine at most two rows per
bucket.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from eventlake.functions.columns import all_not_null
from eventlake.functions.times import (
    MINUTE,
    SECOND,
    bucket_start,
    elapsed,
    to_micros,
    micros_between,
    shift_timestamp,
)
from eventlake.operators.audience import filter_with_user_and_time
from eventlake.operators.frames import with_event_date
from eventlake.operators.joins import salted_lookup, split_off_hot_keys
from eventlake.operators.medians import exact_median
from eventlake.schemas import LOG_POSITION
from eventlake.sources.workspace import materialize

SESSION_GAP = 30 * MINUTE
CLICK_LOOKBACK = 10 * MINUTE
# Maps each funnel step's output column to the event type that completes the step.
PURCHASE_FUNNEL = {"viewed": "view", "clicked": "click", "purchased": "purchase"}

_CLICK_BUCKET_SIZE = 10 * SECOND
_STEP_ORDER = ("event_time", "event_type")


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions separated by more than `gap` of inactivity.

    A time bucket of size `gap` cannot contain a session boundary, so events are pre-aggregated per
    bucket before the shuffle and only the aggregates are sorted.
    """
    sort_key = struct("event_time", isnull("event_type").alias("untyped"), "event_type")
    buckets = (
        filter_with_user_and_time(events)
        .groupBy("user_id", bucket_start("event_time", gap).alias("slice"))
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    idle_micros = micros_between(
        lag("last.event_time").over(user_window), "first.event_time"
    )
    return (
        buckets.withColumn("opens", when(idle_micros <= to_micros(gap), 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first").event_time.alias("session_start"),
            F.max("last").event_time.alias("session_end"),
            F.min("first").event_type.alias("entry_type"),
            F.max("last").event_type.alias("exit_type"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
    )


def pair_consecutive_events(events: DataFrame) -> DataFrame:
    """Pair each event that has a type with the user's next one, ordered by time and then type.

    Each row represents `steps` identical transitions from `from_type` to `to_type`, each taking
    `gap_micros`. For a user's last event, `to_type` and `gap_micros` are null.
    """
    typed_events = (
        filter_with_user_and_time(events)
        .filter(all_not_null("event_type"))
        .select("user_id", *_STEP_ORDER)
    )
    hot_user_events, other_events = split_off_hot_keys(typed_events, "user_id")
    paired = other_events.withColumns({"next": _next_event("user_id"), "steps": lit(1)})
    return paired.unionByName(_with_next_event(hot_user_events)).select(
        "user_id",
        col("event_type").alias("from_type"),
        col("next.event_type").alias("to_type"),
        micros_between("event_time", "next.event_time").alias("gap_micros"),
        "steps",
    )


def _next_event(*partition_cols: str) -> Column:
    return lead(struct(*_STEP_ORDER)).over(
        Window.partitionBy(*partition_cols).orderBy(*_STEP_ORDER)
    )


def _with_next_event(events: DataFrame) -> DataFrame:
    """Find the `next` event among duplicates, then within each minute, then across minutes."""
    minute_window = Window.partitionBy("user_id", "minute").orderBy(*_STEP_ORDER)
    paired = (
        events.groupBy(
            "user_id", bucket_start("event_time", MINUTE).alias("minute"), *_STEP_ORDER
        )
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "next": _next_event("user_id", "minute"),
                "number": row_number().over(minute_window),
            }
        )
    )
    is_boundary = (col("number") == 1) | isnull("next")
    boundary_rows = paired.filter(is_boundary).withColumn(
        "next", coalesce("next", _next_event("user_id"))
    )
    to_next = (col("next"), expr("1L"))
    to_duplicate = (struct(*_STEP_ORDER), col("copies") - 1)
    return (
        paired.filter(~is_boundary)
        .unionByName(boundary_rows)
        .select(
            *events.columns,
            stack(lit(2), *to_next, *to_duplicate).alias("next", "steps"),
        )
        .filter(col("steps") > 0)
    )


def count_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the count, share and mean duration of event type transitions within sessions."""
    total_gap_seconds = F.sum(col("gap_micros").cast("double")) / to_micros(SECOND)
    transitions = materialize(
        pair_consecutive_events(events)
        .filter(col("gap_micros") <= to_micros(gap))
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("steps").alias("transitions"),
            count_distinct("user_id").alias("users"),
            (total_gap_seconds / F.sum("steps")).alias("mean_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_type").agg(
        F.sum("transitions").alias("leaving")
    )
    share = (col("transitions") / col("leaving")).alias("share")
    return salted_lookup(
        transitions, outgoing_totals, ["from_type"], spread_by=["to_type"]
    ).select("from_type", "to_type", "transitions", "users", share, "mean_seconds")


def daily_funnel(
    events: DataFrame, funnel: Mapping[str, str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users per day who complete each funnel step strictly after the previous one.

    `conversion` is the conversion rate from the first step to the last, and `median_seconds` is the
    exact median time to convert.
    """
    user_day_keys = ["date", "user_id"]
    step_names, (first_type, *later_types) = list(funnel), funnel.values()
    in_funnel = col("event_type").isin(*funnel.values())
    funnel_events = (
        filter_with_user_and_time(events)
        .filter(in_funnel)
        .select("user_id", *_STEP_ORDER)
    )
    # Filter up front: joins would infer this for only some consumers of a stage, preventing reuse.
    dated_events = with_event_date(materialize(funnel_events.distinct())).filter(
        all_not_null("date")
    )

    def filter_by_type(event_type: str) -> DataFrame:
        return dated_events.filter(col("event_type") == event_type).select(
            *user_day_keys, "event_time"
        )

    earliest_time = F.min("event_time").alias("reached")
    stages = [
        filter_by_type(first_type)
        .groupBy(*user_day_keys)
        .agg(earliest_time, earliest_time.alias("started"))
    ]
    for event_type in later_types:
        joined = salted_lookup(
            filter_by_type(event_type),
            stages[-1],
            user_day_keys,
            ["event_time"],
            how="inner",
        )
        by_user_day = joined.filter(col("event_time") > col("reached")).groupBy(
            *user_day_keys
        )
        stages.append(by_user_day.agg(earliest_time, F.min("started").alias("started")))

    duration_micros = micros_between("started", "reached").alias("took")
    labelled_stages = (
        stage.select("date", lit(name).alias("step"), duration_micros)
        for name, stage in zip(step_names, stages, strict=True)
    )
    completed_steps = materialize(reduce(DataFrame.union, labelled_stages))
    user_counts = completed_steps.groupBy("date").agg(
        *(count_if(col("step") == name).alias(name) for name in step_names)
    )
    conversions = completed_steps.filter(col("step") == step_names[-1])
    medians = exact_median(conversions, ["date"], "took", band=to_micros(SECOND))
    return user_counts.join(medians, "date", "left").select(
        *user_counts.columns,
        (col(step_names[-1]) / col(step_names[0])).alias("conversion"),
        (col("median") / to_micros(SECOND)).alias("median_seconds"),
    )


def last_click_before_purchase(
    events: DataFrame, lookback: timedelta = CLICK_LOOKBACK
) -> DataFrame:
    """Attribute each purchase message to the user's last click within `lookback`, if any."""
    is_click = col("event_type") == "click"
    is_purchase = col("event_type") == "purchase"
    timeline = (
        events.filter(is_click | is_purchase)
        .groupBy("user_id", "event_time")
        .agg(
            F.max(when(is_click, col("event_time"))).alias("mark"),
            bool_or(is_purchase).alias("wanted"),
        )
    )
    last_clicks = forward_fill_marks(timeline, _CLICK_BUCKET_SIZE).withColumnRenamed(
        "mark", "click_time"
    )
    last_clicks = last_clicks.filter(
        col("event_time") <= shift_timestamp("click_time", lookback)
    )
    purchases = events.filter(is_purchase)
    attributed = salted_lookup(
        purchases, last_clicks, ["user_id", "event_time"], LOG_POSITION
    )
    return attributed.withColumn(
        "seconds_since_click", elapsed("click_time", "event_time")
    )


def forward_fill_marks(timeline: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Forward-fill `mark` per user in event-time order and return the rows flagged as `wanted`.

    Expects one row per `user_id` and `event_time`, with `mark` increasing over time. A self-join
    would be quadratic for hot users, so rows are sorted within short time buckets instead, and each
    bucket is seeded with the last `mark` from earlier buckets.
    """
    bucketed = timeline.withColumn("slice", bucket_start("event_time", bucket_size))
    user_window = Window.partitionBy("user_id").orderBy("slice")
    seed_rows = (
        bucketed.groupBy("user_id", "slice")
        .agg(F.max("mark").alias("mark"), bool_or("wanted").alias("wanted"))
        .withColumn(
            "mark",
            F.max("mark").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter("wanted")
        .drop("wanted")
    )
    bucket_window = Window.partitionBy("user_id", "slice").orderBy(
        asc_nulls_first("event_time")
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("mark", F.max("mark").over(bucket_window))
        .filter("wanted")
        .select("user_id", "event_time", "mark")
    )
