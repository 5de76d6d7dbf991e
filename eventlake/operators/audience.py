"""Exact counts of active users over time.

Each operator pre-aggregates events to one row per user and period before the shuffle. This avoids
skew: a user with a third of all events costs no more than one who visits every day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from eventlake.functions.columns import all_not_null, sum_or_zero
from eventlake.functions.times import (
    HOUR,
    WEEK,
    bucket_start,
    grain_buckets,
    utc_date,
    utc_hour,
    utc_weekday,
)
from eventlake.operators.frames import with_event_date
from eventlake.session import shuffle_partitions

# A type is frequent if it exceeds this share of all events, which bounds the number of such types.
_FREQUENT_TYPE_THRESHOLD = 0.05


def filter_with_user_and_time(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `user_id` and `event_time`."""
    return events.filter(all_not_null("user_id", "event_time"))


def active_users(events: DataFrame) -> DataFrame:
    """Count distinct users and events per hour, day and week, overall and per source."""
    by_hour = filter_with_user_and_time(events).groupBy(
        bucket_start("event_time", HOUR).alias("hour"), "source", "user_id"
    )
    # Partition by user so the six grain/scope combinations need no further shuffle of user ids.
    by_user = by_hour.count().repartition("user_id")
    scopes = stack(lit(2), lit("source"), "source", lit("all"), lit(None))
    expanded = by_user.select(inline(grain_buckets("hour")), "*").select(
        "grain", "bucket_start", scopes.alias("scope", "source"), "user_id", "count"
    )
    return expanded.groupBy("grain", "bucket_start", "scope", "source").agg(
        count_distinct("user_id").alias("active_users"), F.sum("count").alias("events")
    )


def trailing_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users over each trailing window, for every date with activity.

    Each visit covers its user until their next one. Visits are aggregated by date and days covered,
    and only this small aggregate is exploded over the following days. `stickiness` is the ratio of
    users in the shortest window to users in the longest.
    """
    max_days = max(window_days)
    next_visit = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    covered_days = least(datediff(next_visit, "date"), lit(max_days)).alias("stands")
    visit_counts = (
        _distinct_user_dates(events)
        .select("date", covered_days)
        .groupBy("date", "stands")
        .count()
    )
    age = col("age")
    user_counts = (
        sum_or_zero(when(age < days, col("count"))).alias(f"users_{days}d")
        for days in window_days
    )
    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("date", age).alias("date"))
        .agg(*user_counts, F.min(age).alias("youngest"))
        .filter(col("youngest") == 0)
        .drop("youngest")
        .withColumn(
            "stickiness", col(f"users_{min(window_days)}d") / col(f"users_{max_days}d")
        )
    )


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Compute day-N retention for each cohort of users first seen on the same date."""
    cohort_date = F.min("date").over(Window.partitionBy("user_id"))
    retained_counts = (
        _distinct_user_dates(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("retained_users"))
    )
    # Every member is active on the cohort's first day, so the maximum count is the cohort size.
    cohort_size = (
        F.max("retained_users")
        .over(Window.partitionBy("cohort_date"))
        .alias("cohort_users")
    )
    cohorts = retained_counts.select(
        "cohort_date", "day_offset", cohort_size, "retained_users"
    )
    return cohorts.withColumn("retention", col("retained_users") / col("cohort_users"))


def growth_by_week(events: DataFrame) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count churned users."""
    user_weeks = _distinct_user_dates(events, bucket_start("event_time", WEEK))
    previous_active_week = lag("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    gap_days = col("days_away")
    weekly_counts = (
        user_weeks.withColumn("days_away", datediff("date", previous_active_week))
        .groupBy("date")
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == WEEK.days).alias("retained_users"),
            count_if(gap_days > WEEK.days).alias("returning_users"),
        )
    )
    # Emit each week's counts for both that week and the next, which may have no active users.
    is_current = col("days_later") == 0
    metrics = {
        name: sum_or_zero(when(is_current, col(name)))
        for name in weekly_counts.drop("date").columns
    }
    churned = (
        sum_or_zero(when(~is_current, col("active_users"))) - metrics["retained_users"]
    )
    return (
        weekly_counts.withColumn("days_later", explode(lit([0, WEEK.days])))
        .groupBy(date_add("date", "days_later").alias("week_start"))
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            churned.alias("lost_users"),
        )
    )


def weekly_heatmap(events: DataFrame) -> DataFrame:
    """Count events, users and active dates in each of the 168 hours of the week."""
    cell_keys = ("weekday", "hour_of_day")
    bucketed = events.filter(all_not_null("event_time")).select(
        utc_weekday("event_time").alias("weekday"),
        utc_hour("event_time").alias("hour_of_day"),
        utc_date("event_time").alias("date"),
        "user_id",
    )
    traffic = bucketed.groupBy(*cell_keys).agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("date").alias("active_dates"),
    )
    grid = events.sparkSession.range(WEEK // HOUR, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour_of_day"
    )
    cells = grid.join(traffic, list(cell_keys), "left").fillna(0)
    share = try_divide("events", F.sum("events").over(Window.partitionBy()))
    return cells.select(
        *cell_keys, "events", "users", "active_dates", share.alias("share")
    )


def dashboard_cube(events: DataFrame) -> DataFrame:
    """Count events and users for every combination of date, source and type.

    `rolled_up` is a bitmask of the dimensions that a row aggregates over: 4 date, 2 source, 1 type.
    `cube` would shuffle every user id eight times. Here only the type, which has a long tail, is
    rolled up before the shuffle; the other two dimensions are rolled up within each partition.
    Until then, frequent types are pivoted into columns of the all-types row.
    """
    dimensions = ("rolled_up", "date", "source", "event_type")
    frequent_types = {
        f"count_{i}": event_type
        for i, event_type in enumerate(_find_frequent_types(events))
    }
    type_counts = (
        count_if(col("kind") == event_type).alias(name)
        for name, event_type in frequent_types.items()
    )
    facts = with_event_date(events).withColumn("rolled_up", lit(0))
    cells = (
        _add_rollup_rows(facts.withColumn("kind", col("event_type")), "event_type", 1)
        .filter(
            isnull("event_type")
            | ~col("event_type").isin(list(frequent_types.values()))
        )
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("count"), *type_counts)
        # Rows are exploded after this shuffle, so set the partition count to prevent AQE coalescing.
        .repartition(shuffle_partitions(events.sparkSession), "user_id", "event_type")
    )
    cube = (
        _add_rollup_rows(_add_rollup_rows(cells, "source", 2), "date", 4)
        .groupBy(*dimensions, "user_id")
        .agg(*(F.sum(name).alias(name) for name in ("count", *frequent_types)))
    )
    return (
        _unpivot_types(cube, frequent_types)
        .groupBy(*dimensions)
        .agg(F.sum("count").alias("events"), count("user_id").alias("users"))
    )


def _find_frequent_types(events: DataFrame) -> list[str]:
    counts = events.groupBy("event_type").count()
    frequent_types = counts.filter(
        col("count") > _FREQUENT_TYPE_THRESHOLD * counts.agg(F.sum("count")).scalar()
    )
    return sorted({row.event_type for row in frequent_types.collect()} - {None})


def _unpivot_types(cells: DataFrame, type_by_column: Mapping[str, str]) -> DataFrame:
    """Unpivot the per-type count columns into additional rows, dropping zero counts."""
    stack_args = ["rolled_up", "event_type", "count"]
    for name, event_type in type_by_column.items():
        stack_args += [col("rolled_up") - 1, lit(event_type), name]
    stacked = stack(lit(len(type_by_column) + 1), *stack_args).alias(
        "rolled_up", "event_type", "count"
    )
    return cells.select("date", "source", "user_id", stacked).filter(col("count") > 0)


def _add_rollup_rows(df: DataFrame, dimension: str, bit: int) -> DataFrame:
    """Add a copy of each row with `dimension` set to null and its bit set in `rolled_up`."""
    dimension_value = when(col("bit") == 0, col(dimension))
    exploded = df.withColumn("bit", explode(lit([0, bit])))
    return exploded.withColumns(
        {dimension: dimension_value, "rolled_up": col("rolled_up") + col("bit")}
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Summarise each user: totals, first and last event, longest daily streak and main source."""
    valid_events = filter_with_user_and_time(events)
    user_days = valid_events.groupBy(
        "user_id", utc_date("event_time").alias("date")
    ).agg(
        count("*").alias("events"),
        count_if(col("event_type") == "purchase").alias("purchases"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(user_window)).eqNullSafe(1)
    profiles = (
        user_days.withColumn("restart", when(~is_consecutive, col("date")))
        .withColumn("streak", datediff("date", F.max("restart").over(user_window)) + 1)
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("active_days"),
            F.max("streak").cast("long").alias("longest_streak"),
        )
    )
    source_counts = (
        valid_events.filter(all_not_null("source")).groupBy("user_id", "source").count()
    )
    main_source = F.min(struct(-col("count"), "source")).source.alias("main_source")
    return profiles.join(
        source_counts.groupBy("user_id").agg(main_source), "user_id", "left"
    )


def _distinct_user_dates(
    events: DataFrame, time_col: Column | str = "event_time"
) -> DataFrame:
    return (
        filter_with_user_and_time(events)
        .select("user_id", utc_date(time_col).alias("date"))
        .distinct()
    )
