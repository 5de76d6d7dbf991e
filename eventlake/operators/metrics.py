"""The four serving-layer metrics.

The input is serving documents: raw search index documents, changelog revisions, or a table with
one row per window and event type. Each metric follows the index's definition, which counts
*documents*, so revisions inflate the results for all but the last kind of input.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    row_number,
)

from eventlake.functions.columns import sum_or_zero
from eventlake.functions.time_parsing import parse_date
from eventlake.functions.times import (
    HOUR,
    bucket_start,
    format_utc_timestamp,
    elapsed,
    utc_midnight,
)
from eventlake.operators.frames import select_with_pushdown_barrier, explode_time_range
from eventlake.sources.workspace import materialize

# Label served with the "active users" metric.
ACTIVE_DEFINITION = "Active windows with event_count > 0"
# Search index defaults: ten aggregation buckets, and total hits capped at 10,000.
TOP_TYPES = 10
COUNT_CAP = 10_000


def active_windows(documents: DataFrame) -> DataFrame:
    """Count documents with a positive event count. Served as "active users"."""
    active_documents = documents.filter(col("event_count") > 0)
    active_count = active_documents.agg(F.count("window_start").alias("active_users"))
    return active_count.withColumn("definition", lit(ACTIVE_DEFINITION))


def document_count(documents: DataFrame, cap: int | None = COUNT_CAP) -> DataFrame:
    """Count documents, reporting at most `cap`. Served as "event count"."""
    count = F.count("*") if cap is None else least(F.count("*"), lit(cap))
    return documents.agg(count.alias("events"))


def events_by_type(
    documents: DataFrame,
    size: int = TOP_TYPES,
    rank_by: Literal["documents", "events"] = "documents",
) -> DataFrame:
    """Sum event counts for the top `size` event types, excluding documents with a null type."""
    return _rank_top_types(documents.withColumn("documents", lit(1)), size, rank_by)


def _rank_top_types(counts: DataFrame, size: int, rank_by: str) -> DataFrame:
    order_by = (desc(rank_by), "event_type")
    top_types = (
        counts.filter(isnotnull("event_type"))
        .groupBy("event_type")
        .agg(
            F.sum("documents").alias("documents"),
            sum_or_zero("event_count").alias("events"),
        )
        .orderBy(*order_by)
        .limit(size)
    )
    position = row_number().over(Window.orderBy(*order_by))
    return top_types.select(position.alias("position"), "event_type", "events")


def activity_histogram(documents: DataFrame, time: Column | None = None) -> DataFrame:
    """Sum event counts per hour in chronological order, filling gaps with zeros.

    The served histogram buckets by the `date` field, so each day's total falls at midnight.
    Pass `time`, such as the window start, to bucket at a finer granularity.
    """
    hourly_totals = _hourly_totals(documents, time)
    bounds = hourly_totals.agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    time_spine = explode_time_range(bounds, "hour", "first", "last", HOUR)
    histogram = time_spine.join(hourly_totals, "hour", "left").select(
        (F.round(elapsed("first", "hour", HOUR)).cast("long") + 1).alias("position"),
        _hour_label().alias("window"),
        coalesce("events", lit(0)).alias("events"),
    )
    return histogram.orderBy("position")


def served_metrics(documents: DataFrame) -> DataFrame:
    """Return all four metrics as (metric, label, value) rows, omitting empty hours.

    The documents are scanned once and pre-aggregated by date and event type for all four metrics.
    """
    is_active = (col("event_count") > 0) & isnotnull("window_start")
    daily_counts = materialize(
        documents.groupBy("date", "event_type").agg(
            F.count("*").alias("documents"),
            count_if(is_active).alias("active"),
            F.sum("event_count").alias("event_count"),
        )
    )

    def to_metric_rows(
        metric: str, df: DataFrame, label: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            lit(metric).alias("metric"),
            label.alias("label"),
            col(value_col).alias("value"),
        )

    active_count = daily_counts.agg(sum_or_zero("active").alias("documents"))
    capped_count = daily_counts.agg(
        least(sum_or_zero("documents"), lit(COUNT_CAP)).alias("documents")
    )
    top_types = _rank_top_types(daily_counts, TOP_TYPES, "documents")
    return (
        to_metric_rows("active_users", active_count, lit(""), "documents")
        .union(to_metric_rows("event_count", capped_count, lit(""), "documents"))
        .union(to_metric_rows("events_by_type", top_types, col("event_type"), "events"))
        .union(
            to_metric_rows(
                "activity_windows",
                _hourly_totals(daily_counts),
                _hour_label(),
                "events",
            )
        )
    )


def _hourly_totals(documents: DataFrame, time: Column | None = None) -> DataFrame:
    if time is None:
        # Aggregate first so that each distinct date is parsed once, not once per document.
        documents = documents.groupBy("date").agg(
            F.sum("event_count").alias("event_count")
        )
        time = utc_midnight(parse_date(col("date").cast("string")))
    bucketed = select_with_pushdown_barrier(
        documents, ["event_count"], {"hour": bucket_start(time, HOUR)}
    )
    by_hour = bucketed.filter(isnotnull("hour")).groupBy("hour")
    return by_hour.agg(sum_or_zero("event_count").alias("events"))


def _hour_label() -> Column:
    return concat(format_utc_timestamp("hour", "T"), lit(".000Z"))
