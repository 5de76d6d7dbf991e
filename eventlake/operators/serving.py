"""Deduplication and reconciliation of a search index that stores one document per count revision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    equal_null,
    max_by,
    try_divide,
)

from eventlake.functions.columns import all_not_null
from eventlake.functions.time_parsing import parse_utc_timestamp
from eventlake.functions.times import utc_date
from eventlake.operators.frames import select_with_pushdown_barrier
from eventlake.operators.joins import null_safe_join
from eventlake.operators.ordering import with_position
from eventlake.operators.windows import window_totals, with_bounds
from eventlake.schemas import WINDOW_KEY


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest index document for each window and event type.

    Documents without a count or a parseable window start are ignored. Along with the current
    `event_count` and its `seq_no`, each row has the number of `documents` for the key and the sum
    (`served_count`) and maximum (`highest_count`) of their counts.
    """
    aggregations = {
        "event_count": max_by("event_count", "seq_no"),
        "seq_no": F.max("seq_no"),
        "documents": count("*"),
        "served_count": F.sum("event_count"),
        "highest_count": F.max("event_count"),
    }
    # Each timestamp has only one valid string form, so group by the string and parse once per key.
    by_key = documents.filter(all_not_null("window_start", "event_count")).groupBy(
        *WINDOW_KEY
    )
    latest = by_key.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    parsed_cols = {"window_start": parse_utc_timestamp(col("window_start"))}
    parsed = select_with_pushdown_barrier(
        latest, ["event_type", *aggregations], parsed_cols
    )
    return parsed.filter(all_not_null("window_start")).select(
        *WINDOW_KEY, *aggregations
    )


def totals_by_type(counts: DataFrame) -> DataFrame:
    """Rank all event types by actual event count. Expects one row per window and event type."""
    type_totals = counts.groupBy("event_type").agg(
        F.sum("event_count").alias("events"),
        count_if(col("event_count") > 0).alias("active_windows"),
    )
    ranked = with_position(
        type_totals, [desc("events"), asc_nulls_last("event_type")], "position"
    )
    with_grand_total = ranked.withColumn(
        "total_events", ranked.agg(F.sum("events")).scalar()
    )
    share = try_divide("events", "total_events").alias("share")
    return with_grand_total.select(
        *type_totals.columns, "total_events", share, "position"
    )


def overcount_by_day(documents: DataFrame) -> DataFrame:
    """Compare served counts with deduplicated counts per day and event type."""
    is_regressed = col("event_count") < col("highest_count")
    return (
        get_latest_documents(documents)
        .groupBy(utc_date("window_start").alias("date"), "event_type")
        .agg(
            F.sum("documents").alias("documents"),
            count("*").alias("windows"),
            F.sum("served_count").alias("served_events"),
            F.sum("event_count").alias("current_events"),
            try_divide(F.sum("served_count"), F.sum("event_count")).alias("inflation"),
            count_if(is_regressed).alias("regressed_windows"),
        )
    )


def find_repairs_from_silver(counts: DataFrame, silver: DataFrame) -> DataFrame:
    """Return silver totals whose served count (`previous_count`) is missing or different."""
    served_counts = counts.select(
        *WINDOW_KEY, col("event_count").alias("previous_count")
    )
    joined = null_safe_join(window_totals(silver), served_counts, WINDOW_KEY, "left")
    return with_bounds(joined.filter(~equal_null("event_count", "previous_count")))
