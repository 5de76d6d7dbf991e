"""Incrementally maintain a table of daily event and distinct user counts per event type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    when,
)

from eventlake.functions.columns import all_not_null
from eventlake.operators.frames import with_event_date
from eventlake.sources.lake import Lake
from eventlake.sources.tables import LakeTable
from eventlake.sources.workspace import scratch_table


def open_daily_metrics(lake: Lake) -> LakeTable:
    """Open the daily metrics table. Each row lists the origins of its contributing deliveries."""
    return lake.table(
        "gold/daily_metrics",
        "date DATE, event_type STRING, events BIGINT, users BIGINT, origins ARRAY<STRING>",
    )


def open_delivery_ledger(lake: Lake) -> LakeTable:
    """Open the ledger that stores each delivery's counts per date, event type and user."""
    return lake.table(
        "gold/daily_user_counts",
        "event_type STRING, user_id STRING, events BIGINT, date DATE, origin STRING, "
        "delivery BIGINT",
        partition_by=("date", "origin", "delivery"),
    )


def apply_delivery(events: DataFrame, delivery: int, origin: str, lake: Lake) -> None:
    """Apply a delivery (a batch of events), overwriting only the affected date partitions.

    Each origin, such as a historical load or a stream, numbers its own deliveries. Distinct user
    counts are not additive, so affected dates are recomputed from the ledger. This makes the
    operation idempotent, even after a partial failure.
    """
    ledger = open_delivery_ledger(lake)
    dated_events = with_event_date(events.filter(all_not_null("event_time")))
    user_counts = dated_events.groupBy("date", "event_type", "user_id").agg(
        count("*").alias("events")
    )
    with scratch_table(user_counts) as counts:
        partition_values = {"origin": lit(origin), "delivery": lit(delivery)}
        ledger.replace_partitions(counts.withColumns(partition_values))
        daily_groups = ledger.read_partitions_of(counts).groupBy("date", "event_type")
    daily_totals = daily_groups.agg(
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("users"),
        sort_array(collect_set("origin")).alias("origins"),
    )
    open_daily_metrics(lake).replace_partitions(daily_totals)


def read_changes_excluding_origin(lake: Lake, origin: str) -> DataFrame:
    """Read the daily metrics, labeling each row as inserted, updated or kept by other origins."""
    change = (
        when(~array_contains("origins", origin), "inserted")
        .when(size("origins") > 1, "updated")
        .otherwise("kept")
    )
    df = open_daily_metrics(lake).read()
    return df.select("date", "event_type", "events", "users", change.alias("change"))
