"""Data quality of the lake: missing fields, repeated events and counts that disagree."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    struct,
    when,
)

from eventlake.functions.columns import all_of, is_non_empty, all_not_null, sum_or_zero
from eventlake.functions.maps import deduplicate_map_keys
from eventlake.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    shift_timestamp,
    utc_date,
)
from eventlake.operators.joins import salted_lookup
from eventlake.operators.ordering import with_greatest_before
from eventlake.operators.windows import flatten_silver
from eventlake.schemas import EVENT_FIELDS, LOG_POSITION, WINDOW_KEY

# What tells two events apart, in the order that picks the first of several copies.
_CONTENT_COLUMNS = ("event_time", "user_id", "event_type", "source")


def daily_quality(bronze: DataFrame) -> DataFrame:
    """Count unreadable rows, missing fields and repeated ids in each date partition."""
    has = {
        name: is_non_empty(name)
        for name in ("event_id", "user_id", "event_type", "source")
    }
    has["event_time"] = all_not_null("event_time")
    usable_id = when(has["event_id"], col("event_id"))
    return bronze.groupBy("date").agg(
        count("*").alias("row_count"),
        count_if(all_of(isnull(name) for name in EVENT_FIELDS)).alias(
            "unreadable_rows"
        ),
        *(count_if(~there).alias(f"no_{name}") for name, there in has.items()),
        (count(usable_id) - count_distinct(usable_id)).alias("repeated_ids"),
        (count_if(all_of(has.values())) / count("*")).alias("complete_share"),
    )


def deduplicate_by_event_id(bronze: DataFrame) -> DataFrame:
    """Keep the earliest row of each event id, with all its columns.

    `copies` tells how many rows had the id, and `conflicting` whether they describe different
    events. Rows without an id cannot be matched and all stay. This is an aggregation rather than
    a window, so a much-repeated id shrinks before the shuffle.
    """
    content = struct(
        *(part for name in _CONTENT_COLUMNS for part in (isnull(name), col(name)))
    )
    others = [
        name
        for name in bronze.columns
        if name not in ("event_id", "metadata", *_CONTENT_COLUMNS)
    ]
    # Maps have no order, so the metadata takes part as a list and breaks the remaining ties.
    entries = map_entries(deduplicate_map_keys(col("metadata")))
    row = struct(content.alias("content"), *others, entries.alias("entries"))
    events = (
        bronze.filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            F.min(row).alias("first"),
            F.max(content).alias("last"),
            count("*").alias("copies"),
        )
        .select(
            "event_id",
            *(f"first.content.{name}" for name in _CONTENT_COLUMNS),
            *(f"first.{name}" for name in others),
            map_from_entries("first.entries").alias("metadata"),
            "copies",
            (col("first.content") != col("last")).alias("conflicting"),
        )
    )
    single = {"copies": lit(1).cast("long"), "conflicting": lit(False)}
    return (
        bronze.filter(~is_non_empty("event_id")).withColumns(single).unionByName(events)
    )


def classify_merge_actions(events: DataFrame, bronze: DataFrame) -> DataFrame:
    """Decide for each decoded message what a merge into bronze by event id does with it.

    The `action` is no_id, present (bronze has the id), inserted (the first arrival of a new id)
    or repeat (a later one). `bronze_rows` is the number of rows that the id has afterwards.
    """
    arrival = struct("appended_at", *LOG_POSITION)
    identified = events.filter(is_non_empty("event_id"))
    ids = identified.groupBy("event_id").agg(F.min(arrival).alias("_first"))
    stored = bronze.groupBy("event_id").agg(count("*").alias("_stored"))
    known = ids.join(stored, "event_id", "left")
    action = (
        when(isnotnull("_stored"), "present")
        .when(arrival == col("_first"), "inserted")
        .otherwise("repeat")
    )
    rows_after = coalesce("_stored", lit(1)).alias("bronze_rows")
    decided = salted_lookup(identified, known, ["event_id"], spread_by=LOG_POSITION)
    decided = decided.select(*events.columns, action.alias("action"), rows_after)
    unidentified = events.filter(~is_non_empty("event_id")).withColumn(
        "action", lit("no_id")
    )
    return decided.unionByName(unidentified, allowMissingColumns=True)


def find_count_mismatches(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find the minutes and types whose silver count is not the number of raw events.

    Only dates that both tables cover are compared. The `status` is missing (no silver row),
    orphan (no raw event), short or excess.
    """
    raw, counted = _key_by_minute(bronze, silver)
    date = utc_date("window_start").alias("date")
    shared_dates = (
        raw.select(date).distinct().intersect(counted.select(date).distinct())
    )
    compared = (
        raw.unionByName(counted, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            count("raw").alias("bronze_events"),
            sum_or_zero("event_count").alias("silver_events"),
            count("event_count").alias("silver_rows"),
        )
        .filter(col("bronze_events") != col("silver_events"))
    )
    status = (
        when(col("silver_rows") == 0, "missing")
        .when(col("bronze_events") == 0, "orphan")
        .when(col("silver_events") < col("bronze_events"), "short")
        .otherwise("excess")
    )
    # One value per calendar day. As a filter it reaches both scans, before anything is shuffled.
    covered = array_contains(shared_dates.agg(collect_list("date")).scalar(), date)
    return compared.filter(covered).withColumn("status", status)


def find_outages(
    bronze: DataFrame, silver: DataFrame, at_least: timedelta = HOUR
) -> DataFrame:
    """Find the long stretches between two silver rows in which no minute was counted.

    `raw_events` is how many events bronze holds for the stretch: what a backfill would recover.
    """
    raw, counted = _key_by_minute(bronze, silver)
    minutes = (
        raw.unionByName(counted, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            when(count("event_count") > 0, col("window_start")).alias("counted"),
            when(count("event_count") == 0, count("raw")).alias("uncounted"),
        )
    )
    return (
        with_greatest_before(minutes, ["window_start"], "counted", "last_counted")
        .groupBy(shift_timestamp("last_counted", MINUTE).alias("outage_start"))
        .agg(
            F.max("counted").alias("outage_end"),
            sum_or_zero("uncounted").alias("raw_events"),
        )
        .filter(col("outage_end") >= shift_timestamp("outage_start", at_least))
    )


def _key_by_minute(bronze: DataFrame, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Key raw events, each marked as `raw`, and silver counts by their minute and type."""
    minute = bucket_start("event_time", MINUTE).alias("window_start")
    raw = bronze.filter(all_not_null("event_time")).select(
        minute, "event_type", lit(1).alias("raw")
    )
    return raw, flatten_silver(silver).select(*WINDOW_KEY, "event_count")


def quarantine_reason() -> Column:
    """Name the first thing that is wrong with a decoded message; null if it is good."""
    keyed_by_user = col("key").eqNullSafe(col("user_id").cast("binary"))
    return (
        when(~is_non_empty("value"), "empty")
        .when(~col("readable"), "unreadable")
        .when(~all_not_null("event_time"), "no_time")
        .when(~all_not_null("user_id", "event_type", "source"), "missing_field")
        .when(~is_non_empty("event_id"), "no_id")
        .when(~keyed_by_user, "wrong_key")
    )
