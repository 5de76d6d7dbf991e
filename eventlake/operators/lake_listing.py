"""Freshness checks and partition statistics based on the data lake's object listing."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lead,
    least,
    left,
    length,
    lit,
    row_number,
    struct,
    substr,
    substring_index,
    unix_micros,
    when,
)

from eventlake.functions.columns import any_of
from eventlake.functions.time_parsing import parse_date
from eventlake.functions.times import (
    MICROSECOND,
    MINUTE,
    bucket_start,
    elapsed,
    timestamp_literal,
    shift_timestamp,
)
from eventlake.operators.frames import explode_time_range

MAX_AGE = 10 * MINUTE
CHECK_INTERVAL = 5 * MINUTE
SMALL_FILE_BYTES = 1024 * 1024


def data_files(objects: DataFrame) -> DataFrame:
    """Return visible Parquet files, excluding commit logs, temp files and directory markers."""
    return objects.filter(col("path").endswith(".parquet") & ~is_hidden())


def is_hidden() -> Column:
    """Return whether any path segment starts with `_` or `.`, hiding the object from readers."""
    absolute_path = concat(lit("/"), "path")
    return absolute_path.contains("/_") | absolute_path.contains("/.")


def status(last_write: Column, now: Column, max_age: timedelta) -> Column:
    """Classify the last write time as healthy, stale or missing."""
    return (
        when(last_write.isNull(), "missing")
        .when(shift_timestamp(last_write, max_age) < now, "stale")
        .otherwise("healthy")
    )


def freshness(
    objects: DataFrame,
    prefixes: Sequence[str],
    as_of: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Report whether each prefix's latest object is healthy, stale or missing at `as_of`."""
    # Negate the timestamp so that the minimum is the latest object, with ties broken by path.
    sort_key = struct(-unix_micros("last_modified"), "path")
    prefix_stats = (
        _match_prefixes(objects, prefixes)
        .groupBy("prefix")
        .agg(
            count("*").alias("objects"),
            F.min(sort_key).path.alias("newest_path"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    expected_prefixes = objects.sparkSession.range(1, numPartitions=1).select(
        _explode_prefixes(prefixes)
    )
    now = timestamp_literal(as_of)
    return expected_prefixes.join(prefix_stats, "prefix", "left").select(
        "prefix",
        status(col("last_modified"), now, max_age).alias("status"),
        coalesce("objects", lit(0)).alias("objects"),
        "newest_path",
        "last_modified",
        elapsed("last_modified", now, MINUTE).alias("age_minutes"),
    )


def freshness_over_time(
    objects: DataFrame,
    prefixes: Sequence[str],
    until: datetime,
    interval: timedelta = CHECK_INTERVAL,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Replay a periodic freshness check from each prefix's first write through `until`.

    The listing is first aggregated to the last write before each check, so the window functions
    process one row per check regardless of the number of files.
    """
    first_check = bucket_start(
        shift_timestamp("last_modified", interval - MICROSECOND), interval
    )
    writes = (
        _match_prefixes(objects, prefixes)
        .groupBy("prefix", first_check.alias("first_check"))
        .agg(F.max("last_modified").alias("last_write"))
    )
    next_range_start = lead("first_check").over(
        Window.partitionBy("prefix").orderBy("first_check")
    )
    check_ranges = writes.withColumn(
        "last_check",
        least(shift_timestamp(next_range_start, -interval), timestamp_literal(until)),
    )
    checks = explode_time_range(
        check_ranges, "check_time", "first_check", "last_check", interval
    ).select(
        "prefix",
        "check_time",
        "last_write",
        elapsed("last_write", "check_time", MINUTE).alias("age_minutes"),
        status(col("last_write"), col("check_time"), max_age).alias("status"),
    )
    prefix_window = Window.partitionBy("prefix").orderBy("check_time")
    numbered = checks.withColumn(
        "number", row_number().over(prefix_window).cast("long")
    )
    healthy_row_number = when(col("status") == "healthy", col("number")).otherwise(0)
    stale_checks = col("number") - F.max(healthy_row_number).over(prefix_window)
    return numbered.withColumn("stale_checks", stale_checks).drop("number")


def partitions(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compute data file statistics for each `DATASET/date=VALUE/` partition."""
    relative_path = substring_index("path", "/", -2)
    partition_dir = substring_index(relative_path, "/", 1)
    dataset = left("path", length("path") - length(relative_path) - 1)
    partition_value = substr(partition_dir, lit(len("date=") + 1))
    files = data_files(objects).filter(
        partition_dir.startswith("date=") & (dataset != "")
    )
    return (
        files.withColumns({"dataset": dataset, "partition_value": partition_value})
        .groupBy("dataset", "partition_value")
        .agg(
            parse_date(col("partition_value")).alias("date"),
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
            F.min("last_modified").alias("first_written"),
            F.max("last_modified").alias("last_written"),
        )
    )


def _explode_prefixes(prefixes: Sequence[str]) -> Column:
    return explode(lit(sorted(set(prefixes)))).alias("prefix")


def _match_prefixes(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return a row per object and matching prefix. The first filter is pushed down to the scan."""
    path = col("path")
    matching_objects = objects.filter(
        any_of(path.startswith(prefix) for prefix in prefixes)
    )
    return matching_objects.select("*", _explode_prefixes(prefixes)).filter(
        path.startswith(col("prefix"))
    )
