"""Streaming health metrics derived from checkpoint file listings."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lag,
    regexp_extract,
    when,
    zeroifnull,
)

from eventlake.functions.times import HOUR, bucket_start, elapsed, timestamp_literal
from eventlake.operators.frames import create_literal_df
from eventlake.operators.lake_listing import MAX_AGE, status
from eventlake.sources.workspace import materialize


def stream_health(
    objects: DataFrame,
    checkpoint_root: str,
    sinks: Sequence[str],
    as_of: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Report each sink's health from `offsets/N` and `commits/N` under `checkpoint_root/SINK/`.

    Spark writes the first file when it plans batch N and the second when it commits it. Their
    modification times give batch durations and commit gaps, even for sinks outside the lake.
    """
    path_pattern = rf"\A{re.escape(checkpoint_root)}/([^/]+)/(offsets|commits)/(0|[1-9][0-9]{{0,17}})\z"
    sink, log_type, batch_id = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    log_files = objects.filter(
        col("path").startswith(checkpoint_root) & sink.isin(list(sinks))
    )
    batches = materialize(
        log_files.groupBy(sink.alias("sink"), batch_id.cast("long").alias("batch")).agg(
            F.max(when(log_type == "offsets", col("last_modified"))).alias("planned"),
            F.max(when(log_type == "commits", col("last_modified"))).alias("committed"),
        )
    )
    summary = batches.groupBy("sink").agg(
        F.max(when(isnotnull("planned"), col("batch"))).alias("last_planned"),
        F.max(when(isnotnull("committed"), col("batch"))).alias("last_committed"),
        F.max(elapsed("planned", "committed")).alias("longest_batch_seconds"),
        F.max("committed").alias("last_commit_time"),
    )
    # The summary has at most one row per requested sink, so it is safe to broadcast.
    pending_batches = batches.join(broadcast(summary), "sink").filter(
        "batch > nvl(last_committed, -1)"
    )
    report = create_literal_df(
        objects.sparkSession, [(name,) for name in sinks], "sink STRING"
    )
    for metrics in (
        summary,
        pending_batches.groupBy("sink").count(),
        _max_commit_gaps(batches),
    ):
        report = report.join(metrics, "sink", "left")
    return report.select(
        "sink",
        status(col("last_commit_time"), timestamp_literal(as_of), max_age).alias(
            "status"
        ),
        "last_planned",
        "last_committed",
        zeroifnull("count").alias("pending_batches"),
        "longest_batch_seconds",
        "last_commit_time",
        "longest_pause_seconds",
    )


def _max_commit_gaps(batches: DataFrame) -> DataFrame:
    """Find each sink's longest commit gap, sorting within each hour and then only hourly aggregates."""
    commits = batches.dropna(subset="committed").withColumn(
        "hour", bucket_start("committed", HOUR)
    )
    previous_commit = lag("committed").over(
        Window.partitionBy("sink", "hour").orderBy("committed")
    )
    hourly = commits.withColumn("pause", elapsed(previous_commit, "committed")).groupBy(
        "sink", "hour"
    )
    hourly = hourly.agg(
        F.max("pause").alias("within"),
        F.min("committed").alias("first"),
        F.max("committed").alias("last"),
    )
    boundary_gap = elapsed(
        lag("last").over(Window.partitionBy("sink").orderBy("hour")), "first"
    )
    gaps = hourly.withColumn("pause", greatest("within", boundary_gap))
    return gaps.groupBy("sink").agg(F.max("pause").alias("longest_pause_seconds"))
