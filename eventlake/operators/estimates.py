"""Audience metrics computed in bounded memory, without shuffling user ids."""

from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from eventlake.functions.columns import all_not_null
from eventlake.functions.sketches import (
    estimate_distinct_count,
    build_id_sketch,
    merge_sketches,
)
from eventlake.functions.times import utc_date
from eventlake.operators.audience import filter_with_user_and_time
from eventlake.tasks import Batches, map_batches


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a distinct-user sketch for each day."""
    by_date = filter_with_user_and_time(events).groupBy(
        utc_date("event_time").alias("date")
    )
    return by_date.agg(
        count("*").alias("events"), build_id_sketch("user_id").alias("users")
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    period_starts = {
        "day": col("date"),
        **{unit: trunc("date", unit) for unit in ("week", "month")},
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select(inline(array(*periods)), "events", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            estimate_distinct_count(merge_sketches("users")).alias("active_users"),
        )
    )


def heavy_users(events: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the users with at least `1 / one_in` of all events, with their exact counts.

    The first pass builds a Misra-Gries summary with `2 * one_in` counters per input split. The
    merged summaries undercount by less than half the threshold, so every heavy hitter is among the
    top `2 * one_in` candidates. The second pass counts those candidates exactly and aggregates all
    other events into a single group.
    """
    users = events.where(all_not_null("user_id")).select("user_id")
    counters = 2 * one_in
    summaries = map_batches(
        users,
        partial(_summarise_heavy_hitters, counters),
        "user_id STRING, events BIGINT",
    )
    lower_bounds = summaries.groupBy("user_id").agg(F.sum("events").alias("at_least"))
    candidates = broadcast(lower_bounds.orderBy(desc("at_least")).limit(counters))
    return (
        users.join(candidates, "user_id", "left")
        .groupBy(when(all_not_null("at_least"), col("user_id")).alias("user_id"))
        .agg(count("*").alias("estimated_events"))
        .withColumn(
            "total_events", F.sum("estimated_events").over(Window.partitionBy())
        )
        .where(
            all_not_null("user_id")
            & (col("estimated_events") * one_in >= col("total_events"))
        )
    )


def _summarise_heavy_hitters(counters: int, batches: Batches) -> Batches:
    counts = pd.Series(dtype="int64")
    for batch in batches:
        counts = counts.add(batch["user_id"].to_pandas().value_counts(), fill_value=0)
        if len(counts) > counters:
            counts = counts.nlargest(counters + 1)
            counts = (counts - counts.min())[:-1]
    user_ids = pa.array(counts.index.tolist(), pa.string())
    yield pa.record_batch({"user_id": user_ids, "events": counts.to_numpy("int64")})
