"""Detect automated users by scoring the predictability of their events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    log2,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from eventlake.functions.times import SECOND, to_micros
from eventlake.operators.journeys import pair_consecutive_events
from eventlake.schemas import ANONYMOUS_USER_ID

# Event count at which predictability gets half weight; a few similar events are weak evidence.
_EVIDENCE_HALF_SATURATION = 30
# Inter-event gaps are bucketed on a log scale, with each bucket spanning a factor of about 1.4.
_BANDS_PER_DOUBLING = 2


def compute_automation_scores(events: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Score each user from 0 to 1 and flag those at or above `threshold` as `automated`.

    `same_type` is the probability that two of a user's events have the same type, and `same_pause`
    the probability that two inter-event gaps fall in the same bucket. Humans vary in both, while
    crawlers repeat event types and scheduled scripts repeat gaps. The score is the probability
    that either repeats, discounted for users with few events. The anonymous user id is shared by
    many users, so it is never flagged.
    """
    gap_bucket = F.round(
        log2(1 + col("gap_micros") / to_micros(SECOND)) * _BANDS_PER_DOUBLING
    )
    features = stack(
        lit(2), lit("type"), "from_type", lit("pause"), gap_bucket.cast("string")
    )
    value_counts = (
        pair_consecutive_events(events)
        .select("user_id", "steps", features.alias("trait", "value"))
        .filter(isnotnull("value"))
        .groupBy("user_id", "trait", "value")
        .agg(F.sum("steps").alias("times"))
    )

    def get_counts(feature: str) -> Column:
        return when(col("trait") == feature, col("times"))

    def compute_repeat_probability(feature: str) -> Column:
        counts = get_counts(feature).cast("double")
        total_pairs = F.sum(counts) * (F.sum(counts) - 1)
        return zeroifnull(try_divide(F.sum(counts * (counts - 1)), total_pairs)).alias(
            f"same_{feature}"
        )

    user_stats = value_counts.groupBy("user_id").agg(
        F.sum(get_counts("type")).alias("events"),
        compute_repeat_probability("type"),
        compute_repeat_probability("pause"),
    )
    predictability = 1 - (1 - col("same_type")) * (1 - col("same_pause"))
    evidence_weight = col("events") / (col("events") + _EVIDENCE_HALF_SATURATION)
    is_automated = (col("score") >= threshold) & (col("user_id") != ANONYMOUS_USER_ID)
    return user_stats.withColumn("score", predictability * evidence_weight).withColumn(
        "automated", is_automated
    )
