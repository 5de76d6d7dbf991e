"""Predict which users will return within a week, using logistic regression on recent activity.

The model is trained on a snapshot from one week earlier, for which the labels are already known.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from eventlake.functions.columns import sum_or_zero
from eventlake.functions.times import DAY, WEEK, elapsed, utc_midnight, utc_date
from eventlake.operators.audience import filter_with_user_and_time
from eventlake.sources.workspace import materialize

# A fixed lookback window keeps the features comparable between training and scoring.
_MEMORY_DAYS = 21
_REG_PARAM = 0.01


def predict_return_probability(
    events: DataFrame, cutoff: date, horizon: timedelta = WEEK
) -> DataFrame:
    """Score every user seen before midnight UTC of `cutoff`, using only earlier events.

    For backtesting, `returned` indicates whether the user was active within `horizon` after that.
    """
    user_days = materialize(
        filter_with_user_and_time(events)
        .groupBy("user_id", utc_date("event_time").alias("date"))
        .agg(F.max("event_time").alias("last_seen"))
    )
    training_df = materialize(
        _build_feature_snapshot(user_days, cutoff - horizon, horizon)
    )
    scoring_df = _build_feature_snapshot(user_days, cutoff, horizon)
    total_count, returned_count = training_df.agg(
        count("*"), count_if("returned")
    ).first()
    if 0 < returned_count < total_count:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, predictionCol="probability"
        )
        model = regression.fit(
            training_df.withColumn("label", col("returned").cast("double"))
        )
        scored = model.transform(scoring_df)
    else:
        # Training requires both classes, so fall back to the smoothed base rate.
        scored = scoring_df.withColumn(
            "probability", lit((returned_count + 1) / (total_count + 2))
        )
    probability = F.round("probability", 8).alias("probability")
    return scored.select("user_id", "last_seen", "returned", probability)


def _build_feature_snapshot(
    user_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each user's `features` as of `cutoff`, and label whether they `returned` after it."""
    age_days = datediff(lit(cutoff), "date")
    before_cutoff = age_days > 0
    in_lookback = age_days.between(1, _MEMORY_DAYS)

    def sum_decayed_activity(half_life_days: int) -> Column:
        return sum_or_zero(when(in_lookback, F.pow(0.5, age_days / half_life_days)))

    last_seen = F.max(when(before_cutoff, col("last_seen")))
    idle_days = least(
        elapsed(last_seen, utc_midnight(lit(cutoff)), DAY), lit(2 * _MEMORY_DAYS)
    )
    tenure_days = least(F.max(age_days), lit(_MEMORY_DAYS))
    active_days = count_if(in_lookback)
    # The user's visit rate while active, used to estimate how many visits they have since missed.
    visit_rate = active_days / (greatest(tenure_days - idle_days, lit(0)) + WEEK.days)
    features = {
        "idle": log1p(idle_days),
        "known_for": log1p(tenure_days),
        "active_days": log1p(active_days),
        "skipped_visits": log1p(visit_rate * idle_days),
        "recent_activity": sqrt(sum_decayed_activity(half_life_days=3)),
        "lasting_activity": sqrt(sum_decayed_activity(half_life_days=10)),
    }
    user_features = user_days.groupBy("user_id").agg(
        last_seen.alias("last_seen"),
        bool_or(age_days.between(1 - horizon.days, 0)).alias("returned"),
        *(value.alias(name) for name, value in features.items()),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(user_features.filter(isnotnull("last_seen"))).drop(
        *features
    )
