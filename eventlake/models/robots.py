"""Bot detection with a random forest trained on manual reviews.

Different kinds of bots differ from humans in speed, regularity or event type mix. A random forest
captures these separate regions of the feature space and is robust to a few mislabelled reviews.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    nullifzero,
    when,
    zeroifnull,
)

from eventlake.functions.columns import is_non_empty, sum_or_zero
from eventlake.functions.times import SECOND, to_micros
from eventlake.operators.journeys import SESSION_GAP, pair_consecutive_events
from eventlake.schemas import ANONYMOUS_USER_ID
from eventlake.sources.workspace import materialize

COMMON_TYPES = (
    "view",
    "click",
    "scroll",
    "search",
    "login",
    "add_to_cart",
    "error",
    "purchase",
)

_PAUSE_THRESHOLDS_SECONDS = (1, 3, 10, 30, 100, 300, 1800)


def predict_bot_probability(
    events: DataFrame, reviews: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the `events` count and bot `probability` of every non-anonymous user.

    The model uses only rates, never ids or event counts. Unless both classes have labelled users,
    every user gets the smoothed share of bots among the labelled users.
    """
    user_features = materialize(_build_behaviour_features(events))
    feature_names = [
        name for name in user_features.columns if name not in ("user_id", "events")
    ]
    users = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        user_features
    )
    label = (col("verdict") == "robot").cast("double").alias("label")
    training_df = users.join(
        get_majority_verdicts(reviews), "user_id"
    ).sortWithinPartitions("user_id")
    training_df = materialize(training_df.select("features", label))
    total_count, bot_count = training_df.agg(count("*"), sum_or_zero("label")).first()
    if 0 < bot_count < total_count:
        # A regressor predicts the mean label, which for a 0/1 label is the probability.
        forest = RandomForestRegressor(
            numTrees=60, maxDepth=8, minInstancesPerNode=2, seed=seed
        )
        users = forest.fit(training_df).transform(users)
        probability = col("prediction")
    else:
        probability = lit((bot_count + 1) / (total_count + 2))
    return users.select("user_id", "events", probability.alias("probability"))


def get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each user's majority `verdict` (robot or person), dropping users with a tied vote."""
    vote_margin = count_if(col("verdict") == "robot") - count_if(
        col("verdict") == "person"
    )
    verdict = (
        when(vote_margin > 0, "robot").when(vote_margin < 0, "person").alias("verdict")
    )
    return reviews.groupBy("user_id").agg(verdict).dropna()


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build per-user features as means over consecutive event pairs, aggregated before shuffling."""

    def weighted_mean(value: Column) -> Column:
        total_weight = F.sum(when(value.isNotNull(), col("steps")))
        return zeroifnull(F.sum(value.cast("double") * col("steps")) / total_weight)

    # A zero gap indicates a redelivered event rather than a user action.
    gap_seconds = nullifzero("gap_micros") / to_micros(SECOND)
    log_gap = log(when(gap_seconds <= SESSION_GAP / SECOND, gap_seconds))
    features = {
        "pace": weighted_mean(log_gap),
        "unsteadiness": weighted_mean(log_gap * log_gap)
        - weighted_mean(log_gap) * weighted_mean(log_gap),
        "same_type_next": weighted_mean(col("from_type") == col("to_type")),
        **{
            f"pauses_under_{limit}": weighted_mean(gap_seconds < limit)
            for limit in _PAUSE_THRESHOLDS_SECONDS
        },
        **{
            f"{event_type}_share": weighted_mean(col("from_type") == event_type)
            for event_type in COMMON_TYPES
        },
    }
    signed_in_events = events.filter(
        is_non_empty("user_id") & (col("user_id") != ANONYMOUS_USER_ID)
    )
    rounded = (F.round(value, 9).alias(name) for name, value in features.items())
    return (
        pair_consecutive_events(signed_in_events)
        .groupBy("user_id")
        .agg(F.sum("steps").alias("events"), *rounded)
    )
