"""Score threshold calibration for flagging documents, using all labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    struct,
)

_NUM_SCORE_BINS = 2000


def find_optimal_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str] = (), min_class_rows: int = 1
) -> DataFrame:
    """Find the `threshold` per group that minimizes errors of `score >= threshold` against `label`.

    Scores range from 0 to 1 and are first aggregated into 2,000 histogram bins, which bounds the
    row count of a group of any size. The threshold is the midpoint of the gap between two adjacent
    scores, with ties broken by the widest gap. Groups with fewer than `min_class_rows` rows of
    either class, or with only one distinct score, are omitted.
    """
    score_bin = floor(col("score") * _NUM_SCORE_BINS).alias("step")
    histogram_df = scored_df.groupBy(*group_cols, score_bin).agg(
        count_if("label").alias("positive"), count_if(~col("label")).alias("negative")
    )
    group_window = Window.partitionBy(struct(lit(0), *group_cols))
    ordered_window = group_window.orderBy("step")
    gaps_df = histogram_df.select(
        *group_cols,
        F.sum(col("positive") - col("negative")).over(ordered_window).alias("errors"),
        (col("step") + 1).alias("low"),
        lead("step").over(ordered_window).alias("high"),
        least(
            F.sum("positive").over(group_window), F.sum("negative").over(group_window)
        ).alias("rarer"),
    )
    candidates_df = gaps_df.filter(isnotnull("high") & (col("rarer") >= min_class_rows))
    midpoint = (col("low") + col("high")) / (2 * _NUM_SCORE_BINS)
    sort_key = struct("errors", col("low") - col("high"), "low")
    thresholds_df = candidates_df.groupBy(*group_cols).agg(
        min_by(midpoint, sort_key).alias("threshold")
    )
    return thresholds_df.filter(isnotnull("threshold"))
