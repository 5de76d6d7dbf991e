"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod

from eventlake.operators.joins import null_safe_join


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, band: int
) -> DataFrame:
    """Compute the exact `median` of a non-null integer column per group.

    Spark's `median` collects all values of a group in one task. This function instead builds a
    histogram with bucket width `band` to locate the one or two buckets containing the median,
    and sorts only their distinct values (at most `band` per bucket).
    """
    band_start = (col(value_col) - pmod(value_col, band)).alias("band")
    count = col("count")
    group_size = col("size")
    preceding_count = col("passed")
    # The 1-based median ranks of n values are n / 2 and n / 2 + 1, or (n + 1) / 2 if n is odd.
    contains_median = ((preceding_count + count) * 2 >= group_size) & (
        preceding_count * 2 <= group_size
    )

    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, band_start).count()
    histogram = histogram.withColumn("size", F.sum(count).over(group_window))
    histogram = histogram.withColumn(
        "passed", F.sum(count).over(group_window.orderBy("band")) - count
    )
    median_bands = histogram.filter(contains_median).drop("count")

    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    value_counts = null_safe_join(
        df.groupBy(*keys, band_start, value_col).count(), median_bands, [*keys, "band"]
    )
    value_counts = value_counts.withColumn(
        "passed", preceding_count + F.sum(count).over(band_window) - count
    )
    return (
        value_counts.filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
