"""Running aggregates over a global ordering, without moving all rows to a single partition.

Rows are range-partitioned on the sort key, giving partitions of roughly equal size regardless of
the distribution. Each partition is processed independently, and a summary table with one row per
partition supplies the aggregate of all preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from eventlake.functions.columns import ColumnOrName
from eventlake.operators.frames import cached
from eventlake.sources.workspace import materialize


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The ordering must have no ties."""
    partitioned = _with_partition_prefix_aggregates(
        df, order_by, summary=count("*"), merge=F.sum
    )
    local_position = row_number().over(Window.partitionBy("_slice").orderBy(*order_by))
    position = coalesce("_before", lit(0)) + local_position
    return partitioned.withColumn(output_col, position).drop("_slice", "_before")


def with_greatest_before(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over all preceding rows, or null for the first row.

    The ordering must have no ties.
    """
    partitioned = _with_partition_prefix_aggregates(
        df, order_by, summary=F.max(value_col), merge=F.max
    )
    window = Window.partitionBy("_slice").orderBy(*order_by)
    local_max = F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return partitioned.withColumn(output_col, greatest("_before", local_max)).drop(
        "_slice", "_before"
    )


def with_total_before(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows. Tied rows accumulate one at a time."""
    partitioned = _with_partition_prefix_aggregates(
        df, order_by, summary=F.sum(value_col), merge=F.sum
    )
    window = Window.partitionBy("_slice").orderBy(*order_by)
    local_sum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    total = zeroifnull("_before") + coalesce(local_sum, lit(0))
    return partitioned.withColumn(output_col, total).drop("_slice", "_before")


def _with_partition_prefix_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    summary: Column,
    merge: Callable[[str], Column],
) -> DataFrame:
    """Add the range partition id (`_slice`) and the aggregate of preceding partitions (`_before`)."""
    # Range bounds are sampled, so the input is read twice and the result must be materialized.
    with cached(df):
        range_partitioned = df.repartitionByRange(*order_by).withColumn(
            "_slice", spark_partition_id()
        )
        materialized = materialize(range_partitioned)
    # One row per shuffle partition: small enough for an unpartitioned window and a broadcast.
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = materialized.groupBy("_slice").agg(summary.alias("summary"))
    prefix_aggs = summaries.select(
        "_slice", merge("summary").over(preceding_window).alias("_before")
    )
    num_partitions = max(1, len(materialized.inputFiles()))
    return materialized.repartitionById(num_partitions, "_slice").join(
        broadcast(prefix_aggs), "_slice"
    )
