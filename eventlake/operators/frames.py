"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from eventlake.functions.columns import ColumnOrName
from eventlake.functions.times import to_micros, utc_date
from eventlake.session import shuffle_partitions

_STEPS_PER_ARRAY = 10_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def select_with_pushdown_barrier(
    rows: DataFrame,
    passthrough_cols: Sequence[str],
    computed_cols: Mapping[str, Column],
) -> DataFrame:
    """Select expensive columns and prevent downstream filters from re-evaluating them.

    Predicate pushdown inlines projected expressions into the filter, which would parse a payload
    once per reference. The optimizer does not push these filters below a generator.
    """
    projected = rows.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in computed_cols.items())
    )
    return projected.select(*passthrough_cols, inline(array(struct(*computed_cols))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers that evaluates without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Set the partition column `date` to the UTC date of `event_time`."""
    return events.withColumn("date", utc_date("event_time"))


def explode_time_range(
    rows: DataFrame,
    output_col: str,
    start: ColumnOrName,
    end: ColumnOrName,
    step: timedelta,
) -> DataFrame:
    """Explode each row into one row per `step` from `start` to `end`, inclusive.

    A single bad timestamp can make a range span centuries, so the range is generated in bounded
    chunks that are repartitioned across tasks.
    """
    start_micros = unix_micros(start)
    end_micros = unix_micros(end)
    step_micros = to_micros(step)
    chunk_starts = when(
        start_micros <= end_micros,
        sequence(start_micros, end_micros, lit(step_micros * _STEPS_PER_ARRAY)),
    )
    chunks = rows.withColumn("_piece", explode(chunk_starts))
    chunks = chunks.repartition(shuffle_partitions(rows.sparkSession), "_piece")
    chunk_end = least(col("_piece") + step_micros * (_STEPS_PER_ARRAY - 1), end_micros)
    exploded = chunks.withColumn(
        output_col, explode(sequence("_piece", chunk_end, lit(step_micros)))
    )
    return exploded.withColumn(output_col, timestamp_micros(output_col)).drop("_piece")
