"""Join helpers for nullable or heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from eventlake.functions.columns import all_of
from eventlake.session import shuffle_partitions

BROADCAST_ROWS = 500_000

_SPLITS_PER_TASK = 4
_MIN_HOT_KEY_ROWS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to `lookup_df`, which has one row per key, using salting to avoid hot-key stragglers.

    Each key's rows are distributed across tasks by a hash of the `spread_by` columns. Lookup rows
    are replicated only for the salts in use, so rare keys are not inflated and neither side needs
    to be small. AQE skew join handling is not a substitute: it does not apply when one side is an
    aggregate on the join key. Null keys never match, and `df` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), _num_splits(df)))
    salted_lookup_df = (
        salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted.join(salted_lookup_df, [*keys, "_salt"], how).select(
        *df.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def find_hot_keys(
    key_counts: DataFrame, key: str, size: str, total: int
) -> DataFrame | None:
    """Return the hot keys and their salt counts, or None if there are no hot keys.

    A hot key has more than `total / n` rows and gets one salt per `total / n` rows, where n is a
    small multiple of the shuffle partition count. The result therefore has fewer than n rows.
    """
    threshold = max(_MIN_HOT_KEY_ROWS, total / _num_splits(key_counts))
    num_salts = ceil(col(size) / threshold).alias("_salts")
    hot_keys = key_counts.filter(col(size) > threshold).select(
        col(key).alias("_hot_key"), num_salts
    )
    collected = hot_keys.toArrow()
    return (
        key_counts.sparkSession.createDataFrame(collected, hot_keys.schema)
        if collected
        else None
    )


def lookup_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to `lookup_df`, salting only the keys returned by `find_hot_keys`.

    Each side is read once. Null keys never match.
    """
    if hot_keys is None:
        return df.join(lookup_df, key, how)
    salt_counts = broadcast(hot_keys.withColumnRenamed("_hot_key", key))
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.join(salt_counts, key, "left").withColumn("_salt", row_salt)
    salted_lookup_df = lookup_df.join(salt_counts, key, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted.drop("_salts")
        .join(salted_lookup_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row count is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(df) if count <= BROADCAST_ROWS else df


def split_off_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with hot keys and rows whose keys each fit comfortably in one task.

    A key is hot if it has more than 1/n of the rows, where n is a small multiple of the shuffle
    partition count. There are therefore fewer than n hot keys, so they can be broadcast.
    """
    key_counts = df.groupBy(key).count()
    is_hot = col("count") * _num_splits(df) > key_counts.agg(F.sum("count")).scalar()
    hot_keys = broadcast(key_counts.filter(is_hot).select(key))
    return df.join(hot_keys, key, "left_semi"), df.join(hot_keys, key, "left_anti")


def _num_splits(df: DataFrame) -> int:
    return _SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)
