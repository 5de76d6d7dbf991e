"""Mergeable, bounded-size theta sketches for approximate distinct counts of ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from eventlake.functions.columns import ColumnOrName

# A theta sketch keeps the 2**14 smallest hashes: at most 128 KB, exact up to that many ids, with a
# standard error of 0.8% above that. Unlike HyperLogLog, its estimate depends only on the id set.
_LG_CONFIG_K = 14


def build_id_sketch(ids: ColumnOrName) -> Column:
    """Aggregate non-null ids into a sketch, hashing them first so empty strings are counted."""
    return theta_sketch_agg(when(isnotnull(ids), xxhash64(ids)), _LG_CONFIG_K)


def merge_sketches(sketches: ColumnOrName) -> Column:
    """Union a group's sketches into a single sketch."""
    return theta_union_agg(sketches, _LG_CONFIG_K)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct ids in a sketch."""
    return theta_sketch_estimate(sketch)
