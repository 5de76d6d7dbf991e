"""Expressions over string maps such as an event's metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    concat_ws,
    map_entries,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)

from eventlake.functions.columns import ColumnOrName


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each map key, since `from_json` preserves duplicate keys."""
    keys = map_keys(map_col)
    last_entries = F.filter(
        map_entries(map_col),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(map_col)


def map_to_string(map_col: ColumnOrName) -> Column:
    """Format a map as `key=value` pairs sorted by key and joined with `;`.

    A null value yields only its key. An empty map returns an empty string; a null map returns null.
    """
    pairs = transform(
        sort_array(map_entries(map_col)),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return array_join(pairs, ";")
