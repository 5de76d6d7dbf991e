"""Sharded cuckoo filters over line keys, stored as one (`shard`, `content`) row per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from eventlake.llm.cuckoo import CuckooFilter, FilterFullError
from eventlake.sources.workspace import materialize, materialize_counted
from eventlake.tasks import distribute_library

FILTER_SCHEMA = "shard INT, content BINARY"

_MAX_PROBES_PER_GROUP = 1_000_000


def changed_filters(
    filters: DataFrame, changes: DataFrame, member_keys: DataFrame, shards: int
) -> DataFrame:
    """Apply key inserts (`change` = 1) and deletes (-1), and return only the modified filters.

    Filters cannot be resized, so one that overflows is rebuilt from `member_keys`, the exact set of
    keys the filters should contain after the changes. `member_keys` is read only in that case.
    """
    updated = materialize(
        _apply_changes(_with_shard_and_hash(changes, shards), filters)
    )
    overflowed_shards = updated.filter(isnull("content")).select("shard")
    if overflowed_shards.isEmpty():
        return updated
    inserts = _with_shard_and_hash(member_keys.withColumn("change", lit(1)), shards)
    rebuild_inserts = inserts.join(broadcast(overflowed_shards), "shard")
    return updated.dropna().union(_apply_changes(rebuild_inserts, filters.limit(0)))


def probe_filters(df: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Return the rows whose `key` may be in its shard's filter.

    Skewed shards and shards with over a million rows are salted, and the filter is replicated for
    each salt value. This spreads a hot key, such as a line found in every document, across tasks.
    """
    materialized, num_rows = materialize_counted(df)
    sharded = _with_shard_and_hash(materialized, shards)
    rows_per_salt = min(_MAX_PROBES_PER_GROUP, 1.5 * num_rows / shards + 1)
    num_salts = ceil(count("*") / rows_per_salt).alias("pieces")
    salts_per_shard = broadcast(materialize(sharded.groupBy("shard").agg(num_salts)))
    salt = pmod(xxhash64(*df.columns), col("pieces"))
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    probes = sharded.join(salts_per_shard, "shard").withColumn("piece", salt)
    replicated_filters = filters.join(salts_per_shard, "shard").withColumn(
        "piece", all_salts
    )
    output_cols = df.columns

    def probe(batch: pa.Table, stored: pa.Table) -> pa.Table:
        if not stored:
            return batch.select(output_cols).slice(0, 0)
        cuckoo = CuckooFilter(stored["content"][0].as_py())
        return batch.select(output_cols).filter(
            cuckoo.may_hold(np.asarray(batch["hash"]))
        )

    distribute_library(df.sparkSession)
    grouped = probes.drop("pieces").groupBy("shard", "piece")
    cogrouped = grouped.cogroup(
        replicated_filters.drop("pieces").groupBy("shard", "piece")
    )
    return cogrouped.applyInArrow(probe, materialized.schema)


def _with_shard_and_hash(df: DataFrame, shards: int) -> DataFrame:
    shard = pmod(xxhash64(lit("shard"), "key"), lit(shards)).cast("int")
    return df.withColumns({"shard": shard, "hash": xxhash64("key")})


def _apply_changes(changes: DataFrame, filters: DataFrame) -> DataFrame:
    distribute_library(changes.sparkSession)
    grouped = changes.select("shard", "hash", "change").groupBy("shard")
    return grouped.cogroup(filters.groupBy("shard")).applyInArrow(
        _apply_shard_changes, FILTER_SCHEMA
    )


def _apply_shard_changes(changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Return the shard's updated filter, null if it overflowed, or no row if it has no changes."""
    hashes = np.asarray(changes["hash"])
    change = np.asarray(changes["change"])
    added = np.sort(hashes[change > 0])
    removed = hashes[change < 0]
    content = (
        _update_filter(stored["content"][0].as_py(), added, removed)
        if stored
        else _build_filter(added)
    )
    shard = changes["shard"][:1]
    return pa.table(
        {"shard": shard, "content": pa.array([content] * len(shard), pa.binary())}
    )


def _update_filter(
    content: bytes, added: np.ndarray, removed: np.ndarray
) -> bytes | None:
    cuckoo = CuckooFilter(content)
    cuckoo.remove(removed)
    try:
        cuckoo.add(added)
    except FilterFullError:
        return None
    return bytes(cuckoo)


def _build_filter(hashes: np.ndarray) -> bytes:
    cuckoo = CuckooFilter.with_room_for(len(hashes))
    cuckoo.add(hashes)
    return bytes(cuckoo)
