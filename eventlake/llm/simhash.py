"""SimHash near-duplicate detection (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nvl,
    struct,
)
from xxhash import xxh64_intdigest

from eventlake.functions.columns import sum_or_zero
from eventlake.llm.corpus import select_document_texts, filter_by_ids, sanitize_text
from eventlake.llm.gray_index import find_hamming_edges
from eventlake.llm.words import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from eventlake.operators.components import connected_components
from eventlake.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    null_safe_join,
    lookup_with_hot_keys,
)
from eventlake.sources.workspace import materialize, materialize_counted
from eventlake.tasks import Arrays, Batches, map_batches, map_values

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the minimum ID in its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`. Identical fingerprints are deduplicated before the search.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are matched like
    any other. The output has one row per input row, including duplicates. `component_id` is null
    only if every ID in the group is null. Extra input columns are ignored, and empty input
    produces an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns, choosing by minimum ID and then text.

    Rows with the same ID (including null) are distinguished by text, so no group is lost.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = members.groupBy("doc_id").agg(
        bool_or(is_representative).alias("stays"), count("*").alias("rows")
    )
    affected_ids, affected_count = materialize_counted(
        id_stats.filter(~col("stays") | (col("rows") > 1))
    )
    unaffected_docs = filter_by_ids(
        docs, broadcast_if_small(affected_ids, affected_count), keep=False
    )
    if (ambiguous_ids := affected_ids.filter("stays")).isEmpty():
        return unaffected_docs
    candidates = filter_by_ids(
        docs, broadcast_if_small(ambiguous_ids, affected_count), keep=True
    )
    return unaffected_docs.union(
        _select_representatives(
            candidates, members.filter(is_representative), shingle_words
        )
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` of each document's full text without a shuffle.

    ASCII letters are lowercased, then each shingle of `shingle_words` words is joined with spaces
    and hashed with XXH64 (seed 42). Shorter texts form a single shingle. Each fingerprint bit is
    set if it is set in a strict majority of the shingle hashes.
    """
    batch_fn = partial(_fingerprint_batches, shingle_words)
    return map_batches(
        select_document_texts(docs), batch_fn, "doc_id BIGINT, fingerprint BIGINT"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign rows to groups. `component` is unique per group, but `component_id` may not be."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = F.min("doc_id").alias("least_id"), count("*").alias("rows")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    unique_count, row_count = unique_fingerprints.agg(
        count("*"), sum_or_zero("rows")
    ).first()

    components = connected_components(
        find_hamming_edges(unique_fingerprints, unique_count, max_distance)
    )
    linked = components.toDF("fingerprint", "component").join(
        unique_fingerprints, "fingerprint"
    )
    linked, linked_count = materialize_counted(linked)
    component_stats = linked.groupBy("component").agg(
        F.min("least_id").alias("component_id"), count("*").alias("members")
    )
    hot_components = find_hot_keys(
        component_stats, "component", "members", linked_count
    )
    assignments = lookup_with_hot_keys(
        linked, component_stats, "component", hot_components, ["fingerprint"]
    )
    assignments = assignments.select("fingerprint", "component", "component_id")
    component_lookup = unique_fingerprints.join(
        assignments, "fingerprint", "left"
    ).select(
        "fingerprint",
        nvl("component", "fingerprint").alias("component"),
        nvl("component_id", "least_id").alias("component_id"),
    )
    hot_fingerprints = find_hot_keys(
        unique_fingerprints, "fingerprint", "rows", row_count
    )
    members = lookup_with_hot_keys(
        fingerprints, component_lookup, "fingerprint", hot_fingerprints, ["doc_id"]
    )
    return members.select("doc_id", "fingerprint", "component", "component_id")


def _select_representatives(
    docs: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Select one row per group from rows with duplicate IDs by recomputing their fingerprints."""

    def fingerprint_texts(texts: Arrays) -> Arrays:
        batches = slice_text_batches(
            pa.record_batch({"text": text_array}) for text_array in texts
        )
        return (pa.array(_compute_simhash(batch, shingle_words)) for batch in batches)

    join_keys = ["doc_id", "fingerprint"]
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        map_values(
            docs.sparkSession, sanitize_text(), fingerprint_texts, "BIGINT"
        ).alias("fingerprint"),
    )
    min_text_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    candidates = null_safe_join(
        keyed_docs.groupBy(join_keys).agg(min_text_row),
        representatives.distinct(),
        join_keys,
    )
    return candidates.groupBy("component").agg(min_text_row).select("row.*")


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        fingerprints = _compute_simhash(batch, shingle_words)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _compute_simhash(batch: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    return _majority_vote_bits(
        *_hash_shingles(Words.of(pc.ascii_lower(batch["text"])), shingle_words)
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash shingles as slices of one space-joined buffer; return hashes and per-text counts."""
    word_list = pa.ListArray.from_arrays([0, len(words.values)], words.values)
    buffer = pc.binary_join(word_list, " ").cast(pa.binary())[0].as_py()
    offsets = sizes_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(sizes_to_offsets(words.counts)[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(buffer.__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, len(first_words)
    )
    return hashes, shingle_counts


def _majority_vote_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    histogram_offsets = np.repeat(256 * np.arange(len(shingle_counts)), shingle_counts)
    majority_bytes = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        majority_bytes.append(
            np.packbits(
                2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None], axis=1
            )
        )
    return np.hstack(majority_bytes).view(np.int64).ravel()
