"""Hamming distance similarity join over fingerprints using a Gray-order hierarchical index.

Fingerprints are sorted by Gray rank, which keeps similar ones adjacent, and split into pages. The
bits shared by all fingerprints under a node form its masked pattern, so when the patterns of two
nodes differ too much, all pairs below them are pruned (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015). The levels above the
pages are DataFrames traversed with joins; the levels within a page are built inside a task.

One of the two halves of a matching pair contains at most half of its differing bits. The index is
therefore built in two views, one with each half leading, and each prunes on its leading half using
that tighter bound. No edges are lost, and each page is compared with hundreds of others instead of
many thousands. Page size is bounded regardless of data skew, so there are no hot buckets.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from eventlake.llm.gray_tree import DOUBLING_SHIFTS, find_spanning_edges
from eventlake.operators.ordering import with_position
from eventlake.sources.workspace import materialize_counted
from eventlake.tasks import Batches, map_batches

PAGE_SIZE = 8192

_FAN_OUT_BITS = 4
_SIGN_BIT = -(2**63)
_PAGE_SCHEMA = (
    "view BIGINT, first_rank BIGINT, mask BIGINT, pattern BIGINT, codes BINARY"
)


def find_hamming_edges(
    fingerprints_df: DataFrame,
    fingerprint_count: int,
    distance: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `distance` bits.

    `fingerprints_df` has `fingerprint_count` distinct `fingerprint` values. Each pair of pages
    yields a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    pages_df, page_count = materialize_counted(
        _build_pages(fingerprints_df, fingerprint_count, page_size)
    )
    height = math.ceil(page_count.bit_length() / _FAN_OUT_BITS)
    pairs_df = pages_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id AS view", "0L AS a", "0L AS b"
    )
    for level in reversed(range(height)):
        pairs_df = _find_candidate_child_pairs(
            pairs_df, _build_level_nodes(pages_df, level), distance
        )
    for side in ("a", "b"):
        codes_df = pages_df.select("view", "page", "codes").toDF(
            "view", side, f"codes_{side}"
        )
        pairs_df = pairs_df.join(codes_df, ["view", side])
    return map_batches(
        pairs_df, partial(_find_page_edges, distance), "a BIGINT, b BIGINT"
    )


def _build_pages(
    fingerprints_df: DataFrame, fingerprint_count: int, page_size: int
) -> DataFrame:
    code = col("fingerprint")
    rotated_code = shiftleft(code, 32).bitwiseOR(shiftrightunsigned(code, 32))
    ranked_df = fingerprints_df.select(
        posexplode(array(code, rotated_code)).alias("view", "code")
    )
    ranked_df = ranked_df.withColumn("rank", col("code"))
    for shift in DOUBLING_SHIFTS:
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ranked_df = ranked_df.withColumn("rank", prefix_xor)
    # Pages split where the leading bits change share more bits than pages split by row count alone.
    leading_bits = max(1, (fingerprint_count // page_size).bit_length())
    cell = 2 * shiftrightunsigned("rank", 64 - leading_bits) + col("view")
    ranked_df = ranked_df.withColumns(
        {"cell": cell, "rank": col("rank").bitwiseXOR(_SIGN_BIT)}
    )
    sorted_df = ranked_df.repartitionByRange("view", "rank").sortWithinPartitions(
        "view", "rank"
    )
    pages_df = map_batches(
        sorted_df, partial(_split_into_pages, page_size), _PAGE_SCHEMA
    )
    return with_position(pages_df, ["view", "first_rank"], "page")


def _split_into_pages(page_size: int, batches: Batches) -> Batches:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= page_size:
            page, buffer = _split_first_page(buffer, page_size)
            yield page
    while buffer:
        page, buffer = _split_first_page(buffer, page_size)
        yield page


def _split_first_page(
    batch: pa.RecordBatch, page_size: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    cells = batch["cell"].to_numpy()[:page_size]
    codes = batch["code"].to_numpy()[: np.count_nonzero(cells == cells[0])]
    common_set_bits = np.bitwise_and.reduce(codes)
    page = {
        "view": batch["view"][0].as_py(),
        "first_rank": batch["rank"][0].as_py(),
        "mask": ~(common_set_bits ^ np.bitwise_or.reduce(codes)),
        "pattern": common_set_bits,
        "codes": codes.tobytes(),
    }
    return pa.RecordBatch.from_pylist([page]), batch.slice(len(codes))


def _build_level_nodes(pages_df: DataFrame, level: int) -> DataFrame:
    """Build the nodes of one index level from the bits shared by groups of adjacent pages."""
    if level == 0:
        return pages_df.select("view", col("page").alias("node"), "mask", "pattern")
    differing_bits = bit_and("pattern").bitwiseXOR(bit_or("pattern"))
    return pages_df.groupBy(
        "view", shiftright("page", level * _FAN_OUT_BITS).alias("node")
    ).agg(
        bit_and("mask").bitwiseAND(bitwise_not(differing_bits)).alias("mask"),
        bit_and("pattern").alias("pattern"),
    )


def _find_candidate_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, distance: int
) -> DataFrame:
    # Pairs fan out at every level, so rebalance them across partitions even while there are few.
    pairs_df = pairs_df.hint("rebalance", "a", "b")
    for side in ("a", "b"):
        parent = shiftright("node", _FAN_OUT_BITS).alias(side)
        child_cols = (
            col(name).alias(f"{name}_{side}") for name in ("node", "mask", "pattern")
        )
        pairs_df = pairs_df.join(
            children_df.select("view", parent, *child_cols), ["view", side]
        )
    common_mask = col("mask_a").bitwiseAND(col("mask_b"))
    differing_bits = (
        col("pattern_a").bitwiseXOR(col("pattern_b")).bitwiseAND(common_mask)
    )
    candidates_df = pairs_df.filter(
        (col("node_a") <= col("node_b")) & _is_within_distance(differing_bits, distance)
    )
    return candidates_df.select(
        "view", col("node_a").alias("a"), col("node_b").alias("b")
    )


def _is_within_distance(differing_bits: Column, distance: int) -> Column:
    # View 0 handles pairs whose differing bits are split evenly between the two halves.
    leading_distance = bit_count(shiftrightunsigned(differing_bits, 32))
    return (bit_count(differing_bits) <= distance) & (
        2 * leading_distance <= distance - col("view")
    )


def _find_page_edges(distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for view, *pages in zip(
            batch["view"].to_pylist(), batch["codes_a"], batch["codes_b"]
        ):
            probes, codes = (np.frombuffer(page.as_py(), np.uint64) for page in pages)
            endpoints = find_spanning_edges(
                probes, codes, distance, max(0, (distance - view) // 2)
            )
            a, b = (
                (endpoint << 32 | endpoint >> 32 if view else endpoint).view(np.int64)
                for endpoint in endpoints
            )
            yield pa.record_batch({"a": a, "b": b})
