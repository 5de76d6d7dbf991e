"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from eventlake.llm.gray_index import find_hamming_edges
from eventlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.building import rows
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, num_ones in enumerate(bits.sum(axis=0))
        if 2 * num_ones > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    array = np.array(fingerprints, np.uint64)
    within_distance = np.bitwise_count(array[:, None] ^ array) <= max_distance
    return [
        (fingerprints[i], fingerprints[j]) for i, j in zip(*np.nonzero(within_distance))
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_simhash_clusters(entries) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in entries
    ]
    fingerprints = list({fingerprint for _, fingerprint in doc_fingerprints})
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    entries = [
        (doc_id, generate_text(doc_id % 3, 800 + 2 * doc_id)) for doc_id in range(30)
    ]
    entries += [
        (40, generate_text(0, 800).upper().replace(" ", "\n ")),
        *make_edge_case_rows(),
    ]
    actual = rows(find_near_duplicate_groups(documents(spark, entries)))
    assert [
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in actual
    ] == reference_simhash_clusters(entries)
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) > 5


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 8), (4, 4096), (3, 64), (0, 64)]
)
def test_hamming_index_components_match_brute_force(
    spark, many_partitions, distance, page_size
):
    rng = np.random.default_rng(distance)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *rng.integers(2**64, size=300, dtype=np.uint64).tolist(),
    ]
    for fingerprint in fingerprints * 3:
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        fingerprints.append(fingerprint ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(
        {*fingerprints, *(fingerprints[5] ^ mask << 27 for mask in range(512))}
    )
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges_df = find_hamming_edges(
        spark.createDataFrame(table), len(fingerprints), distance, page_size
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in rows(edges_df)]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert page_size < len(fingerprints) or len(edges) < 4 * len(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    entries = [
        (3, "same"),
        (2, "Same"),
        (2, "Same"),
        (None, "same"),
        (5, None),
        (4, ""),
        (6, "x"),
    ]
    docs_df = documents(spark, entries)
    assert rows(drop_near_duplicates(docs_df)) == rows(
        docs_df.filter("doc_id % 2 = 0").distinct()
    )


def test_keeps_one_row_per_group_when_groups_share_doc_id(spark):
    text = generate_text(0, 5000)
    near_duplicate = generate_text(0, 5020)
    assert (
        0
        < (
            reference_fingerprint(text) ^ reference_fingerprint(near_duplicate)
        ).bit_count()
        <= 4
    )
    expected = [(1, "a copy"), (2, "its own"), (2, text), (None, "no id"), (None, None)]
    docs_df = documents(
        spark, [*expected, (2, "a copy"), (2, near_duplicate), (None, "no id")]
    )
    assert rows(drop_near_duplicates(docs_df)) == rows(documents(spark, expected))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
