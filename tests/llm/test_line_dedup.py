"""Test incremental line deduplication against a full recompute on the current documents."""

import random
from collections import defaultdict

import numpy as np
import pytest

from eventlake.llm import line_filters
from eventlake.llm.cuckoo import CuckooFilter, FilterFullError
from eventlake.llm.line_dedup import LineIndex
from tests.building import rows
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_text


def reference_line_dedup(entries) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in entries:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    results = []
    for doc_id, text in entries:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if canonical_ids.get(normalize(line), doc_id) != doc_id
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        results.append((doc_id, deduped_text, len(lines), dropped_indices))
    return sort_rows(results)


def test_key_normalization_thresholds_and_edge_cases(spark, tmp_path):
    shared_line = "é" * 19 + "X"
    rare_line = "only two documents have this"
    entries = [
        (1, f"{shared_line}\n{rare_line}\n{rare_line}\n{shared_line.lower()}"),
        (2, f" \x0b{shared_line}\r\n{rare_line}\n\n{shared_line[1:]}"),
        *[
            (
                3,
                f"{shared_line}\n{shared_line}\n{shared_line[1:]}\n{shared_line.upper()}",
            )
        ]
        * 2,
        (0, f"{shared_line[1:]}\n\u00a0{shared_line}"),
        (None, shared_line),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, entries)
    index = LineIndex.create(spark, str(tmp_path / "the index"))
    assert index.deduplicate(docs_df).filter("size(dropped) > 0").isEmpty()
    index.insert(docs_df.limit(0))
    index.insert(docs_df)
    assert rows(index.deduplicate(docs_df)) == reference_line_dedup(entries)
    assert index.deduplicate(docs_df.limit(0)).isEmpty()


def test_upserts_and_deletes_match_full_recompute(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 8) for seed in range(400)]

    def make_batch(doc_ids, pool_size: int) -> dict:
        return {
            doc_id: "\n".join(rng.choices(line_pool[:pool_size], k=20))
            for doc_id in doc_ids
        }

    def assert_matches_reference(subdir: str = "") -> None:
        entries = list(current_docs.items())
        reopened_index = LineIndex(spark, str(tmp_path / subdir))
        assert rows(
            reopened_index.deduplicate(documents(spark, entries))
        ) == reference_line_dedup(entries)

    index, current_docs = LineIndex.create(spark, str(tmp_path), shards=2), {}
    # The second batch overflows the small filters sized for the first batch.
    for batch in (
        make_batch(range(5), pool_size=10),
        make_batch(range(3, 60), pool_size=400),
    ):
        index.insert(documents(spark, list(batch.items())))
        current_docs |= batch
        assert_matches_reference()

    deletes_df = documents(spark, [(doc_id,) for doc_id in [0, *range(40, 70)]])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(line_filters, "changed_filters", None)
        index.delete(deletes_df)
    assert_matches_reference()
    index.delete(deletes_df)
    current_docs = {doc_id: current_docs[doc_id] for doc_id in range(1, 40)}
    assert_matches_reference()
    index.compact_into(str(tmp_path / "compacted"))
    assert_matches_reference("compacted")


def test_cuckoo_filter_removal_preserves_other_entries():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, size=120_000)
    to_keep = hashes[:20_000]
    to_remove = hashes[15_000:24_000]
    unseen = hashes[24_000:]
    cuckoo = CuckooFilter.with_room_for(15_000)
    cuckoo.add(to_keep)
    cuckoo.add(to_remove)
    assert cuckoo.may_hold(to_remove).all()
    cuckoo = CuckooFilter(bytes(cuckoo))
    cuckoo.remove(to_remove)
    assert len(cuckoo) == len(to_keep) and cuckoo.may_hold(to_keep).all()
    assert cuckoo.may_hold(hashes[20_000:]).mean() < 3e-4
    with pytest.raises(FilterFullError):
        cuckoo.add(unseen)
