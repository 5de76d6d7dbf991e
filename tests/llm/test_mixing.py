"""Test that mixing targets match the reference and sources are interleaved evenly."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from eventlake.llm.mixing import (
    assign_round_robin_weights,
    find_golden_ratio_step,
    plan_mix,
)
from tests.building import physical_plan, rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text, split_words


def reference_mixing_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if weights[name] * words_per_weight > 3 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_valid_mixture(allocation_df, entries) -> None:
    sizes, sampled_by_source = Counter(), Counter()
    for _, text, source in entries:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    actual = rows(allocation_df, "source", "size", "source_size", "target", "taken")
    for source, size, source_size, target, sampled_words in actual:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        if size:
            assert (
                round(target) // source_size
                <= sampled_words / size
                <= math.ceil(target / source_size)
            )
        sampled_by_source[source] += sampled_words
    assert len(actual) == len(entries)
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.5)


def test_mixes_skewed_and_edge_case_sources(spark, many_partitions):
    sources = ["hot"] * 6 + ["\uff5e", "👍", "👍", "B", ""]
    entries = [
        (n, generate_text(n, 1 + n * 37 % 400), sources[n % 11]) for n in range(600)
    ]
    entries += [(700, "tiny source", "a"), (701, None, "void")]
    entries += [(*entry, None) for entry in make_edge_case_rows()]
    docs_df = documents(spark, entries)
    weights = assign_round_robin_weights(docs_df, (1, 2, 3))
    mix, repartitioned_mix = (
        plan_mix(df, weights, block_words=64)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_valid_mixture(mix.taken(), entries)
    pieces = mix.pieces.drop("row")
    assert rows(pieces) == rows(repartitioned_mix.pieces.drop("row"))

    pieces = pieces.toArrow().to_pandas().fillna({"source": "null"})
    slots = pieces.groupby(["slot", "source"], as_index=False)["n_words"].sum()
    assert slots["slot"].tolist() == list(range(len(slots)))
    for source, source_slots in slots.groupby("source"):
        assert (source_slots["n_words"].iloc[:-1] == 64).all()
        deviation = (slots["source"] == source).cumsum() - (slots["slot"] + 1) * len(
            source_slots
        ) / len(slots)
        assert deviation.abs().max() < 4

    mixed_df = mix.documents(docs_df)
    row_counts = Counter(rows(mixed_df))
    assert mixed_df.schema.names == docs_df.schema.names and row_counts.keys() < set(
        rows(docs_df)
    )
    assert {
        row[0]: count for row, count in row_counts.items() if row[2] in ("a", "void")
    } == {700: 3}
    planned = mix.taken().where("size > 0").groupBy("doc_id")
    planned = planned.agg(expr("count(*) * round(sum(taken) / sum(size)) AS n")).where(
        "n > 0"
    )
    assert {row[0]: count for row, count in row_counts.items()} == dict(rows(planned))
    assert "Exchange hashpartitioning" not in physical_plan(mixed_df)


@pytest.mark.parametrize("entries", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mix(spark, entries):
    docs_df = documents(spark, entries)
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df, (1, 2, 3)))
    assert rows(mix.taken(), "size", "target", "taken") == [(0, 0.0, 0)] * len(entries)
    assert mix.documents(docs_df).isEmpty()


def test_golden_ratio_step_is_coprime_with_slot_count():
    assert find_golden_ratio_step(144) == 89
    assert all(
        math.gcd(find_golden_ratio_step(num_slots), num_slots) == 1
        for num_slots in [*range(300), 10**12]
    )
