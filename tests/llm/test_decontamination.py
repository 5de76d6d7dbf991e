"""Test the containment search against a brute-force comparison of items and documents."""

import random
import re

from eventlake.llm.decontamination import drop_contaminated, find_leaks
from eventlake.operators import joins
from tests.building import rows
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_text


def items(spark, entries):
    return documents(spark, entries).withColumnRenamed("doc_id", "item_id")


def reference_decontamination(entries, benchmark):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[start:] for start in range(width))))

    leaks = set()
    for doc_id, text in entries:
        doc_shingles = {width: get_shingles(text, width) for width in (2, 5)}
        for item_id, item in benchmark:
            item_shingles = get_shingles(item, width := min(5, len(tokenize(item))))
            overlap = len(item_shingles & doc_shingles.get(width, set()))
            if item_shingles and 5 * overlap >= 4 * len(item_shingles):
                leaks.add((doc_id, item_id, overlap, len(item_shingles)))
    return sort_rows(leaks)


def test_finds_all_leaks_with_and_without_broadcast_joins(spark, monkeypatch):
    rng = random.Random(0)
    benchmark = [
        (n, generate_text(n, size)) for n, size in enumerate([5, 9, 14, 40, 300] * 2)
    ]
    benchmark += [
        (10, "Two words"),
        (11, None),
        (12, "?!"),
        benchmark[3],
        (None, generate_text(20, 30)),
    ]
    entries = make_edge_case_rows() + [
        (500, "just two, WORDS"),
        (501, "two other words"),
    ]
    entries += [(502, f"{generate_text(1, 20_000)} {benchmark[0][1]}")] * 2 + [
        (None, generate_text(20, 30))
    ]
    for doc_id in range(150):
        words = rng.choice(benchmark[:10])[1].split()
        words = words[: len(words) - rng.choice([0, 1, 2, 3, 7, 8, 59, 60])]
        words = [word if rng.random() > 0.02 else "changed" for word in words]
        passage = rng.choice([" ", ",\n", "*** "]).join(words).title()
        entries.append(
            (doc_id, f"{generate_text(100 + doc_id, rng.choice([0, 500]))} {passage}")
        )

    expected = reference_decontamination(entries, benchmark)
    assert any(5 * overlap == 4 * size for *_, overlap, size in expected)
    for broadcast_threshold in (joins.BROADCAST_ROWS, 0):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_threshold)
        leaks_df = find_leaks(documents(spark, entries), items(spark, benchmark))
        assert rows(leaks_df.drop("containment")) == expected


def test_drops_only_contaminated_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 80)),
            (None, generate_text(1, 90)),
            (2, generate_text(2, 80)),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(0, generate_text(1, 20))]))
    assert rows(clean_df) == rows(docs_df.filter("doc_id > 1"))


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    entries = [(1, generate_text(1, 20))]
    assert find_leaks(documents(spark, []), items(spark, entries)).isEmpty()
    assert find_leaks(documents(spark, entries), items(spark, [])).isEmpty()
