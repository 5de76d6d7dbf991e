"""Test text statistics against a Python reference, and classification of unlabelled documents."""

from collections import Counter

import numpy as np
import pytest

from eventlake.llm.calibration import find_optimal_thresholds
from eventlake.llm.isolation_forest import IsolationForest
from eventlake.llm.quality import (
    STATISTICS,
    fit_quality,
    classify_quality,
    compute_text_statistics,
)
from tests.building import physical_plan, rows
from tests.llm.texts import (
    documents,
    sort_rows,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated_starts for offset in range(3)}),
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c",
        "a b c x a b c",
        "x\nx\nx \n \n \nx",
        "<#1> | $5 & 2%*",
    ]
    entries = [*enumerate(texts), *make_edge_case_rows()]
    stats_df = compute_text_statistics(documents(spark, entries).coalesce(1))
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in entries
    )
    assert rows(stats_df, "doc_id", *STATISTICS[:5]) == expected


def test_rejects_unlabelled_low_quality_text_and_keeps_prose(spark):
    # Generate synthetic low-quality text by injecting symbols.
    noise_fns = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
    ]
    clean_rows = [(doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(300)]
    noisy_rows = [
        (doc_id, noise_fns[doc_id % 4 // 2](generate_text(doc_id, 90)))
        for doc_id in range(300, 400)
    ]
    labels = [(doc_id, int(doc_id < 300)) for doc_id in range(0, 400, 2)]
    labels += [(0, 1), (1, None), (None, 0), (3, 0), (3, 1)]
    docs_df = documents(spark, clean_rows + noisy_rows + make_edge_case_rows())
    predictions = rows(
        classify_quality(docs_df, make_labels_df(spark, "quality", labels)),
        "doc_id",
        "kept",
    )
    assert len(predictions) == docs_df.count()
    assert [doc_id for doc_id, is_kept in predictions if is_kept] == [
        None,
        *range(300),
        1007,
        1008,
        1008,
    ]


def test_fitted_model_filters_unseen_documents_per_row_without_shuffle(spark):
    # Generate synthetic low-quality text by injecting symbols.
    noisy_text = generate_text(1, 90).replace(" ", " | ")
    train_rows = [
        *((doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(100)),
        (100, noisy_text),
    ]
    labels_df = make_labels_df(
        spark, "quality", [(doc_id, int(doc_id < 100)) for doc_id, _ in train_rows]
    )
    model = fit_quality(documents(spark, train_rows), labels_df)

    clean_rows = [(5, generate_text(500, 80)), *make_edge_case_rows()[7:]]
    docs_df = documents(
        spark, [(5, noisy_text), *make_edge_case_rows()[:7], *clean_rows]
    ).coalesce(1)
    docs_df = docs_df.selectExpr("*", "map(1, array(doc_id)) AS `odd.name`")
    filtered_df = model.filter(docs_df)
    assert filtered_df.schema == docs_df.schema and rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean_rows)
    assert rows(model.judge(docs_df).filter("kept"), "doc_id") == rows(
        filtered_df, "doc_id"
    )
    assert "Exchange" not in physical_plan(filtered_df)


def test_base_rules_apply_at_boundary_values_without_labels(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "a " * 25 + generate_text(1, 25),
        "a " * 26 + generate_text(1, 25),
    ]
    empty_labels_df = make_labels_df(spark, "quality", [])
    classified_df = classify_quality(
        documents(spark, list(enumerate(texts))), empty_labels_df
    )
    assert rows(classified_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )
    assert classified_df.filter("base_failed AND kept").isEmpty()
    assert classify_quality(documents(spark, []), empty_labels_df).isEmpty()


def test_isolation_forest_detects_outlier_in_constant_training_feature():
    train_features = np.c_[
        np.random.default_rng(0).normal(size=(500, 2)), np.zeros(500)
    ]
    centre_score, edge_score, outlier_score, novelty_score = IsolationForest.grow(
        train_features
    ).scores(np.array([[0, 0, 0], [2.5, 0, 0], [30, 0, 0], [0, 0, 1]]))
    assert centre_score < edge_score < outlier_score and edge_score < novelty_score


def test_optimal_threshold_is_midpoint_of_best_score_gap(spark):
    scored_rows = [
        ("a", 0.1, False),
        ("a", 0.2, False),
        ("a", 0.6, True),
        ("b", 0.5, True),
    ]
    scored_rows += [(None, 0.1, True), *[(None, 0.7, False), (None, 0.9, True)] * 2]
    scores_df = spark.createDataFrame(
        scored_rows, "lang STRING, score DOUBLE, label BOOLEAN"
    )
    thresholds = dict(rows(find_optimal_thresholds(scores_df, ["lang"])))
    assert thresholds == pytest.approx({"a": 0.4, None: 0.8}, abs=1e-3)
