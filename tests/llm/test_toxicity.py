"""The classifier on held-out texts. The insults are nonsense, made up for the test."""

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm.convnet import TextConvNet, hash_words
from eventlake.llm.toxicity import flag_by_language, score_toxicity, train_toxicity
from tests.building import rows
from tests.llm.texts import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
)


def make_untrained_model(vocabulary: str) -> TextConvNet:
    hashes = np.unique(hash_words(pa.array(vocabulary.split())))
    return TextConvNet(hashes, np.zeros(len(hashes)))


def test_detects_unseen_insult_variants_and_insults_at_end_of_long_text(spark):
    insults = ["Grumblewort!", "snarfing", "snarfish"]
    entries = [
        (n, f"{generate_text(n, 40)} {insults[n % 3] if n % 4 == 0 else ''}")
        for n in range(400)
    ]
    entries += [
        (400, f"{generate_text(0, 50_000)} GRUMBLEWORT"),
        (404, "oh grumbleworts"),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (301, None),
    ]
    docs_df = documents(spark, entries)
    scores = rows(
        score_toxicity(
            docs_df, train_toxicity(docs_df, make_labels_df(spark, "toxic", labels))
        )
    )
    assert len(scores) == len(entries) and all(0 <= score <= 1 for *_, score in scores)
    assert [doc_id for doc_id, _, score in scores if score >= 0.5] == list(
        range(0, 405, 4)
    )


def test_wider_convolution_filters_learn_word_order():
    rng = np.random.default_rng(0)
    model = make_untrained_model("go away p q r s")
    labels = np.arange(600) % 2 == 0
    texts = [
        " ".join(
            [*rng.choice(list("pqrs"), 6), "go away" if is_toxic else "away go", "p"]
        )
        for is_toxic in labels
    ]
    model.train(model.encode(pa.array(texts[:500])), labels[:500], epochs=8)
    assert (
        (model.scores(model.encode(pa.array(texts[500:]))) >= 0.5) == labels[500:]
    ).all()


def test_gradients_match_finite_differences():
    model = make_untrained_model("a b c d")
    labels = np.array([True, False, True])
    model.embeddings = model.embeddings.astype(float)
    model.filters = [kernel.astype(float) for kernel in model.filters]
    model.output, model.bias = model.output.astype(float), model.bias.astype(float)
    model.embeddings[1:, 0] = np.linspace(0.01, 0.2, len(model.hashes))
    encoded_texts = model.encode(pa.array(["a b c d", "d a", "c"]))

    def compute_loss() -> float:
        scores = model.scores(encoded_texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    weights = [model.embeddings[1:], *model.filters, model.output, model.bias]
    embedding_grad, *other_grads = model.gradients(encoded_texts, labels)
    for weight, gradient in zip(
        weights, [embedding_grad[1:], *other_grads], strict=True
    ):
        loss_before = compute_loss()
        perturbation = np.random.default_rng(1).normal(0, 1e-8, weight.shape)
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_batch_scores_match_individual_scores():
    model = make_untrained_model("a b c d")
    texts = ["a b", "", "c d a", "d"]
    individual_scores = [
        model.scores(model.encode(pa.array([text])))[0] for text in texts
    ]
    assert model.scores(model.encode(pa.array(texts))) == pytest.approx(
        individual_scores
    )


def test_calibrates_threshold_per_language_with_enough_labels(spark):
    samples = [("en", 0.1, 0), ("en", 0.3, 1), (None, 0.7, 0), (None, 0.9, 1)] * 10
    samples += [("fr", 0.1, 0), ("fr", 0.3, 1)]
    scored_rows = [
        (doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(samples)
    ]
    scores_df = spark.createDataFrame(
        scored_rows, "doc_id BIGINT, lang STRING, score DOUBLE"
    )
    labels_df = make_labels_df(
        spark, "toxic", [(doc_id, row[2]) for doc_id, row in enumerate(samples)]
    )
    flagged_df = flag_by_language(scores_df, labels_df).filter("flagged")
    assert set(rows(flagged_df, "lang", "score")) == {("en", 0.3), (None, 0.9)}


@pytest.mark.parametrize("entries", [[], [(1, None), (2, "some words")]])
def test_flags_no_documents_without_labels(spark, entries):
    docs_df = documents(spark, entries, "lang")
    empty_labels_df = make_labels_df(spark, "toxic", [])
    flags_df = flag_by_language(
        score_toxicity(docs_df, train_toxicity(docs_df, empty_labels_df)),
        empty_labels_df,
    )
    assert rows(flags_df, "flagged") == [(False,)] * len(entries)
