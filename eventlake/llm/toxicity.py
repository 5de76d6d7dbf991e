"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, tanh, xxhash64

from eventlake.llm.calibration import find_optimal_thresholds
from eventlake.llm.convnet import TextConvNet, hash_words
from eventlake.llm.corpus import (
    resolve_document_labels,
    select_document_texts,
    sanitize_text,
)
from eventlake.llm.words import Words, slice_text_batches
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.sources.workspace import materialize, materialize_counted
from eventlake.tasks import Batches, map_batches

DEFAULT_THRESHOLD = 0.5

_MAX_EMBEDDINGS = 32_768
_COMMON_WORD_MIN_DOCS = 20
_MIN_CALIBRATION_ROWS = 10
# Priors: the odds that a hash is a toxicity marker, and the probability that a text containing a
# marker is toxic.
_MARKER_ODDS = 2e-4
_MARKER_PRECISION = 0.97


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    max_train_bytes: int = 8_000_000,
    epochs: int = 4,
    seed: int = 0,
) -> TextConvNet:
    """Train the classifier on the documents that have a `toxic` label in `labels`.

    Up to `sample_rows` labelled documents are sampled by id hash, then exact duplicates and most
    near-duplicates are removed. Per-label word counts, computed in Spark, select up to 32,768
    hashes to embed and initialize their embeddings. Gradient descent then runs on untruncated
    texts totalling at most `max_train_bytes`, half per label; only those texts are collected.

    If either class has no examples, the model is untrained and every text scores about 0.02.
    """
    sampled_labels = resolve_document_labels(labels, "toxic").withColumn(
        "draw", xxhash64(lit(seed), "doc_id")
    )
    sampled_labels = sampled_labels.orderBy("draw").limit(sample_rows)
    sample = select_document_texts(docs).join(
        broadcast_if_small(sampled_labels, sample_rows), "doc_id"
    )
    schema = "draw BIGINT, label BOOLEAN, bytes BIGINT, family BIGINT"
    minhashes = map_batches(
        sample.withColumn("bytes", octet_length("text")), _compute_minhash_keys, schema
    )
    per_id = minhashes.groupBy("draw", "label").agg(
        F.sum("bytes").alias("bytes"), F.min("family").alias("family")
    )
    examples = (
        per_id.toArrow()
        .to_pandas()
        .sort_values("draw")
        .drop_duplicates(["family", "label"])
    )
    if examples["label"].nunique() < 2:
        return TextConvNet(np.zeros(0, np.int64), np.zeros(0), seed)

    def select_texts(subset: pd.DataFrame) -> DataFrame:
        sample_keys = docs.sparkSession.createDataFrame(
            pa.table({"draw": subset["draw"]})
        )
        return sample.join(
            broadcast_if_small(sample_keys, len(subset)), "draw", "left_semi"
        )

    features = _select_embedding_hashes(
        select_texts(examples), toxic_share=examples["label"].mean()
    )
    model = TextConvNet(
        np.asarray(features["hash"]), np.asarray(features["evidence"]), seed
    )
    train_set = examples[examples["bytes"] <= max_train_bytes / 2]
    train_set = train_set[
        train_set.groupby("label")["bytes"].cumsum() <= max_train_bytes / 2
    ]
    table = (
        select_texts(train_set)
        .toArrow()
        .sort_by([("draw", "ascending"), ("text", "ascending")])
    )
    model.train(
        model.encode(table["text"].combine_chunks()), np.asarray(table["label"]), epochs
    )
    return model


def score_toxicity(docs: DataFrame, model: TextConvNet) -> DataFrame:
    """Return `doc_id`, `lang` and a `score` from 0 to 1 based only on the document's full text.

    Returns one row per input row, including duplicates and null ids. Null text is scored as empty,
    and long text is not truncated. `lang` is null if the column is missing, other columns are
    ignored, and empty input produces empty output. Requires no shuffle.
    """
    lang = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), lang, sanitize_text()
    )
    return map_batches(
        texts,
        partial(_score_batches, model),
        "doc_id BIGINT, lang STRING, score DOUBLE",
    )


def flag_by_language(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a per-language `threshold` and set `flagged` for scores at or above it.

    Each threshold minimizes errors over all labelled documents in its language, with null treated
    as a separate language. It defaults to 0.5 if either class has fewer than ten examples.
    """
    scores = materialize(scores.select("doc_id", "lang", "score"))
    labelled = scores.join(resolve_document_labels(labels, "toxic"), "doc_id")
    thresholds = find_optimal_thresholds(labelled, ["lang"], _MIN_CALIBRATION_ROWS)
    joined = null_safe_join(
        scores, broadcast_if_small(*materialize_counted(thresholds)), ["lang"], "left"
    )
    with_defaults = joined.withColumn(
        "threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD))
    )
    return with_defaults.withColumn("flagged", col("score") >= col("threshold"))


def _compute_minhash_keys(batches: Batches) -> Batches:
    """Compute each text's MinHash over word bigrams, which near-duplicates tend to share."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        vocabulary, word_indices = words.numbered()
        hashes = pd.util.hash_array(np.asarray(vocabulary, object), categorize=False)[
            word_indices
        ]
        hashes[:-1] += np.where(
            np.diff(words.owners) == 0, hashes[1:] * np.uint64(31), 0
        )
        minhashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(minhashes, words.owners, hashes.view(np.int64))
        text_metadata = {"bytes": batch["bytes"].cast(pa.int64()), "family": minhashes}
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], **text_metadata}
        )


def _select_embedding_hashes(examples: DataFrame, toxic_share: float) -> pa.Table:
    """Select likely toxicity markers and common words, with marker probability as `evidence`."""
    partial_counts = map_batches(
        examples, _count_hashes, "hash BIGINT, toxic BIGINT, clean BIGINT"
    )
    counts = partial_counts.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    log_odds = (
        math.log(_MARKER_ODDS)
        + col("toxic") * math.log(_MARKER_PRECISION / toxic_share)
        + col("clean") * math.log((1 - _MARKER_PRECISION) / (1 - toxic_share))
    )
    doc_frequency = col("toxic") + col("clean")
    scored = counts.withColumn("evidence", 0.5 + 0.5 * tanh(log_odds / 2))
    is_informative = col("evidence") > 0.01
    ranked = scored.where(is_informative | (doc_frequency >= _COMMON_WORD_MIN_DOCS))
    ranked = ranked.orderBy(desc(F.round("evidence", 1)), desc(doc_frequency), "hash")
    return ranked.limit(_MAX_EMBEDDINGS).toArrow()


def _count_hashes(batches: Batches) -> Batches:
    """Count the toxic and clean texts that contain each hash, per batch slice."""
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        vocabulary, word_indices = words.numbered()
        for column in hash_words(vocabulary).T:
            codes, hashes = pd.factorize(column)
            hash_text_pairs = pd.unique(codes[word_indices] * len(batch) + words.owners)
            hash_indices, text_indices = np.divmod(hash_text_pairs, len(batch))
            is_toxic = np.asarray(batch["label"])[text_indices]
            toxic_counts = np.bincount(hash_indices[is_toxic], minlength=len(hashes))
            clean_counts = np.bincount(hash_indices[~is_toxic], minlength=len(hashes))
            yield pa.record_batch(
                {"hash": hashes, "toxic": toxic_counts, "clean": clean_counts}
            )


def _score_batches(model: TextConvNet, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        scores = pa.array(model.scores(model.encode(batch["text"])))
        yield batch.drop_columns("text").append_column("score", scores)
