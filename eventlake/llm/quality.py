"""Quality filtering using two heuristic rules and an isolation forest over text statistics.

The model is fitted on statistics of the labelled documents. Predictions then depend only on the
text, so the corpus is classified or filtered in a single pass with no join or shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from eventlake.llm.calibration import find_optimal_thresholds
from eventlake.llm.corpus import (
    resolve_document_labels,
    select_document_texts,
    sanitize_text,
)
from eventlake.llm.isolation_forest import IsolationForest
from eventlake.llm.sieve import apply_bloom_filter
from eventlake.llm.words import Words, flatten_non_empty, slice_text_batches
from eventlake.sources.workspace import materialize
from eventlake.tasks import Arrays, Batches, filter_rows, map_batches

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper_words",
    "n_letterless_words",
)
# Fallback for when the labels do not include both good and bad documents.
DEFAULT_THRESHOLD = 0.65

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_DAMPING_WORDS = 100
_DAMPING_LINES = 10
_SCORING_BATCH_SIZE = 512
_STATISTICS_SCHEMA = (
    "".join(f"{name} BIGINT, " for name in ("doc_id", *STATISTICS))
    + "base_failed BOOLEAN"
)


@dataclass(frozen=True)
class BaseRules:
    """Requires at least `min_words` words, at most `max_repeat_percent` in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that violate either rule."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """Keeps texts that pass the base rules and have an anomaly score below the threshold.

    Null and empty texts fail because they have no words. Long texts are never truncated or
    rejected for their length. Each row is classified independently, even if its ID is null or
    duplicated. Empty input produces an empty result.
    """

    rules: BaseRules
    forest: IsolationForest
    threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `compute_text_statistics` columns plus `anomaly_score`, `kept` and `threshold`."""
        schema = f"{_STATISTICS_SCHEMA}, anomaly_score DOUBLE, kept BOOLEAN"
        predictions = map_batches(select_document_texts(docs), self._judge, schema)
        return predictions.withColumn("threshold", lit(self.threshold))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, preserving all columns."""
        return filter_rows(docs, sanitize_text(), self._keeps)

    def _judge(self, batches: Batches) -> Batches:
        for batch in _score_batches(
            self.forest, _compute_batch_statistics(self.rules, batches)
        ):
            is_inlier = pc.less(batch["anomaly_score"], self.threshold)
            yield batch.append_column(
                "kept", pc.and_not(is_inlier, batch["base_failed"])
            )

    def _keeps(self, texts: Arrays) -> Arrays:
        batches = (pa.record_batch({"text": text_array}) for text_array in texts)
        return (batch["kept"] for batch in self._judge(batches))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    sample_rows: int = 16_384,
    seed: int = 0,
) -> QualityModel:
    """Fit the forest and threshold. `labels` has `doc_id` and `quality` (1 = good, 0 = bad).

    The forest is trained on at most `sample_rows` documents labelled good, because low-quality
    text is often too common to be anomalous in a mixed sample. If there are none, it falls back to
    unlabelled documents. The threshold minimizes classification errors over all labelled documents
    that pass the base rules.
    """

    def compute_passing_stats(df: DataFrame) -> DataFrame:
        return compute_text_statistics(df, rules).where(~col("base_failed"))

    def collect_sample(df: DataFrame) -> pa.Table:
        shuffled = df.orderBy(xxhash64(lit(seed), "doc_id"), *STATISTICS)
        return shuffled.limit(sample_rows).toArrow()

    doc_labels = materialize(
        resolve_document_labels(labels, "quality")
    ).withColumnRenamed("label", "good")
    id_hash = xxhash64("doc_id").alias("hash")
    candidates = apply_bloom_filter(
        select_document_texts(docs).select("*", id_hash), doc_labels.select(id_hash)
    )
    labelled = materialize(
        compute_passing_stats(candidates).join(doc_labels, "doc_id").hint("rebalance")
    )
    unlabelled = compute_passing_stats(docs).join(doc_labels, "doc_id", "left_anti")
    sample = collect_sample(labelled.where("good")) or collect_sample(unlabelled)
    forest = IsolationForest.grow(_compute_rate_features(sample), seed=seed)

    schema = f"{labelled.schema.toDDL()}, anomaly_score DOUBLE"
    scored = map_batches(labelled, partial(_score_batches, forest), schema)
    best = find_optimal_thresholds(
        scored.selectExpr("anomaly_score AS score", "NOT good AS label")
    ).first()
    return QualityModel(rules, forest, best.threshold if best else DEFAULT_THRESHOLD)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` and classify every row. Extra input columns are ignored."""
    return fit_quality(docs, labels).judge(docs)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `QualityModel` and return the rows that pass, preserving all columns."""
    return fit_quality(docs, labels).filter(docs)


def compute_text_statistics(
    docs: DataFrame, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Compute statistics over each document's full text in a single pass with no shuffle.

    `word_chars` counts code points in words, and `n_symbols` counts characters from `#*$%&|<>`.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier one.
    `n_repeat_words` counts words in any trigram that occurs more than once in the text.
    `n_upper_words` counts all-uppercase words, `n_letterless_words` counts words with no letters,
    and `n_letters` counts letters. `base_failed` is true if the text violates `rules`.
    """
    return map_batches(
        select_document_texts(docs),
        partial(_compute_batch_statistics, rules),
        _STATISTICS_SCHEMA,
    )


def _compute_batch_statistics(rules: BaseRules, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        vocabulary, word_ids = words.numbered()
        n_lines, n_dup_lines = _count_lines(batch["text"])
        letter_counts = _count_letters(vocabulary)[word_ids]
        statistics = {
            "n_words": words.counts,
            "word_chars": words.totals(
                np.asarray(pc.utf8_length(vocabulary))[word_ids]
            ),
            "n_symbols": pc.count_substring_regex(batch["text"], _SYMBOL_PATTERN).cast(
                pa.int64()
            ),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": words.totals(
                _mark_repeated_words(words.owners, word_ids, len(vocabulary))
            ),
            "n_lines": n_lines,
            "n_letters": words.totals(letter_counts),
            "n_upper_words": words.totals(
                np.asarray(pc.utf8_is_upper(vocabulary))[word_ids]
            ),
            "n_letterless_words": words.totals(letter_counts == 0),
        }
        base_failed = rules.failed(statistics["n_words"], statistics["n_repeat_words"])
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(
            {**passthrough_columns, **statistics, "base_failed": base_failed}
        )


def _count_letters(words: pa.StringArray) -> np.ndarray:
    letter_counts = np.array(pc.utf8_length(words))
    has_non_alpha = ~np.asarray(pc.utf8_is_alpha(words))
    letter_counts[has_non_alpha] -= np.asarray(
        pc.count_substring_regex(words.filter(has_non_alpha), r"[^\pL\pM]")
    )
    return letter_counts


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    lines, doc_indices = flatten_non_empty(pc.split_pattern(texts, "\n"))
    has_word = ~np.asarray(pc.ascii_is_space(lines))
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(doc_indices * len(lines) + line_ids).duplicated()
    return (
        np.bincount(doc_indices[has_word], minlength=len(texts)),
        np.bincount(doc_indices[has_word & is_duplicate], minlength=len(texts)),
    )


def _mark_repeated_words(
    doc_indices: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag words in repeated trigrams. Trigram IDs are encoded in two steps to fit in 64 bits."""
    bigram_ids, _ = pd.factorize(
        (doc_indices[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
    )
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = bigram_ids[starts] * vocab_size + word_ids[starts + 2]
    starts = starts[pd.Series(trigram_ids).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _score_batches(forest: IsolationForest, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(_SCORING_BATCH_SIZE):
            yield chunk.append_column(
                "anomaly_score", pa.array(forest.scores(_compute_rate_features(chunk)))
            )


def _compute_rate_features(statistics: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Normalize counts to rates so that length alone does not make a document anomalous.

    Repetition rates are smoothed because one duplicate line is a large fraction of a short text.
    """
    counts = {name: np.asarray(statistics[name]) for name in STATISTICS}
    per_word_columns = (
        "word_chars",
        "n_symbols",
        "n_upper_words",
        "n_letterless_words",
    )
    return np.column_stack(
        [
            *(
                counts[name] / np.maximum(counts["n_words"], 1)
                for name in per_word_columns
            ),
            counts["n_letters"] / np.maximum(counts["word_chars"], 1),
            counts["n_repeat_words"] / (counts["n_words"] + _DAMPING_WORDS),
            counts["n_dup_lines"] / (counts["n_lines"] + _DAMPING_LINES),
        ]
    )
