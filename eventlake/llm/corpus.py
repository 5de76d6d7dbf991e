"""Helpers for document DataFrames, which have `doc_id`, `text` and any additional columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from eventlake.functions.columns import ColumnOrName

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs_df.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def resolve_document_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, dropping null and conflicting labels."""
    typed_df = labels_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("boolean").alias("label"),
    )
    resolved_label = when(F.min("label") == F.max("label"), F.max("label")).alias(
        "label"
    )
    return typed_df.groupBy("doc_id").agg(resolved_label).dropna()


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop documents whose `doc_id` is in `ids_df` (null-safe). Columns are unchanged."""
    join_condition = col("documents.doc_id").eqNullSafe(col("listed.doc_id"))
    lookup_df = ids_df.select("doc_id").alias("listed")
    return docs_df.alias("documents").join(
        lookup_df, join_condition, "left_semi" if keep else "left_anti"
    )


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(_WORD_PATTERN)


def extract_normalized_words(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return regexp_extract_all(lower(text), lit(_ALPHANUMERIC_WORD_PATTERN), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for an expression that references it repeatedly, even in a filter."""
    return transform(array(value), lambda x: build_expr(x))[0]
