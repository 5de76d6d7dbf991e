"""Benchmark contamination detection using a size-partitioned MinHash containment search.

Jaccard similarity is unsuitable here: a 20-word item inside a 20,000-word document scores only
0.001. As in LSH Ensemble (Zhu et al., VLDB 2016), the indexed sets are therefore partitioned by
size, and each partition derives its own parameters for the containment threshold:

- Its upper size bound sets the length k of its bottom-k MinHash signatures. k exceeds the number
  of shingles that a containing document may be missing, so such a document matches part of the
  signature regardless of its length, and there are no false negatives.
- Its signatures set a hash ceiling. A document's sketch is its min-hashes up to the ceiling, so
  the sketch grows with the document instead of becoming sparser.
- Its lower size bound sets the minimum size of the documents checked against it.

Candidates are verified against the actual shingles. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nullifzero,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.corpus import (
    select_document_texts,
    filter_by_ids,
    extract_normalized_words,
    sanitize_text,
)
from eventlake.llm.sieve import apply_bloom_filter
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.sources.workspace import materialize, materialize_counted

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Signatures have this many more min-hashes than may be missing, to filter out chance matches.
_MIN_SIGNATURE_MATCHES = 3
_MIN_HASH_VALUE = -(2**63)


@dataclass(frozen=True)
class _SizePartition:
    width: int
    least_shingles: int
    ceiling: int


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs with shingle containment of `min_containment` or more.

    `containment` is `shared_shingles` divided by the item's distinct `item_shingles`. Words are
    lowercase alphanumeric tokens, so matching ignores whitespace and punctuation differences. An
    item with fewer than `shingle_words` words must match in full.

    Texts are never truncated; null texts and texts without words match nothing. Document rows with
    the same id, including null, count as one document. Item rows with the same id are searched
    separately, and the best match is reported. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts_df = select_document_texts(docs_df)
    item_shingles_df = materialize(
        _build_item_shingles(items_df, shingle_words, min_containment)
    )
    signatures_df, signature_count = materialize_counted(
        _build_signatures(item_shingles_df, min_containment)
    )
    # There is one size partition per shingle width and power of two.
    bounds_df = signatures_df.groupBy("width", "upper_size").agg(
        F.min("needed"), F.max("hash")
    )
    partitions = [
        _SizePartition(*row) for row in bounds_df.drop("upper_size").collect()
    ]
    widths = sorted({partition.width for partition in partitions}) or [shingle_words]

    sketches_df = _build_shingles(texts_df, widths, shingle_words).filter(
        col("hash") <= _get_hash_ceiling(partitions)
    )
    index_df = broadcast_if_small(
        signatures_df.select("hash", "item", "quorum"), signature_count
    )
    grouped_matches = (
        apply_bloom_filter(sketches_df, signatures_df)
        .join(index_df, "hash")
        .groupBy("doc_id", "item", "quorum")
    )
    matched_df = grouped_matches.agg(count_distinct("hash").alias("agreeing")).filter(
        "agreeing >= quorum"
    )
    candidates_df, candidate_count = materialize_counted(
        matched_df.select("doc_id", "item")
    )

    candidate_docs_df = filter_by_ids(
        texts_df, broadcast_if_small(candidates_df, candidate_count), keep=True
    )
    doc_shingles_df = apply_bloom_filter(
        _build_shingles(candidate_docs_df, widths, shingle_words), item_shingles_df
    )
    candidate_shingles_df = candidates_df.join(item_shingles_df, "item")
    return _verify_candidates(
        candidate_shingles_df, doc_shingles_df.select("doc_id", _shingle_text())
    )


def drop_contaminated(docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    contaminated_ids_df = find_leaks(docs_df, items_df).select("doc_id").distinct()
    return filter_by_ids(
        docs_df,
        broadcast_if_small(*materialize_counted(contaminated_ids_df)),
        keep=False,
    )


def _build_item_shingles(
    items_df: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return each item's distinct shingles, their count and the number `needed` for a match."""
    distinct_df = items_df.select("item_id", sanitize_text()).distinct()
    indexed_df = materialize(
        distinct_df.withColumn("item", monotonically_increasing_id())
    )
    tokenized_df = indexed_df.select(
        "item", "item_id", extract_normalized_words("text").alias("words")
    )
    width = nullifzero(least(F.size("words"), lit(shingle_words)))
    windows_df = _explode_windows(
        tokenized_df.withColumn("width", width), shingle_words
    )
    shingles_df = windows_df.select("item", "item_id", "width", "hash", _shingle_text())
    counted_df = shingles_df.distinct().withColumn(
        "size", count("*").over(Window.partitionBy("item"))
    )
    return counted_df.withColumn(
        "needed", _min_shared_shingles(col("size"), min_containment)
    )


def _build_signatures(item_shingles_df: DataFrame, min_containment: float) -> DataFrame:
    """Build each item's bottom-k signature and the `quorum` of hashes a document must match.

    Hashes shared by many items, such as those of a common instruction, are ranked last. Otherwise
    every document with that phrase would join to all of those items.
    """
    shared_hashes_df = item_shingles_df.groupBy("hash").count().filter("count > 1")
    frequency_window = Window.partitionBy("item").orderBy(
        asc_nulls_first("count"), "hash"
    )
    upper_size = F.pow(lit(2), ceil(log2("size"))).cast("long")
    ranked_df = item_shingles_df.join(
        materialize(shared_hashes_df), "hash", "left"
    ).withColumns(
        {"rank": row_number().over(frequency_window), "upper_size": upper_size}
    )
    max_missing = col("upper_size") - _min_shared_shingles(
        col("upper_size"), min_containment
    )
    signature_length = least(max_missing + _MIN_SIGNATURE_MATCHES, col("size"))
    min_matches = (signature_length - (col("size") - col("needed"))).alias("quorum")
    bottom_k_df = ranked_df.filter(col("rank") <= signature_length)
    return bottom_k_df.select(
        "item", "hash", "width", "upper_size", "needed", min_matches
    )


def _get_hash_ceiling(partitions: list[_SizePartition]) -> Column:
    """Return the highest hash ceiling among the partitions whose minimum size a document meets."""
    ceiling = lit(_MIN_HASH_VALUE)
    for partition in sorted(partitions, key=lambda partition: partition.ceiling):
        meets_min_size = (
            F.size("words") >= partition.least_shingles + partition.width - 1
        )
        is_eligible = (col("width") == partition.width) & meets_min_size
        ceiling = when(is_eligible, partition.ceiling).otherwise(ceiling)
    return ceiling


def _verify_candidates(
    candidate_shingles_df: DataFrame, doc_shingles_df: DataFrame
) -> DataFrame:
    shared_df = null_safe_join(
        candidate_shingles_df, doc_shingles_df, ["doc_id", "shingle"], "left_semi"
    )
    counts_df = shared_df.groupBy("doc_id", "item", "item_id", "size", "needed").count()
    match_stats = struct(
        (col("count") / col("size")).alias("containment"),
        col("count").alias("shared_shingles"),
        col("size").alias("item_shingles"),
    )
    grouped_leaks = counts_df.filter("count >= needed").groupBy("doc_id", "item_id")
    return grouped_leaks.agg(F.max(match_stats).alias("best")).select(
        "doc_id", "item_id", "best.*"
    )


def _build_shingles(
    texts_df: DataFrame, widths: list[int], shingle_words: int
) -> DataFrame:
    tokenized_df = texts_df.select(
        "doc_id", extract_normalized_words("text").alias("words")
    )
    return _explode_windows(
        tokenized_df.withColumn("width", explode(lit(widths))), shingle_words
    )


def _explode_windows(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `words` into sliding windows of size `width`, each with its `start` and `hash`."""
    last_start = F.size("words") - col("width")
    windows_df = df.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    words = (
        when(col("width") > offset, get("words", col("start") + offset))
        for offset in range(shingle_words)
    )
    return windows_df.withColumn("hash", xxhash64(*words))


def _shingle_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("width"))).alias(
        "shingle"
    )


def _min_shared_shingles(size: Column, min_containment: float) -> Column:
    # Round first so floating-point error cannot push a product like 0.8 * 15 just above an integer.
    return ceil(F.round(size * min_containment, 6))
