"""Licence detection using the Dice coefficient between passage and template word bigrams.

The intersection of two sets of sizes s and n has at most min(s, n) elements, so a coefficient of t
requires s to be between n*t/(2-t) and n*(2-t)/t. A join on size buckets compares each passage only
with the templates within those bounds. Everything runs in the JVM, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventlake.llm.corpus import (
    select_document_texts,
    bind_once,
    extract_normalized_words,
)
from eventlake.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    build_standard_templates,
)
from eventlake.llm.license_windows import find_matching_windows
from eventlake.operators.frames import create_literal_df, select_with_pushdown_barrier
from eventlake.operators.joins import null_safe_join

MIN_DICE = 0.8

# Paragraph, line and sentence delimiters. A line without letters or digits counts as blank.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s+|\n")
_SIZE_BUCKETS_PER_DOUBLING = 4


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each `passage` that matches a template, with the best match's licence and `dice`.

    A notice is usually a small part of a document, so every sentence, line and paragraph is
    compared in addition to the full text. So is every sliding window of a template's word count,
    which may start mid-sentence and span paragraphs. Only the best window for each notice is
    returned, unless it follows "not" or has nothing that identifies the licence category. A
    fragment of a template that appears verbatim in the text is not reported as another licence.

    Matching ignores case, punctuation, layout and the "licence"/"license" spelling. Ties are broken
    in favour of the most restrictive licence.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    resolved_templates = build_standard_templates() if templates is None else templates
    templates_df = _build_template_bigrams(
        docs.sparkSession, resolved_templates, min_dice
    )
    texts = select_document_texts(docs).filter(
        _contains_anchor(_select_anchor_bigrams(templates_df), col("text"))
    )
    passages = _extract_passages(texts, templates_df, min_dice)
    passages = select_with_pushdown_barrier(
        passages, passages.columns, {"bigrams": _distinct_bigrams(col("passage"))}
    )

    size = F.size("bigrams")
    size_buckets = explode(
        sequence(_size_bucket(col("least")), _size_bucket(col("most")))
    )
    # Safe to broadcast: the templates come from the driver, and each spans only a few size buckets.
    bucketed_templates = broadcast(templates_df.withColumn("size_class", size_buckets))
    candidates = passages.withColumn("size_class", _size_bucket(size)).join(
        bucketed_templates, "size_class"
    )
    overlap = F.size(array_intersect("bigrams", "wording"))
    within_bounds = size.between(col("least"), col("most"))
    dice = when(within_bounds, 2 * overlap / (size + F.size("wording")))
    matches = candidates.withColumn("dice", dice).filter(
        (col("dice") >= min_dice) & ~_is_fragment_of_other_license()
    )
    closest = F.max(struct("dice", _strictness_rank(), "license", "category")).alias(
        "closest"
    )
    best_matches = matches.groupBy("doc_id", "passage").agg(closest)
    return best_matches.select(
        "doc_id", "closest.license", "closest.category", "closest.dice", "passage"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each document's most restrictive `license` and all of its detected `licenses`.

    `category`, `dice` and `passage` describe the most restrictive match. If nothing matches, as for
    null and empty texts, they are null and `licenses` is empty. There is one output row per input
    row, and rows with the same id, including null, share their matches. Texts are never truncated,
    other columns are ignored, and empty input produces an empty result.
    """
    ranked_match = struct(_strictness_rank(), "dice", "license", "category", "passage")
    matches_by_doc = find_licenses(docs, templates, min_dice).groupBy("doc_id")
    summary = matches_by_doc.agg(
        F.max(ranked_match).alias("main"), collect_set("license").alias("licenses")
    )
    return null_safe_join(
        select_document_texts(docs).select("doc_id"), summary, ["doc_id"], "left"
    ).select(
        "doc_id",
        *(f"main.{name}" for name in ("license", "category", "dice", "passage")),
        sort_array(coalesce("licenses", array())).alias("licenses"),
    )


def _extract_passages(
    texts: DataFrame, templates_df: DataFrame, min_dice: float
) -> DataFrame:
    """Return each candidate `passage`, with its text's exact template matches as `verbatim`."""

    def tag_passages(passages: Column, is_window: bool) -> Column:
        flag = lit(is_window).alias("is_window")
        return transform(
            passages, lambda passage: struct(passage.alias("passage"), flag)
        )

    def to_license_bigrams(window: Column) -> Column:
        return struct(
            window.license.alias("license"),
            _distinct_bigrams(window.passage).alias("wording"),
        )

    text = col("text")
    ranked_templates = templates_df.select("*", _strictness_rank())
    windows = find_matching_windows(
        text, _all_bigrams(text), ranked_templates, min_dice
    )
    with_windows = select_with_pushdown_barrier(
        texts, texts.columns, {"windows": windows}
    )
    exact_matches = transform(
        F.filter("windows", lambda window: window.dice == 1), to_license_bigrams
    )
    with_windows = select_with_pushdown_barrier(
        with_windows, with_windows.columns, {"verbatim": array_distinct(exact_matches)}
    )
    segments = concat(
        array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS)
    )
    window_passages = array_distinct("windows.passage")
    all_passages = concat(
        tag_passages(array_except(segments, window_passages), False),
        tag_passages(window_passages, True),
    )
    return with_windows.select("doc_id", "verbatim", inline(all_passages))


def _is_fragment_of_other_license() -> Column:
    """Check whether an inexact match's shared bigrams all occur in another licence's exact match.

    A delimiter can truncate a notice before the licence name. Windows are exempt because their
    overlaps have already been resolved by position.
    """
    shared_bigrams = array_intersect("bigrams", "wording")

    def subsumes_match(other: Column) -> Column:
        num_uncovered = F.size(array_except(shared_bigrams, other.wording))
        return (other.license != col("license")) & (num_uncovered == 0)

    return ~col("is_window") & (col("dice") < 1) & exists("verbatim", subsumes_match)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> DataFrame:
    """Return each template's bigrams and the bounds (`least`, `most`) on a match's bigram count."""
    templates_df = create_literal_df(
        spark, templates, "license STRING, category STRING, text STRING"
    )
    features = {
        "wording": _distinct_bigrams(col("text")),
        "words": F.size(extract_normalized_words("text")),
    }
    with_bigrams = select_with_pushdown_barrier(
        templates_df, ["license", "category"], features
    )
    size = F.size("wording")
    ratio = min_dice / (2 - min_dice)
    bounds = {
        "least": ceil(F.round(size * ratio, 6)),
        "most": floor(F.round(size / ratio, 6)),
    }
    return with_bigrams.filter(size > 0).withColumns(bounds)


def _select_anchor_bigrams(templates_df: DataFrame) -> list[str]:
    """Select bigrams for prefiltering texts, such that every match contains at least one.

    A match shares at least `least` of a template's bigrams, so any `least` - 1 can be omitted. The
    shortest are omitted because they are the most common in ordinary prose.
    """
    with_lengths = transform(
        "wording", lambda bigram: struct(length(bigram), bigram.alias("pair"))
    )
    longest = F.slice(
        sort_array(with_lengths).pair, col("least").cast("int"), F.size("wording")
    )
    return sorted(
        {
            bigram
            for (bigrams,) in templates_df.select(longest).collect()
            for bigram in bigrams
        }
    )


def _contains_anchor(anchors: list[str], text: Column) -> Column:
    return exists(_all_bigrams(text), lambda bigram: bigram.isin(anchors))


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_all_bigrams(text))


def _all_bigrams(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(
            next_words, lambda word, pos: concat_ws(" ", get(words, pos), word)
        )

    return bind_once(
        extract_normalized_words(replace(lower(text), lit("licenc"), lit("licens"))),
        build_bigrams,
    )


def _size_bucket(size: Column) -> Column:
    return floor(log2(size) * _SIZE_BUCKETS_PER_DOUBLING)


def _strictness_rank() -> Column:
    return array_position(lit(list(CATEGORIES)), col("category")).alias("strictness")
