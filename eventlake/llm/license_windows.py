"""Sliding-window matching of licence templates across sentence and paragraph boundaries.

A window has the same word count as its template. It can only match if it contains at least `least`
of the template's bigrams, so all other windows are pruned before scoring. Each text is searched
within its own row.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from eventlake.llm.corpus import bind_once

_TEMPLATES_SCHEMA = "ARRAY<STRUCT<license STRING, wording ARRAY<STRING>, words INT, least INT, strictness INT>>"
_WORD_AND_SEPARATOR_PATTERN = r"[\p{L}\p{N}\p{M}]+[^\p{L}\p{N}\p{M}]*"
_NEGATION_PATTERN = r"(?i)\Anot\h+\z"


def find_matching_windows(
    text: Column, text_bigrams: Column, templates_df: DataFrame, min_dice: float
) -> Column:
    """Return the `passage`, `license` and `dice` of the best window for each notice in a text.

    `text_bigrams` must contain all of the text's bigrams, in order.
    """
    rows = templates_df.select(
        "license", "wording", "words", "least", "strictness"
    ).collect()
    vocabulary = sorted({bigram for row in rows for bigram in row.wording})
    templates = from_json(
        lit(json.dumps([row.asDict() for row in rows])), _TEMPLATES_SCHEMA
    )
    max_words = lit(max((row.words for row in rows), default=0))

    def search(bigrams: Column) -> Column:
        def match_template(template: Column, vocab_hits: Column) -> Column:
            hits = F.filter(
                vocab_hits,
                lambda pos: array_contains(template.wording, get(bigrams, pos)),
            )
            starts = bind_once(
                hits,
                lambda hit_positions: _find_candidate_starts(
                    hit_positions, template, size(bigrams)
                ),
            )
            scored = transform(
                starts, lambda start: _score_window(bigrams, start, template)
            )
            matches = F.filter(
                scored,
                lambda window: (window.dice >= min_dice)
                & ~_is_ambiguous(window, bigrams, template, templates),
            )
            return _suppress_overlapping_windows(matches, template.words)

        def match_all_templates(vocab_hits: Column) -> Column:
            return flatten(
                transform(
                    templates, lambda template: match_template(template, vocab_hits)
                )
            )

        positions = transform(
            bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)
        )
        return _suppress_overlapping_windows(
            sort_array(bind_once(F.filter(positions, isnotnull), match_all_templates)),
            max_words,
        )

    return _extract_window_passages(text, bind_once(text_bigrams, search))


def _find_candidate_starts(
    hits: Column, template: Column, bigram_count: Column
) -> Column:
    """Return the ascending start positions of windows with at least `least` of the sorted `hits`."""
    span = template.words - 1

    def get_starts_for_first_hit(hit: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + template.least - 1)
        min_start = greatest(
            lit(0), get(hits, index - 1) + 1, last_required_hit - span + 1
        )
        max_start = least(hit, bigram_count - span)
        is_valid = last_required_hit.isNotNull() & (min_start <= max_start)
        return when(is_valid, sequence(min_start, max_start)).otherwise(array())

    return flatten(transform(hits, get_starts_for_first_hit))


def _score_window(bigrams: Column, start: Column, template: Column) -> Column:
    def compute_dice(window_bigrams: Column) -> Column:
        overlap = size(array_intersect(window_bigrams, template.wording))
        return 2 * overlap / (size(window_bigrams) + size(template.wording))

    return struct(
        start.alias("start"),
        template.words.alias("words"),
        bind_once(
            array_distinct(F.slice(bigrams, start + 1, template.words - 1)),
            compute_dice,
        ).alias("dice"),
        template.strictness.alias("strictness"),
        template.license.alias("license"),
    )


def _is_ambiguous(
    window: Column, bigrams: Column, template: Column, templates: Column
) -> Column:
    """Check whether an inexact window's matched bigrams all occur in another category's template.

    For example, "This work is licensed under the" followed by any word is similar to every notice
    with a one-word licence name.
    """

    def matches_other_category(shared_bigrams: Column) -> Column:
        return exists(
            templates,
            lambda other: (other.strictness != template.strictness)
            & forall(
                shared_bigrams, lambda bigram: array_contains(other.wording, bigram)
            ),
        )

    window_bigrams = F.slice(bigrams, window.start + 1, window.words - 1)
    return (window.dice < 1) & bind_once(
        array_intersect(window_bigrams, template.wording), matches_other_category
    )


def _suppress_overlapping_windows(windows: Column, max_words: Column) -> Column:
    """Drop each window that is at least half covered by a higher-ranked one.

    `windows` must be sorted by start position. Related licences differ by only a few words, so one
    notice can match several of them.
    """

    def rank_key(window: Column) -> Column:
        return struct(
            *(window[name] for name in ("dice", "words", "strictness", "start"))
        )

    def suppresses(other: Column, window: Column) -> Column:
        end = least(window.start + window.words, other.start + other.words)
        overlap = end - greatest(window.start, other.start)
        return (2 * overlap >= window.words) & (rank_key(other) > rank_key(window))

    def is_best(window: Column, sorted_windows: Column) -> Column:
        end_idx = _count_before(sorted_windows, window.start + window.words)
        start_idx = _count_before(sorted_windows, window.start - max_words)
        neighbors = bind_once(
            start_idx,
            lambda offset: F.slice(sorted_windows, offset + 1, end_idx - offset),
        )
        return ~exists(neighbors, lambda other: suppresses(other, window))

    return bind_once(
        windows,
        lambda sorted_windows: F.filter(
            sorted_windows, lambda window: is_best(window, sorted_windows)
        ),
    )


def _count_before(sorted_windows: Column, position: Column) -> Column:
    """Count the windows that start before `position` by binary search, as a text may have many."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_windows, count + step - 1).start < position, count + step
        ).otherwise(count)

    return aggregate(lit([2**power for power in range(30, -1, -1)]), lit(0), advance)


def _extract_window_passages(text: Column, windows: Column) -> Column:
    """Extract each window's original text, skipping windows that directly follow the word "not"."""

    def extract_from_tokens(tokens: Column) -> Column:
        def is_not_negated(window: Column) -> Column:
            return (window.start == 0) | ~get(tokens, window.start - 1).rlike(
                _NEGATION_PATTERN
            )

        def extract_passage(window: Column) -> Column:
            prefix = array_join(F.slice(tokens, window.start + 1, window.words - 1), "")
            last_token = get(tokens, window.start + window.words - 1)
            passage = concat(prefix, regexp_extract(last_token, r"\S+", 0)).alias(
                "passage"
            )
            return struct(
                passage, window.license.alias("license"), window.dice.alias("dice")
            )

        return transform(F.filter(windows, is_not_negated), extract_passage)

    return bind_once(
        regexp_extract_all(text, lit(_WORD_AND_SEPARATOR_PATTERN), 0),
        extract_from_tokens,
    )
