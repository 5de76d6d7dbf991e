"""Weighted source mixing using a low-discrepancy schedule.

A mix is a sequence of slots, each holding one fixed-size block of words. Slot i maps to the point
frac(i/phi), where phi is the golden ratio, and is assigned to the source whose cumulative weight
interval contains that point. The points are distributed so evenly that source proportions hold in
any contiguous range of slots, not just overall. Each source's documents are reshuffled every epoch
and split into blocks, and its k-th slot receives its k-th block.

1/phi is approximated by a fraction whose denominator is the slot count. With one cell per slot,
the points then hit every cell once, so each source gets exactly its allotted number of blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    bool_or,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.functions.columns import sum_or_zero
from eventlake.llm.corpus import has_word, sanitize_text, word_count
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.operators.ordering import with_position, with_total_before
from eventlake.session import shuffle_partitions
from eventlake.sources.workspace import materialize, materialize_counted

_CELLS_PER_BIN_BITS = 6
_BINS_PER_ARRAY = 4096


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that references documents by ID and word range without storing their text."""

    # One row per input row: `row`, `doc_id`, `source`, `size` and the `content` hash.
    sizes: DataFrame
    # One row per source: `source`, `weight`, `source_size` and `target`.
    sources: DataFrame
    # Document spans of `n_words` words from `first_word`. Training order is (`slot`, `place`).
    pieces: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """Return each row's source statistics and sampled word count (`taken`) over all epochs."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        doc_stats = self.sizes.join(sampled_words, "row", "left").withColumn(
            "taken", zeroifnull("taken")
        )
        return null_safe_join(doc_stats, self.sources, ["source"]).drop("row")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the plan's input `docs` once per time it is sampled, with all columns.

        A source's last block may end mid-document. That document is included in full if at least
        half of it is sampled. Repeats are distributed evenly across duplicate rows.

        Blocks consume a source's documents in shuffle key order, so the plan reduces to one
        (`epoch`, `draw`) cutoff per source. The text is joined only to these cutoffs, which avoids
        a join against the full document list.
        """
        by_content = self.taken().groupBy("source", "content")
        num_copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("long")
        last_epochs = by_content.agg((num_copies - 1).alias("epoch")).filter(
            "epoch >= 0"
        )
        cutoff = F.max(struct("epoch", _shuffle_key(self.seed))).alias("last")
        source_cutoffs = (
            last_epochs.groupBy("source").agg(cutoff).select("source", "last.*")
        )

        non_empty_docs = docs.filter(has_word(sanitize_text()))
        keyed_docs = non_empty_docs.select(
            struct("*").alias("document"), "source", _content_hash()
        )
        keyed_docs = null_safe_join(
            keyed_docs,
            broadcast_if_small(*materialize_counted(source_cutoffs)),
            ["source"],
        )
        num_repeats = col("epoch").cast("int") + (
            _shuffle_key(self.seed) <= col("draw")
        ).cast("int")
        repeated_docs = keyed_docs.select(
            "document", explode(array_repeat(lit(True), num_repeats))
        )
        return repeated_docs.select("document.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, allocated to sources by `weight`.

    Each target is capped at `max_repeats` times the source size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target rounded to a whole word, and
    is sampled without replacement within an epoch. The mix is deterministic for a given input and
    seed.

    Null is treated as a regular source, and sources missing from `weights` have weight 0. Null and
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows
    and rows with null IDs count as separate documents. Only `doc_id`, `source` and `text` are
    used. Empty input produces an empty mix.
    """
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            word_count(sanitize_text()).alias("size"),
            _content_hash(),
        )
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = null_safe_join(
        source_sizes, source_weights, ["source"], "left"
    ).fillna({"weight": 0.0})
    weighted_sources, source_count = materialize_counted(weighted_sources)
    sources = _with_targets(weighted_sources, share, max_repeats)

    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    quotas = quotas.withColumn("blocks", expr(f"(quota - 1) DIV {block_words:d} + 1"))
    quotas = materialize(with_total_before(quotas, ["source"], "blocks", "first_cell"))
    blocks = _build_blocks(sizes, quotas, source_count, block_words, seed)
    pieces = blocks.join(_build_schedule(quotas), ["first_cell", "block"]).drop(
        "first_cell", "block"
    )
    return MixPlan(sizes, broadcast_if_small(sources, source_count), pieces, seed)


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    ranked_sources = with_position(sources, [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(cycle)), weight_index).alias("weight")
    )


def find_golden_ratio_step(slot_count: int) -> int:
    """Find the step near slot_count/phi that is coprime to slot_count and spreads most evenly.

    Discrepancy is bounded by the sum of the continued fraction coefficients of step/slot_count.
    """

    def discrepancy_bound(step: int) -> int:
        dividend = slot_count
        divisor = step
        quotient_sum = 0
        while divisor:
            dividend, divisor, quotient_sum = (
                divisor,
                dividend % divisor,
                quotient_sum + dividend // divisor,
            )
        return quotient_sum

    ideal_step = round(slot_count * (math.sqrt(5) - 1) / 2)
    candidates = (
        step
        for step in range(max(1, ideal_step - 64), ideal_step + 65)
        if math.gcd(step, slot_count) == 1
    )
    return min(
        candidates, key=lambda step: (discrepancy_bound(step), abs(step - ideal_step))
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add capped targets by water-filling: raise words per unit weight until the budget is used."""
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget, uncapped_weight, has_negative_weight = sources.agg(
            sum_or_zero("source_size") * share - sum_or_zero(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
            bool_or(col("weight") < 0),
        ).first()
        if has_negative_weight:
            raise ValueError("weights must not be negative")
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_budget / uncapped_weight


def _build_schedule(quotas: DataFrame) -> DataFrame:
    """Map each `slot` to a source (keyed by `first_cell`) and a `block` index within it."""
    spark, (slot_count,) = (
        quotas.sparkSession,
        quotas.agg(sum_or_zero("blocks")).first(),
    )
    slots = spark.range(0, slot_count, 1, shuffle_partitions(spark)).toDF("slot")
    cell_index = (
        col("slot").cast("decimal(19,0)")
        * find_golden_ratio_step(slot_count)
        % max(slot_count, 1)
    )
    slot_cells = slots.withColumn("cell", cell_index.cast("long"))

    def to_bin(cell: Column) -> Column:
        return shiftright(cell, _CELLS_PER_BIN_BITS)

    # Range join on small bins of cells, so a dominant source spans many join keys and avoids skew.
    first_cell = col("first_cell")
    last_cell = col("first_cell") + col("blocks") - 1
    range_start = explode(
        sequence(to_bin(first_cell), to_bin(last_cell), lit(_BINS_PER_ARRAY))
    )
    bin_ranges = quotas.select("first_cell", "blocks", range_start.alias("from_bin"))
    bin_ranges = bin_ranges.repartition(shuffle_partitions(spark), "from_bin")
    bin_ids = sequence(
        "from_bin", least(col("from_bin") + _BINS_PER_ARRAY - 1, to_bin(last_cell))
    )
    # Force a sort-merge join: Spark would estimate one bin per source and broadcast the bins.
    bins = bin_ranges.withColumn("bin", explode(bin_ids)).hint("merge")
    assignments = slot_cells.withColumn("bin", to_bin(col("cell"))).join(bins, "bin")
    assignments = assignments.filter(col("cell").between(first_cell, last_cell)).select(
        "slot", "first_cell"
    )
    ranked_slots = with_position(assignments, ["first_cell", "slot"], "position")
    return ranked_slots.select(
        "slot", "first_cell", (col("position") - 1 - first_cell).alias("block")
    )


def _build_blocks(
    sizes: DataFrame, quotas: DataFrame, source_count: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled documents up to its quota and split them into blocks."""
    docs = null_safe_join(
        sizes.filter("size > 0"), broadcast_if_small(quotas, source_count), ["source"]
    )
    epoch = explode(sequence(lit(0), expr("(quota - 1) DIV source_size"))).alias(
        "epoch"
    )
    repeated_docs = docs.select(*sizes.columns, "first_cell", "quota", epoch)
    keyed_docs = repeated_docs.withColumn("draw", _shuffle_key(seed)).drop("content")
    doc_offsets = with_total_before(
        keyed_docs, ["first_cell", "epoch", "draw", "row"], "size", "before"
    )
    doc_offsets = materialize(doc_offsets.drop("draw"))
    source_offsets = doc_offsets.groupBy("first_cell").agg(
        F.min("before").alias("origin")
    )
    spans = doc_offsets.join(
        broadcast_if_small(source_offsets, source_count), "first_cell"
    )
    spans = spans.withColumn("start", col("before") - col("origin")).filter(
        "start < quota"
    )
    spans = spans.withColumn("stop", least(col("start") + col("size"), "quota"))
    overlapping_blocks = expr(
        f"sequence(start DIV {block_words:d}, (stop - 1) DIV {block_words:d})"
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    piece_end = least("stop", block_start + block_words)
    return spans.withColumn("block", explode(overlapping_blocks)).select(
        "first_cell",
        "block",
        (piece_start - block_start).alias("place"),
        "source",
        "row",
        "doc_id",
        "epoch",
        (piece_start - col("start")).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )


def _shuffle_key(seed: int) -> Column:
    """Return the seeded sort key that shuffles documents within an `epoch`."""
    return xxhash64(lit(seed), "epoch", "content").alias("draw")


def _content_hash() -> Column:
    return xxhash64("doc_id", "source", sanitize_text()).alias("content")
