"""A Bloom filter stored as a table of 64-bit words, to prune rows before shuffles or processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

_NUM_FILTER_WORDS = 2**20


def apply_bloom_filter(df: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Return every row whose `hash` is in `known_hashes`, plus possible false positives.

    False positives are rare unless there are many millions of known hashes. The filter has a fixed
    number of words, so it can be broadcast regardless of the size of `known_hashes`.
    """
    word_index = pmod("hash", lit(_NUM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (20, 26, 32, 38)
        )
    )
    bloom_filter = known_hashes.groupBy(word_index.alias("place")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("place")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    # A semi-join would be pushed below the hash projection, recomputing the hash per reference.
    return df.join(broadcast(bloom_filter), might_contain).select(df.columns)
