"""Key-based filtering for rows that are too wide to shuffle efficiently.

Keys are stored in a blocked Bloom filter: a table of 64-bit words where each key sets a few bits in
one word. It has at most ``BLOOM_FILTER_WORDS`` rows for any number of keys, so it can be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAY_MATCH = "_may_match"
BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 5


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact anti join against ``keys``, which must have a single non-null column.

    Rows ruled out by the Bloom filter are kept without a shuffle. Candidate matches are reread and
    joined in full only if there are false positives, which are detected from the key column alone.
    """
    flagged = mark_possible_matches(df, keys)
    negatives = flagged.filter(~F.col(MAY_MATCH)).select(df.columns)
    false_pos = (
        flagged.filter(MAY_MATCH)
        .join(keys, keys.columns, "left_anti")
        .select(df.columns)
    )
    return negatives.union(false_pos) if false_pos.count() else negatives


def mark_possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``MAY_MATCH``: true for matches on the single ``keys`` column and for false positives."""
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % BLOOM_FILTER_WORDS
    bits = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(
        MAY_MATCH, F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    )
