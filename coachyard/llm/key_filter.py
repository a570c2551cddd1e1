"""Bloom filter prefiltering, to avoid shuffling text in joins where few rows match.

The filter is a table of at most `FILTER_WORDS` 64-bit words, and each key sets a few bits in one word, so it can
be broadcast regardless of the number of keys. It is only an optimization: an exact join always follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 2**20
_BITS_PER_KEY = 3
_MAX_KEYS_PER_WORD = 32


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose join key `on` may be in the materialized table `keys` and definite non-matches."""
    if keys.count() > FILTER_WORDS * _MAX_KEYS_PER_WORD:
        # Skip the filter: it would be saturated and pass nearly every row.
        return rows, rows.limit(0)
    key_hash = F.xxhash64(on)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key_hash, n))
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def sparse_left_join(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join to a materialized table, using a Bloom filter so that most unmatched rows skip the join."""
    candidates, unmatched = split_by_keys(rows, lookup, on)
    return candidates.join(lookup, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bit_index(key_hash: Column, chunk_index: int) -> Column:
    return F.shiftright(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
