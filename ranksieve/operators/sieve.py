"""Bloom filter prefiltering, which drops non-matching rows before a join shuffles them.

A key set can be too large to broadcast yet still highly selective, so that a regular join would
shuffle a whole table to keep a small fraction. This module builds a blocked Bloom filter (Putze,
Sanders and Singler, 2007) from those keys: each key sets a few bits in one 64-bit word. The filter
is stored as a table of its non-zero words, so it never has more than ``N_WORDS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, struct, xxhash64

from ranksieve.operators.skew import estimate_size_bytes, will_be_broadcast

# At most 32 MB. The false positive rate is 0.5% with 8 million keys and 1/6 with 32 million.
N_WORDS = 1 << 21

# A key table larger than this would saturate the filter.
MAX_KEY_BYTES = 4 << 30

_BITS_PER_KEY = 4


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    The key must have the same type on both sides and may have duplicates in either. Returns ``df``
    unchanged if it is small enough to broadcast, or if the keys would saturate the filter. The
    result can contain false positives, so an exact join must follow.
    """
    if dict(df.dtypes)[key] != dict(keys_df.dtypes)[key]:
        raise TypeError(f"{key} must have the same type on both sides")
    if (
        will_be_broadcast(df)
        or estimate_size_bytes(keys_df.select(key)) > MAX_KEY_BYTES
    ):
        return df

    bitmask = " | ".join(
        f"1L << int(hash >> {6 * n} & 63)" for n in range(_BITS_PER_KEY)
    )
    bloom_exprs = (
        f"(hash >>> {6 * _BITS_PER_KEY}) % {N_WORDS} AS word",
        f"{bitmask} AS bits",
    )
    bloom_filter = (
        keys_df.select(xxhash64(key).alias("hash"))
        .selectExpr(*bloom_exprs)
        .groupBy("word")
        .agg(bit_or("bits"))
        .toDF("set_word", "set_bits")
    )
    # Use a semi join: Spark would push the caller's semi join and its shuffle below an inner join.
    return (
        df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
        .selectExpr("row", *bloom_exprs)
        .join(
            broadcast(bloom_filter),
            expr("word = set_word AND set_bits & bits = bits"),
            "left_semi",
        )
        .select("row.*")
    )


def semi_join_or_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply an exact semi join if ``keys_df`` can be broadcast, otherwise ``prefilter_by_keys``.

    ``keys_df`` is a materialized table of distinct keys.
    """
    if will_be_broadcast(keys_df):
        return df.join(broadcast(keys_df), key, "left_semi").select(df.columns)
    return prefilter_by_keys(df, keys_df, key)
