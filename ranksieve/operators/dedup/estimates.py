"""Approximate store metrics from sketches that are far smaller than the chunk index."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
)

from ranksieve.functions.measures import total
from ranksieve.functions.utc import utc_month
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig, chunk

# HyperLogLog sketches use 2**14 registers: at most 16 KB, with a standard error under 1%.
SKETCH_BITS = 14

# The Bloom filter sets one bit in each word of a block. The false positive rate is about 0.4%.
FILTER_WORDS = 8
FILTER_BITS_PER_HASH = 12
FILTER_SCHEMA = "block_no BIGINT, " + ", ".join(
    f"word_{i} BIGINT" for i in range(FILTER_WORDS)
)


def estimate_savings(
    files: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Estimate the deduplicated volume in one pass that shuffles only a few sketches.

    A sketch counts distinct chunks but cannot sum their sizes, so one sketch is built per bit of
    the chunk size, counting the chunks that have that bit set.
    """
    masks = [1 << bit for bit in range(chunking.max_size.bit_length())]

    def approx_distinct(where: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({where}, identity, NULL), {SKETCH_BITS}))"

    unique_bytes = " + ".join(
        f"{m} * {approx_distinct(f'chunk_size & {m} > 0')}" for m in masks
    )
    return (
        chunk(files.select("content"), chunking)
        .selectExpr("chunk_size", "xxhash64(chunk_data) AS identity")
        .agg(
            count("*").alias("logical_chunks"),
            total("chunk_size").alias("logical_bytes"),
            expr(f"{approx_distinct('true')} AS unique_chunks_estimate"),
            expr(f"{unique_bytes} AS unique_bytes_estimate"),
        )
        .withColumn(
            "ratio_estimate", try_divide("logical_bytes", "unique_bytes_estimate")
        )
    )


def build_monthly_sketches(files: DataFrame) -> DataFrame:
    """Return ``n_entries`` and an HLL ``sketch`` of chunk hashes per tenant and UTC month."""
    return (
        files.filter("tenant_id IS NOT NULL")
        .withColumn("month_start", utc_month("stored_at"))
        .withColumn("chunk_hash", explode_outer("recipe"))
        .groupBy("tenant_id", "month_start")
        .agg(
            count("chunk_hash").alias("n_entries"),
            hll_sketch_agg("chunk_hash", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_chunk_growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct chunks from ``build_monthly_sketches`` output."""
    to_date = hll_union_agg("sketch").over(
        Window.partitionBy("tenant_id").orderBy("month_start")
    )
    return sketches.select(
        "tenant_id",
        "month_start",
        "n_entries",
        hll_sketch_estimate("sketch").alias("month_estimate"),
        hll_sketch_estimate(to_date).alias("to_date_estimate"),
    )


def required_bloom_blocks(n_hashes: int) -> int:
    """Return the number of Bloom filter blocks needed for ``n_hashes`` chunk hashes."""
    return max(1, math.ceil(n_hashes * FILTER_BITS_PER_HASH / (64 * FILTER_WORDS)))


def _with_bloom_block(hashes: DataFrame, n_blocks: int) -> DataFrame:
    return hashes.selectExpr(
        "*",
        f"pmod(xxhash64(chunk_hash), {n_blocks}) AS block_no",
        "xxhash64(chunk_hash, 'bits') AS bit_choices",
    )


def _bit(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_choices, {6 * word_index}) & 63))"


def build_bloom_filter(chunks: DataFrame, n_blocks: int) -> DataFrame:
    """Build a split-block Bloom filter of the hashes as a table, so it need not fit on one node."""
    words = [expr(f"bit_or({_bit(i)}) AS word_{i}") for i in range(FILTER_WORDS)]
    return _with_bloom_block(chunks, n_blocks).groupBy("block_no").agg(*words)


def check_membership(
    hashes: DataFrame, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct hashes.

    False positives are rare but possible. There are no false negatives.
    """
    all_bits_set = " AND ".join(
        f"word_{i} & {_bit(i)} != 0" for i in range(FILTER_WORDS)
    )
    return (
        _with_bloom_block(hashes, n_blocks)
        .join(bloom_filter, "block_no", "left")
        .selectExpr(*hashes.columns, f"({all_bits_set}) IS TRUE AS maybe_stored")
    )
