"""Reports for choosing a deduplication method and its parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from ranksieve.functions.binary import map_binary_slices
from ranksieve.functions.measures import content_key, total, sum_columns
from ranksieve.functions.paths import extension
from ranksieve.operators.dedup.chunking import (
    CHUNKING_PARAMS,
    PER_ROW_CHUNKING,
    DEFAULT_CHUNKING,
    ChunkingConfig,
    chunk,
    split_contents,
)
from ranksieve.operators.dedup.store import volume_aggregates

# Storage overhead per recipe entry: the size of an MD5 digest.
CHECKSUM_BYTES = 16


def _explode_chunkings(df: DataFrame, configs: Sequence[ChunkingConfig]) -> DataFrame:
    """Replicate each row once per distinct chunking config, so a single scan covers them all."""
    config_structs = ", ".join(
        f"struct{astuple(config)}" for config in dict.fromkeys(configs)
    )
    return df.selectExpr(
        "*", f"inline(array({config_structs})) AS ({', '.join(CHUNKING_PARAMS)})"
    )


def sweep_chunking_parameters(
    files: DataFrame, configs: Sequence[ChunkingConfig]
) -> DataFrame:
    """Compute chunk and byte totals per config, and a ``net_ratio`` including recipe overhead."""
    chunk_counts = (
        chunk(_explode_chunkings(files.select("content"), configs), PER_ROW_CHUNKING)
        .groupBy(*CHUNKING_PARAMS, "chunk_hash")
        .agg(count("*").alias("ref_count"), F.max("chunk_size").alias("chunk_size"))
    )
    all_configs = _explode_chunkings(files.sparkSession.range(1), configs)
    net_ratio_sql = (
        f"try_divide(logical_bytes, unique_bytes + {CHECKSUM_BYTES} * logical_chunks)"
    )
    return (
        chunk_counts.unionByName(all_configs, allowMissingColumns=True)
        .groupBy(*CHUNKING_PARAMS)
        .agg(*volume_aggregates())
        .withColumn("net_ratio", expr(net_ratio_sql))
    )


def compare_dedup_methods(
    files: DataFrame, block_size: int, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Compare sizes after whole-file, fixed-block and chunk deduplication, per file extension.

    All three methods share one scan, and only digests are shuffled.
    """

    def hash_pieces(method: str, pieces: Column) -> Column:
        def hash_piece(piece: Column) -> Column:
            fields = {
                "method": lit(method),
                "key": content_key(piece),
                "size": length(piece),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(pieces, hash_piece)

    # If the length is a multiple of the block size, the last block is empty and adds no bytes.
    block_offsets = sequence(lit(0), length("content"), lit(block_size))
    blocks = map_binary_slices(
        col("content"),
        block_offsets,
        lambda content, offset: substring(content, offset + 1, block_size),
    )
    baseline_digests = concat(
        hash_pieces("whole_file", array("content")), hash_pieces("fixed_block", blocks)
    )
    with_digests = files.select(
        extension().alias("extension"), "content", baseline_digests.alias("plain")
    )
    digest_counts = (
        split_contents(with_digests, chunking)
        .select(
            "extension",
            inline(concat("plain", hash_pieces("chunked", col("pieces.data")))),
        )
        .groupBy("extension", "method", "key", "size")
        .agg(count("*").alias("n"))
    )
    return digest_counts.groupBy("extension").agg(
        total("n", where="method = 'whole_file'").alias("n_files"),
        total("n * size", where="method = 'whole_file'").alias("logical_bytes"),
        *(
            total("size", where=f"method = '{method}'").alias(f"{method}_bytes")
            for method in ("whole_file", "fixed_block", "chunked")
        ),
    )


def compute_size_histogram(file_chunks: DataFrame) -> DataFrame:
    """Count chunks by ``cut_reason`` and ``size_class`` (size rounded down to a power of two)."""
    size_class = expr("shiftleft(1, length(bin(chunk_size)) - 1) AS size_class")
    return (
        file_chunks.groupBy("cut_reason", size_class, "chunk_hash")
        .agg(count("*").alias("n_chunks"), F.sum("chunk_size").alias("n_bytes"))
        .groupBy("cut_reason", "size_class")
        .agg(*sum_columns("n_chunks", "n_bytes"), count("*").alias("n_distinct"))
    )
