"""Measure how much of a file is already stored, or build features to estimate it from a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from ranksieve.functions.measures import total
from ranksieve.functions.paths import extension
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig, chunk
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize

LISTING_FEATURES = {
    "kind": "concat(int(is_stored), '.', extension)",
    "stored": "double(is_stored)",
    "new_file_size": "if(is_stored, 0, ln(n_bytes))",
    "changed_file_size": "if(is_stored, ln(n_bytes), 0)",
    "old_length": "log1p(coalesce(old_chunks, 0))",
    # An edit invalidates one or two chunks, so its impact shrinks as the chunk count grows.
    "old_chunk_share": "coalesce(1 / (1 + old_chunks), 0)",
}


def compute_stored_fractions(
    files: DataFrame,
    stored_chunks: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Return ``n_bytes`` and the fraction already stored (``known_share``) per non-empty file."""
    file_chunks = materialize(
        chunk(files.select("file_path", "content"), chunking).select(
            "file_path", "seq", "chunk_hash", "chunk_size"
        )
    )
    stored_hashes = stored_chunks.selectExpr("chunk_hash", "true AS is_known")
    return (
        lookup_join(file_chunks, stored_hashes, "chunk_hash", "left")
        .groupBy("file_path")
        .agg(
            F.sum("chunk_size").alias("n_bytes"),
            (total("chunk_size", where="is_known") / F.sum("chunk_size")).alias(
                "known_share"
            ),
        )
    )


def with_listing_features(listing: DataFrame, recipe_parts: DataFrame) -> DataFrame:
    """Add ``LISTING_FEATURES`` to rows of ``file_path`` and ``n_bytes`` without reading content."""
    old_versions = recipe_parts.groupBy("file_path").agg(
        expr("sum(size(recipe)) AS old_chunks")
    )
    return (
        listing.join(old_versions, "file_path", "left")
        .withColumns({"extension": extension(), "is_stored": isnotnull("old_chunks")})
        .selectExpr(
            *listing.columns,
            *(f"{sql} AS {name}" for name, sql in LISTING_FEATURES.items()),
        )
    )
