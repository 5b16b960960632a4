"""Detection of missing or corrupt chunks and the files they affect."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from ranksieve.functions.measures import recipe_md5
from ranksieve.operators.dedup.store import (
    Store,
    get_distinct_entries,
    explode_recipes,
    count_chunk_usage,
)
from ranksieve.operators.skew import lookup_join


def get_valid_hashes(chunks: DataFrame) -> DataFrame:
    """Return the hashes of chunks whose data passes checksum verification."""
    return chunks.filter("md5(chunk_data) = chunk_hash").select("chunk_hash")


def find_missing_or_corrupt_hashes(store: Store) -> DataFrame:
    """Return hashes that are referenced by a recipe but have no valid chunk."""
    referenced_hashes = explode_recipes(store.parts).distinct()
    return referenced_hashes.join(
        get_valid_hashes(store.chunks), "chunk_hash", "left_anti"
    )


def find_integrity_errors(store: Store) -> DataFrame:
    """Return one row per missing or corrupt chunk, with its first ``problem`` and usage counts.

    Unreferenced chunks are included. Chunk data is validated during the scan and never shuffled.
    """
    check_results = store.chunks.selectExpr(
        "chunk_hash",
        """CASE WHEN chunk_data IS NULL THEN 'no_data'
                WHEN length(chunk_data) != chunk_size THEN 'wrong_size'
                WHEN md5(chunk_data) != chunk_hash THEN 'wrong_hash'
                ELSE 'none' END AS problem""",
    )
    return (
        check_results.join(count_chunk_usage(store), "chunk_hash", "full")
        .fillna({"problem": "missing", "ref_count": 0, "n_files": 0})
        .filter("problem != 'none'")
    )


def harmed_files(store: Store, bad_hashes: DataFrame, *aggregates: str) -> DataFrame:
    """Return ``n_bad`` and any extra SQL aggregates per file that references ``bad_hashes``."""
    return (
        lookup_join(get_distinct_entries(store), bad_hashes, "chunk_hash")
        .groupBy("file_path")
        .agg(count("*").alias("n_bad"), *map(expr, aggregates))
    )


def _compute_recipe_checksum(file_path: str, parts: Iterator[dict]) -> dict:
    digest, n_chunks = hashlib.md5(), 0
    for part in parts:
        digest.update(b"," * (n_chunks > 0) + part["spelled"].encode())
        n_chunks += part["n_chunks"]
    return {
        "file_path": file_path,
        "n_chunks": n_chunks,
        "recipe_md5": digest.hexdigest(),
    }


def _checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    checksums = (
        _compute_recipe_checksum(*group)
        for group in groupby(parts, itemgetter("file_path"))
    )
    for rows in batched(checksums, 10_000):
        yield pa.RecordBatch.from_pylist(rows)


def compute_recipe_checksums(store: Store) -> DataFrame:
    """Return each file's ``n_chunks`` and the MD5 of its comma-separated chunk hashes.

    Spark's ``md5`` needs its input in one value, so a long recipe's parts are streamed instead.
    """
    short_recipes, long_recipes = store.by_length()
    streamed = (
        long_recipes.repartition("file_path")
        .sortWithinPartitions("file_path", "first_seq")
        .selectExpr(
            "file_path",
            "size(recipe) AS n_chunks",
            "array_join(recipe, ',') AS spelled",
        )
        .mapInArrow(
            _checksum_batches, "file_path STRING, n_chunks BIGINT, recipe_md5 STRING"
        )
    )
    return streamed.union(
        short_recipes.select("file_path", size("recipe"), recipe_md5())
    )
