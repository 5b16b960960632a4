"""A persisted Bloom filter that tells uploaders which chunks are definitely not in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ranksieve.operators.dedup.estimates import (
    FILTER_SCHEMA,
    check_membership,
    required_bloom_blocks,
    build_bloom_filter,
)
from ranksieve.sources.versioned import VersionedTables

FILTER_SCHEMAS = {"blocks": FILTER_SCHEMA}


def publish_bloom_filter(chunks: DataFrame, folder: str) -> None:
    """Save a Bloom filter of the chunk hashes (under two bytes each), replacing any existing one."""
    n_blocks = required_bloom_blocks(chunks.count())
    tables = VersionedTables(chunks.sparkSession, folder, FILTER_SCHEMAS)
    tables.replace("blocks", build_bloom_filter(chunks, n_blocks))
    tables.commit(n_blocks=n_blocks)


def probe_bloom_filter(hashes: DataFrame, folder: str) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct ``chunk_hash``, using only the saved filter."""
    tables = VersionedTables(hashes.sparkSession, folder, FILTER_SCHEMAS)
    if not tables.version:
        raise FileNotFoundError(f"there is no membership filter at {folder}")
    return check_membership(hashes, tables.read("blocks"), tables.notes["n_blocks"])
