"""Idempotent jobs that remove files and chunks from a store.

Live chunks are never shuffled, but removing even one chunk requires rewriting its partition.
``min_dead_share`` limits rewrites to partitions that lose at least that fraction of their chunks.
Other freed chunks remain as orphans until a later ``sweep`` finds enough in one partition. At 1,
only partitions with no live chunks are dropped, so no chunk data is read or written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranksieve.operators.dedup.store import (
    Store,
    find_orphan_chunks,
    compute_released_chunks,
)
from ranksieve.operators.dedup.usage import build_expiry_report, mark_expired
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import lookup_join
from ranksieve.sources.stores import SavedStore
from ranksieve.workspace import SaveFn, materialize, measure, scratch, quarantine_rows


def _validate_min_dead_share(min_dead_share: float) -> None:
    if not 0 <= min_dead_share <= 1:
        raise ValueError(f"min_dead_share must be from 0 to 1, not {min_dead_share}")


def release_chunks(
    saved_store: SavedStore,
    removed_files: Store,
    save: SaveFn = materialize,
    min_dead_share: float = 0.0,
) -> DataFrame:
    """Free the chunks referenced only by ``removed_files``, which must already have been dropped."""
    released_chunks, metrics = measure(
        compute_released_chunks(removed_files.parts, saved_store.contents()),
        save,
        n_freed="count_if(freed)",
    )
    if metrics["n_freed"]:
        saved_store.exclude(
            "chunks",
            released_chunks.filter("freed").select("chunk_hash"),
            min_dead_share,
        )
    return released_chunks


def drop_orphan_chunks(
    saved_store: SavedStore, min_dead_share: float = 0.0
) -> DataFrame:
    """Remove unreferenced chunks from the store, and return their hashes and sizes."""
    orphans, metrics = measure(
        find_orphan_chunks(saved_store.contents()), materialize, n_chunks="count(*)"
    )
    if metrics["n_chunks"]:
        saved_store.exclude("chunks", orphans.select("chunk_hash"), min_dead_share)
    if min_dead_share:
        remaining_chunks = prefilter_by_keys(
            saved_store.contents().sizes, orphans, "chunk_hash"
        )
        return orphans.join(remaining_chunks, "chunk_hash", "left_anti")
    return orphans


def _remove_files(
    saved_store: SavedStore, paths: DataFrame, min_dead_share: float
) -> DataFrame:
    """Remove the files at ``paths`` and the chunks that only they reference, then commit."""
    with scratch(saved_store.spark) as save_result:
        removed_files = saved_store.drop_files(
            materialize(paths.select("file_path").distinct())
        )
        released_chunks = release_chunks(
            saved_store, removed_files, save_result, min_dead_share
        )
    saved_store.commit()
    return released_chunks


def delete(
    requests: DataFrame,
    store_path: str,
    unmatched_path: str | None = None,
    *,
    min_dead_share: float = 0.0,
) -> DataFrame:
    """Remove the files named by ``delete`` requests, and free the chunks that no other file uses.

    A null or unknown path raises ``FileNotFoundError`` before anything is changed, unless
    ``unmatched_path`` is given, in which case each run quarantines those requests there. Returns
    the deleted files' chunks with their removed and remaining reference counts.
    """
    _validate_min_dead_share(min_dead_share)
    saved_store = SavedStore(requests.sparkSession, store_path)
    stored_paths = saved_store.read("files").select("file_path")
    deletes = requests.filter("verb = 'delete'")
    unmatched = lookup_join(
        deletes.distinct(), stored_paths, "file_path", "left_anti", like=deletes
    )
    if unmatched_path:
        quarantine_rows(unmatched, unmatched_path)
    elif first_unmatched := unmatched.first():
        raise FileNotFoundError(f"{first_unmatched.file_path!r} is not in the store")
    return _remove_files(saved_store, deletes, min_dead_share)


def expire(
    tenants: DataFrame, store_path: str, now: datetime, *, min_dead_share: float = 0.0
) -> DataFrame:
    """Delete files older than their tenant's ``retention_days``, and return a per-tenant report."""
    _validate_min_dead_share(min_dead_share)
    saved_store = SavedStore(tenants.sparkSession, store_path)
    flagged_parts = mark_expired(saved_store.contents().parts, tenants, now)
    return build_expiry_report(
        flagged_parts,
        _remove_files(saved_store, flagged_parts.filter("expired"), min_dead_share),
    )


def sweep(
    spark: SparkSession, store_path: str, *, min_dead_share: float = 0.0
) -> DataFrame:
    """Garbage-collect unreferenced chunks, and return the hashes and sizes of those removed."""
    _validate_min_dead_share(min_dead_share)
    saved_store = SavedStore(spark, store_path)
    dropped_chunks = drop_orphan_chunks(saved_store, min_dead_share)
    saved_store.commit()
    return dropped_chunks
