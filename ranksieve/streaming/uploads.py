"""Streaming ingestion into a deduplicating store, and daily metrics on new bytes."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ranksieve.functions.measures import sum_columns
from ranksieve.functions.utc import utc_day
from ranksieve.jobs.command_log import apply_changes
from ranksieve.jobs.upload import append_new_chunks, add_recipes, chunk_files
from ranksieve.operators.dedup.chunking import (
    CHUNKING_PARAMS,
    PER_ROW_CHUNKING,
    DEFAULT_CHUNKING,
    ChunkingConfig,
    chunk,
)
from ranksieve.operators.dedup.commands import valid_commands
from ranksieve.sources.stores import SavedStore
from ranksieve.sources.versioned import VersionedTables
from ranksieve.streaming.runner import start_versioned_stream
from ranksieve.workspace import materialize

_DAILY_METRICS = ("n_uploads", "uploaded_bytes", "new_chunks", "new_bytes")

_open_store = partial(SavedStore, create=True)
_open_monitor_tables = partial(
    VersionedTables,
    schemas={
        "uploads": "command_id BIGINT, upload_day DATE, n_bytes INT",
        "sightings": "chunk_hash STRING, chunk_size INT, first_day DATE, former_day DATE",
        "days": "upload_day DATE, "
        + ", ".join(f"{metric} BIGINT" for metric in _DAILY_METRICS),
    },
)


def upload_files(
    files: DataFrame,
    store_path: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    every: str | None = None,
) -> StreamingQuery:
    """Upload files as they arrive. Each micro-batch writes its recipes and only its new chunks.

    Redelivering a file is a no-op. For each path, the most recently modified version is stored
    regardless of arrival order. Chunks of superseded versions remain until garbage collection.
    """

    def apply_batch(store: SavedStore, incoming_files: DataFrame) -> None:
        batch = chunk_files(incoming_files, chunking)
        existing_files = store.matching("files", batch.cuts.select("file_path")).alias(
            "old"
        )
        # Array comparison sorts a null timestamp first, matching the ordering within a batch.
        is_stale = """new.file_path = old.file_path
                     AND array(new.modified_at) < array(old.modified_at)"""
        current_cuts = batch.cuts.alias("new").join(
            existing_files, expr(is_stale), "left_anti"
        )
        batch = replace(batch, cuts=materialize(current_cuts))
        append_new_chunks(store, batch)
        add_recipes(store, batch)

    return start_versioned_stream(
        files, store_path, _open_store, apply_batch, every=every
    )


def follow_commands(
    commands: DataFrame, store_path: str, every: str | None = None
) -> StreamingQuery:
    """Apply a command stream to a store, handling late, duplicate and out-of-order commands."""
    return start_versioned_stream(
        commands, store_path, _open_store, apply_changes, every=every
    )


def _record_uploads(tables: VersionedTables, uploads: DataFrame) -> None:
    """Add new uploads to the daily metrics, attributing each chunk to its earliest upload day."""
    upload_sizes = uploads.selectExpr(
        "command_id", "upload_day", "length(content) AS n_bytes"
    ).distinct()
    existing_uploads = tables.matching("uploads", uploads.select("command_id"))
    new_uploads = tables.append(
        "uploads", upload_sizes.join(existing_uploads, "command_id", "left_anti")
    )

    batch_chunks = materialize(
        chunk(uploads.drop("command_id"), PER_ROW_CHUNKING)
        .groupBy("chunk_hash")
        .agg(
            F.max("chunk_size").alias("chunk_size"),
            F.min("upload_day").alias("first_day"),
        )
    )
    chunk_history = tables.matching("sightings", batch_chunks.select("chunk_hash"))
    existing_chunks = chunk_history.groupBy("chunk_hash").agg(
        F.min("first_day").alias("former_day")
    )
    new_or_backdated_chunks = batch_chunks.join(
        existing_chunks, "chunk_hash", "left"
    ).filter("former_day IS NULL OR first_day < former_day")
    chunk_updates = tables.append("sightings", new_or_backdated_chunks)

    metrics_with_deltas = (
        tables.read("days")
        .union(new_uploads.selectExpr("upload_day", "1", "n_bytes", "0", "0"))
        .union(chunk_updates.selectExpr("first_day", "0", "0", "1", "chunk_size"))
        .union(
            chunk_updates.dropna().selectExpr(
                "former_day", "0", "0", "-1", "-chunk_size"
            )
        )
    )
    tables.replace(
        "days",
        metrics_with_deltas.groupBy("upload_day").agg(*sum_columns(*_DAILY_METRICS)),
    )


def monitor_new_bytes(
    commands: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain metrics on uploads and first-seen chunks for each UTC day.

    A late-arriving upload backdates its chunks if its day precedes their first-seen day.
    """
    uploads = valid_commands(commands, "upload").select(
        "command_id",
        utc_day("issued_at").alias("upload_day"),
        *CHUNKING_PARAMS,
        "content",
    )
    return start_versioned_stream(
        uploads, root, _open_monitor_tables, _record_uploads, every=every
    )


def read_daily_new_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Return the daily metrics maintained by ``monitor_new_bytes``."""
    return _open_monitor_tables(spark, root).read("days")
