"""Jobs that execute a log of upload, download and delete commands."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ranksieve.jobs.removal import release_chunks
from ranksieve.jobs.upload import append_new_chunks
from ranksieve.operators.dedup.batches import ChunkedBatch, with_source
from ranksieve.operators.dedup.chunking import CHUNKING_PARAMS, PER_ROW_CHUNKING, cuts
from ranksieve.operators.dedup.commands import (
    last_commands,
    command_outcomes,
    refused_commands,
    valid_commands,
)
from ranksieve.operators.dedup.integrity import compute_recipe_checksums
from ranksieve.operators.dedup.restore import assign_download_paths
from ranksieve.operators.dedup.store import count_stored_references
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import lookup_join
from ranksieve.sources.file_trees import write_file_tree
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.stores import SavedStore
from ranksieve.workspace import materialize, scratch


def _filter_uploads_by_id(commands: DataFrame, command_ids: DataFrame) -> DataFrame:
    """Return the deduplicated valid uploads in ``command_ids``, prefiltered to limit the shuffle."""
    uploads = prefilter_by_keys(
        valid_commands(commands, "upload"), command_ids, "command_id"
    )
    deduplicated = uploads.dropDuplicates(["command_id"])
    return deduplicated.join(
        command_ids.select("command_id").distinct(), "command_id", "left_semi"
    )


def chunk_uploads(commands: DataFrame) -> ChunkedBatch:
    """Chunk each valid upload with its own parameters, without shuffling content, and deduplicate."""
    uploads = valid_commands(commands, "upload").selectExpr(
        "command_id",
        "file_path",
        "tenant_id",
        "issued_at AS stored_at",
        *CHUNKING_PARAMS,
        "content",
    )
    contents = with_source(uploads, "command_id").drop("command_id")
    unique_cuts = (
        cuts(contents, PER_ROW_CHUNKING)
        .drop(*CHUNKING_PARAMS)
        .dropDuplicates(["source"])
    )
    return ChunkedBatch.save(contents, unique_cuts)


def apply_changes(saved_store: SavedStore, commands: DataFrame) -> None:
    """Incrementally apply commands to a store. They may be late, duplicated or out of order.

    Only the latest upload or delete per path applies, so superseded uploads are never stored. That
    command is recorded (a delete as a tombstone), so older commands that arrive later are ignored.
    Does not commit.
    """
    rejected = refused_commands(commands)
    saved_store.append(
        "refused_commands",
        rejected.join(saved_store.read("refused_commands"), "command_id", "left_anti"),
    )

    incoming = last_commands(valid_commands(commands, "upload", "delete")).alias("new")
    existing = saved_store.matching(
        "last_commands", commands.select("file_path")
    ).alias("old")
    is_stale = """new.file_path = old.file_path
                 AND (new.issued_at, new.command_id) <= (old.issued_at, old.command_id)"""
    latest = saved_store.append(
        "last_commands", incoming.join(existing, expr(is_stale), "left_anti")
    )

    outdated = saved_store.drop_files(latest) if saved_store.has("files") else None
    batch = chunk_uploads(commands)
    is_latest = col("source.command_id") == col("command_id")
    batch = replace(batch, cuts=batch.cuts.join(latest, is_latest, "left_semi"))
    append_new_chunks(saved_store, batch)
    saved_store.add_files(batch.parts, batch.head_bytes, batch.tail_bytes)
    if outdated:
        release_chunks(saved_store, outdated)


def apply_log(commands: DataFrame, store_path: str) -> None:
    """Run ``apply_changes`` on the store at ``store_path`` and commit, creating it if needed."""
    saved_store = SavedStore(commands.sparkSession, store_path, create=True)
    with scratch(saved_store.spark):
        apply_changes(saved_store, commands)
    saved_store.commit()


def execute_commands(commands: DataFrame, download_dir: str) -> DataFrame:
    """Return each command's outcome for a complete log, and write downloads to a new directory.

    Each download gets the file version that was current when it was issued.
    """
    require_path_absent(commands.sparkSession, download_dir)
    outcomes = materialize(command_outcomes(commands))
    downloads = materialize(
        assign_download_paths(
            outcomes.filter("status = 'downloaded'"), "command_id"
        ).selectExpr("saved_as AS file_path", "version_id AS command_id")
    )
    versions = _filter_uploads_by_id(commands, downloads).selectExpr(
        "command_id", "content AS data"
    )
    write_file_tree(
        lookup_join(downloads, versions, "command_id").withColumn("seq", lit(0)),
        download_dir,
    )
    return outcomes.drop("local_name", "issued_at")


def replay(commands: DataFrame, store_path: str, download_dir: str) -> DataFrame:
    """Replay a complete log of uploads, downloads and deletes on a new store; return the outcomes.

    Rejected commands are written to the store's ``refused_commands`` table, with the reason.
    """
    require_path_absent(commands.sparkSession, store_path)
    outcomes = execute_commands(commands, download_dir)
    apply_log(commands, store_path)
    return outcomes


def stored_versions(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the source upload, size and recipe checksum of each file in a store built from a log."""
    saved_store = SavedStore(spark, store_path)
    store = saved_store.contents()
    sizes = (
        count_stored_references(store, "file_path")
        .groupBy("file_path")
        .agg(expr("sum(ref_count * chunk_size) AS n_bytes"))
    )
    return (
        compute_recipe_checksums(store)
        .join(last_commands(saved_store.read("last_commands")), "file_path")
        .join(sizes, "file_path", "left")
        .selectExpr(
            "file_path",
            "command_id",
            "coalesce(n_bytes, 0) AS n_bytes",
            "n_chunks",
            "recipe_md5",
        )
    )
