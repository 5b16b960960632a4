"""Jobs that record every file version in a command log and support point-in-time restore.

Each version is stored as a file named after its upload's command id, so chunks are deduplicated
across versions and the standard audit and report jobs work on the store.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranksieve.jobs.command_log import chunk_uploads
from ranksieve.jobs.download import write_downloads
from ranksieve.jobs.upload import append_new_chunks, add_recipes
from ranksieve.operators.dedup.commands import (
    valid_commands,
    version_spans,
    resolve_requested_versions,
)
from ranksieve.operators.dedup.restore import plan_runs
from ranksieve.operators.dedup.store import Store
from ranksieve.operators.skew import lookup_join
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.stores import SavedStore
from ranksieve.workspace import materialize, scratch


def record_history(commands: DataFrame, store_path: str) -> SavedStore:
    """Save every valid upload in a complete log to a new store, with its validity interval."""
    saved_store = SavedStore(commands.sparkSession, store_path, create=True)
    if saved_store.version:
        raise FileExistsError(f"{store_path} already holds a store")
    with scratch(saved_store.spark):
        batch = chunk_uploads(commands)
        versioned_cuts = batch.cuts.withColumn(
            "file_path", col("source.command_id").cast("string")
        )
        append_new_chunks(saved_store, batch)
        add_recipes(saved_store, replace(batch, cuts=versioned_cuts))
        saved_store.append("versions", version_spans(commands))
    saved_store.commit()
    return saved_store


def _write_versions(
    requests: DataFrame, id_column: str, store: Store, output: str
) -> DataFrame:
    """Write each request's ``version_id`` under its ``local_name``, and return write stats per id."""
    requests = materialize(
        requests.withColumn("file_path", col("version_id").cast("string"))
    )
    versions = store.only(requests)
    plan = materialize(plan_runs(versions))
    chunk_counts = versions.heads.selectExpr(
        "file_path", "bigint(size(recipe)) AS n_chunks"
    )
    return (
        lookup_join(requests, chunk_counts, "file_path")
        .join(
            write_downloads(requests, id_column, plan, store.chunks, output), id_column
        )
        .select(id_column, "n_chunks", "n_bytes", "content_md5", "saved_as")
    )


def restore_as_of(
    spark: SparkSession, as_of: datetime, store_path: str, output: str
) -> DataFrame:
    """Restore a snapshot of all files at ``as_of`` (inclusive) to a new directory.

    Returns each file's ``version_id``, size and checksum. ``saved_as`` differs from ``file_path``
    only if the path is unusable, e.g. it escapes the directory or collides with a subdirectory.
    """
    if as_of.tzinfo is None:
        raise ValueError("moment must carry a time zone")
    require_path_absent(spark, output)
    saved_store = SavedStore(spark, store_path)
    has_started, has_ended = (
        col(f"{bound}.issued_at") <= as_of for bound in ("starts", "ends")
    )
    active_versions = saved_store.read("versions").filter(
        has_started & ~has_ended.eqNullSafe(True)
    )
    requests = active_versions.selectExpr(
        "command_id AS version_id", "file_path AS local_name", "starts.issued_at"
    )
    with scratch(spark) as save_result:
        written = _write_versions(
            requests, "version_id", saved_store.contents(), output
        )
        restored = requests.join(written, "version_id")
        return save_result(
            restored.selectExpr("local_name AS file_path", *written.columns)
        )


def serve_downloads(commands: DataFrame, store_path: str, output: str) -> DataFrame:
    """Record a log's history, and serve its downloads using only the saved recipes and chunks.

    Returns one row per valid download, with the version that was current when it was issued. If the
    path did not exist at that time, nothing is written and the other columns are null.
    """
    require_path_absent(commands.sparkSession, output)
    saved_store = record_history(commands, store_path)
    downloads = valid_commands(commands, "download").select(
        "command_id", "file_path", "local_name", "issued_at"
    )
    with scratch(saved_store.spark) as save_result:
        resolved = materialize(
            resolve_requested_versions(
                downloads.distinct(), saved_store.read("versions")
            )
        )
        matched = resolved.filter("version_id IS NOT NULL")
        written = _write_versions(matched, "command_id", saved_store.contents(), output)
        return save_result(
            resolved.select("command_id", "version_id").join(
                written, "command_id", "left"
            )
        )
