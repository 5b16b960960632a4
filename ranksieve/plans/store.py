"""Store upload, download and maintenance queries. The input tables are never modified."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ranksieve.jobs import command_log, images, maintenance, removal, replication
from ranksieve.jobs.download import download, verify_backup
from ranksieve.jobs.upload import plan_upload, upload, preupload_chunks
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig
from ranksieve.operators.dedup.integrity import compute_recipe_checksums
from ranksieve.operators.dedup.restore import (
    restore_file_runs,
    restore,
    filter_complete_files,
)
from ranksieve.operators.dedup.store import (
    build_chunk_index,
    count_stored_references,
    report,
)
from ranksieve.plans.inputs import (
    read_existing_store,
    read_source_contents,
    create_writable_store,
)
from ranksieve.sources.stores import load_store
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path, write_table

LARGER_CHUNKS = ChunkingConfig(64, 1024, 4096)
TRANSFER_BYTES = 16 << 10
MERGED_BYTES = 128 << 20
EXPIRY_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)


def store_first_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all source files into an empty store and return the saved store's report."""
    files = read_table(spark, data_dir, "source_files")
    return upload(
        files,
        new_scratch_path(spark, "store"),
        DEFAULT_CHUNKING,
        new_scratch_path(spark, "skipped"),
    ).report


def store_incremental_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the source files into the existing store, save its report, and list its chunks."""
    files = read_table(spark, data_dir, "source_files")
    result = upload(files, create_writable_store(spark, data_dir), sweep=True)
    result.report.write.json(new_scratch_path(spark, "upload-report"))
    new_chunks = result.new_chunks.selectExpr("chunk_hash", "true AS is_new")
    ref_counts = count_stored_references(result.store).select(
        "chunk_hash", "chunk_size", "ref_count"
    )
    return ref_counts.join(new_chunks, "chunk_hash", "left").fillna({"is_new": False})


def store_upload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upload to the existing store, reporting new chunks and bytes per source file."""
    return plan_upload(
        read_table(spark, data_dir, "source_files"),
        create_writable_store(spark, data_dir),
    )


def store_upload_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an upload interrupted after writing its chunks, and report each file's state."""
    files = read_table(spark, data_dir, "source_files")
    store_path = create_writable_store(spark, data_dir)
    preupload_chunks(files, store_path)
    updated_store = upload(files, store_path).store

    uploaded_files = files.filter("content IS NOT NULL").selectExpr(
        "file_path", "true AS uploaded"
    )
    existing_files = read_existing_store(spark, data_dir).heads.selectExpr(
        "file_path", "true AS known"
    )
    state_expr = "if(uploaded, if(known, 'replaced', 'added'), 'kept')"
    return (
        compute_recipe_checksums(updated_store)
        .join(uploaded_files, "file_path", "left")
        .join(existing_files, "file_path", "left")
        .selectExpr("file_path", f"{state_expr} AS state", "n_chunks", "recipe_md5")
    )


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backup by uploading all files, reloading the store and restoring each file."""
    files = read_table(spark, data_dir, "source_files")
    store_path = new_scratch_path(spark, "store")
    upload(files, store_path)
    return verify_backup(files, store_path)


def image_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backup of disk images by uploading them, then restoring and comparing each block."""
    blocks = read_table(spark, data_dir, "image_blocks")
    store_path = new_scratch_path(spark, "store")
    images.upload_images(blocks, store_path)
    restored_blocks = images.restore_images(
        spark, store_path, new_scratch_path(spark, "images")
    )
    return images.verify_images(blocks, restored_blocks)


def image_boundary_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the disk images and restore only the first and last non-empty block of each.

    These blocks hold the disk's partition table and its backup, which identify the image.
    """
    blocks = read_table(spark, data_dir, "image_blocks")
    store_path = new_scratch_path(spark, "store")
    images.upload_images(blocks, store_path)
    boundary_blocks = (
        blocks.filter("length(block_data) > 0")
        .groupBy("image_id")
        .agg(expr("explode(array(min(block_no), max(block_no))) AS block_no"))
    )
    return images.restore_images(
        spark, store_path, new_scratch_path(spark, "blocks"), boundary_blocks
    ).selectExpr(
        "* EXCEPT (block_data)",
        "bigint(length(block_data)) AS n_bytes",
        "md5(block_data) AS content_md5",
    )


def store_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested files and return the result of each request."""
    requests = read_table(spark, data_dir, "store_requests")
    responses = download(
        requests,
        create_writable_store(spark, data_dir),
        new_scratch_path(spark, "downloads"),
    )
    return responses.drop("saved_as")


def store_download_parts(
    spark: SparkSession, data_dir: str, part_bytes: int = TRANSFER_BYTES
) -> DataFrame:
    """Restore the requested files in parts of bounded size, with a checksum for each part."""
    requests = read_table(spark, data_dir, "store_requests").filter("verb = 'download'")
    parts = restore_file_runs(
        filter_complete_files(read_existing_store(spark, data_dir).only(requests)),
        part_bytes,
    )
    return parts.selectExpr(
        "file_path",
        "seq",
        "n_chunks",
        "bigint(length(data)) AS n_bytes",
        "md5(data) AS part_md5",
    )


def store_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested files and report the reference count changes for their chunks."""
    requests = read_table(spark, data_dir, "store_requests")
    return removal.delete(
        requests,
        create_writable_store(spark, data_dir),
        new_scratch_path(spark, "unmatched"),
    )


def store_delete_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested files, reload the store and restore the remaining complete files."""
    requests = read_table(spark, data_dir, "store_requests")
    store_path = create_writable_store(spark, data_dir)
    removal.delete(requests, store_path, new_scratch_path(spark, "unmatched"))
    return restore(filter_complete_files(load_store(spark, store_path))).selectExpr(
        "file_path",
        "n_chunks",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS content_md5",
    )


def store_deferred_reclaim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete files without rewriting chunks, then garbage-collect in a separate pass.

    Return each removed chunk with the reason for its removal.
    """
    requests = read_table(spark, data_dir, "store_requests")
    store_path = create_writable_store(spark, data_dir)
    initial_chunks = load_store(spark, store_path).sizes
    ref_changes = removal.delete(
        requests, store_path, new_scratch_path(spark, "unmatched"), min_dead_share=1
    )
    removal.sweep(spark, store_path)
    return (
        initial_chunks.join(
            load_store(spark, store_path).sizes, "chunk_hash", "left_anti"
        )
        .join(ref_changes.select("chunk_hash", "freed"), "chunk_hash", "left")
        .selectExpr(
            "chunk_hash", "chunk_size", "if(freed, 'deleted', 'orphaned') AS cause"
        )
    )


def store_retention_expiry(
    spark: SparkSession, data_dir: str, now: datetime = EXPIRY_TIME
) -> DataFrame:
    """Delete files past their tenant's retention period and report the space reclaimed."""
    tenants = read_table(spark, data_dir, "store_tenants")
    return removal.expire(tenants, create_writable_store(spark, data_dir), now)


def store_sweep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Garbage-collect and list the chunks that no recipe references."""
    return removal.sweep(spark, create_writable_store(spark, data_dir))


def store_defragment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, garbage-collect, compact the resulting small partitions and checksum every chunk."""
    store_path = create_writable_store(spark, data_dir)
    upload(read_table(spark, data_dir, "source_files"), store_path, sweep=True)
    maintenance.defragment(spark, store_path, MERGED_BYTES)
    chunks = load_store(spark, store_path).chunks
    return chunks.selectExpr("chunk_hash", "chunk_size", "md5(chunk_data) AS data_md5")


def store_chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the chunk index with reference counts from the recipes and write it as a table."""
    return write_table(
        build_chunk_index(read_existing_store(spark, data_dir)),
        new_scratch_path(spark, "index"),
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and corrupt chunks with the number of files each one affects."""
    return maintenance.audit(
        read_existing_store(spark, data_dir), new_scratch_path(spark, "audit")
    )


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair bad chunks from the source files and report which affected files fully recover."""
    return maintenance.repair_chunks(
        read_source_contents(spark, data_dir), create_writable_store(spark, data_dir)
    )


def store_rechunk(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = LARGER_CHUNKS
) -> DataFrame:
    """Migrate the store to larger chunks without needing the original files."""
    store = read_existing_store(spark, data_dir)
    return maintenance.rechunk(store, new_scratch_path(spark, "store"), chunking)


def store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the existing store with one built by replaying the command log, and list the chunks."""
    replayed_path = new_scratch_path(spark, "store")
    merged_path = new_scratch_path(spark, "store")
    command_log.apply_log(read_table(spark, data_dir, "store_commands"), replayed_path)
    chunks = maintenance.merge(
        spark, create_writable_store(spark, data_dir), replayed_path, merged_path
    )
    report(load_store(spark, merged_path)).write.json(
        new_scratch_path(spark, "merge-report")
    )
    return chunks


def store_monthly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the store month by month, copying each chunk once, and report on the replica."""
    replica_dir = new_scratch_path(spark, "replica")
    replication.export_months(read_existing_store(spark, data_dir), replica_dir)
    return replication.replica_report(replication.load_replica(spark, replica_dir))
