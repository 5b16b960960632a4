"""Queries that chunk files, documents and disk images.

The defaults are a minimum chunk size of 16, a modulus of 512 and a maximum chunk size of 1024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs.upload import store_column
from ranksieve.operators.dedup import tuning
from ranksieve.operators.dedup.chunking import (
    ChunkingConfig,
    find_anchors,
    chunk,
    compute_recipes,
)
from ranksieve.operators.dedup.large_objects import chunk_blocks
from ranksieve.operators.dedup.store import classify_chunks, compute_version_delta
from ranksieve.operators.dedup.usage import compute_object_savings
from ranksieve.plans.inputs import read_existing_store, read_source_contents
from ranksieve.sources.file_trees import read_file_tree, write_file_tree
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path, write_table

_CHUNK_COLUMNS = ("seq", "byte_offset", "chunk_size", "chunk_hash")

SWEPT_CHUNKINGS = (
    ChunkingConfig(16, 64, 256),
    ChunkingConfig(16, 512, 1024),
    ChunkingConfig(64, 1024, 4096),
    ChunkingConfig(1024, 4096, 16384),
)


def file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files to a directory tree, ingest it, and return each file's size and MD5."""
    files = read_source_contents(spark, data_dir).filter("content IS NOT NULL")
    tree_dir = new_scratch_path(spark, "tree")
    write_file_tree(
        files.selectExpr("file_path", "0 AS seq", "content AS data"), tree_dir
    )
    scanned = write_table(
        read_file_tree(spark, tree_dir), new_scratch_path(spark, "files")
    )
    return scanned.selectExpr(
        "file_path", "bigint(length(content)) AS n_bytes", "md5(content) AS content_md5"
    )


def chunk_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions in each file where the fingerprint marks a candidate chunk boundary."""
    return find_anchors(read_source_contents(spark, data_dir))


def file_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's chunks with their offsets, sizes and hashes."""
    return chunk(read_source_contents(spark, data_dir)).select(
        "file_path", *_CHUNK_COLUMNS
    )


def file_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's recipe: the ordered chunk hashes needed to reconstruct it."""
    return compute_recipes(read_source_contents(spark, data_dir)).selectExpr(
        "file_path",
        "n_bytes",
        "bigint(size(recipe)) AS n_chunks",
        "bigint(size(array_distinct(recipe))) AS n_distinct",
        "array_join(recipe, ',') AS recipe",
    )


def chunk_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming chunk as already stored, a duplicate within the batch, or new."""
    return classify_chunks(
        file_chunks(spark, data_dir), read_existing_store(spark, data_dir).chunks
    )


def file_version_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, added and dropped chunks and bytes to upload for files with a stored version."""
    files = read_source_contents(spark, data_dir).filter("content IS NOT NULL")
    old_versions = read_existing_store(spark, data_dir).parts.join(
        files, "file_path", "left_semi"
    )
    return compute_version_delta(chunk(files), old_versions)


def chunk_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk size distribution, including how often a boundary was forced."""
    return tuning.compute_size_histogram(
        chunk(read_source_contents(spark, data_dir).select("content"))
    )


def dedup_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the savings of four chunking configs on the same files, net of recipe overhead."""
    return tuning.sweep_chunking_parameters(
        read_source_contents(spark, data_dir), SWEPT_CHUNKINGS
    )


def dedup_method_comparison(
    spark: SparkSession, data_dir: str, block_size: int = 512
) -> DataFrame:
    """Compare content-defined, whole-file and fixed-block deduplication for each file type."""
    return tuning.compare_dedup_methods(
        read_source_contents(spark, data_dir), block_size
    )


def document_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store document text as chunks and report the new bytes added by each document."""
    documents = read_table(spark, data_dir, "documents")
    return store_column(
        documents, "doc_id", "text", new_scratch_path(spark, "documents")
    )


def image_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk disk images that span multiple rows, treating each image as a single file."""
    blocks = read_table(spark, data_dir, "image_blocks")
    return chunk_blocks(blocks, "image_id").select("image_id", *_CHUNK_COLUMNS)


def image_dedup_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disk image's deduplicated size and the bytes not shared with other images."""
    blocks = read_table(spark, data_dir, "image_blocks")
    return compute_object_savings(chunk_blocks(blocks, "image_id"), blocks, "image_id")
