"""Jobs that store multi-row disk images and restore them block by block.

Each image is stored as a file whose path is the image id. Neither its bytes nor its recipe is ever
collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs.download import verify_contents_match
from ranksieve.jobs.upload import chunk_large_files, store_batch
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig
from ranksieve.operators.dedup.large_objects import segment_length
from ranksieve.operators.dedup.restore import restore_blocks
from ranksieve.operators.dedup.segments import (
    compute_block_layout,
    build_segments_from_blocks,
)
from ranksieve.operators.dedup.store import Store
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.stores import SavedStore
from ranksieve.workspace import materialize, scratch, write_table


def upload_images(
    blocks: DataFrame,
    store_path: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    tenant_id: int | None = None,
) -> Store:
    """Upload rows of ``image_id``, ``block_no`` and ``block_data``, and record the block layout.

    Duplicate rows are ignored, and an existing image is replaced.
    """
    saved_store = SavedStore(blocks.sparkSession, store_path, create=True)
    file_blocks = blocks.selectExpr(
        "string(image_id) AS file_path", "block_no", "block_data"
    )
    with scratch(saved_store.spark):
        layout = compute_block_layout(file_blocks, "file_path")
        length = segment_length(chunking)
        segments = build_segments_from_blocks(
            file_blocks, layout, "file_path", length, chunking.max_size
        )
        store_batch(saved_store, chunk_large_files(segments, chunking, tenant_id))
        saved_store.exclude("blocks", layout.select("file_path").distinct())
        saved_store.append("blocks", layout.drop("ends_object"))
    saved_store.commit()
    return saved_store.contents()


def restore_images(
    spark: SparkSession,
    store_path: str,
    output: str,
    selection: DataFrame | None = None,
) -> DataFrame:
    """Restore all image blocks to a new Parquet table, using only the store.

    ``selection`` filters by ``image_id``, and also by ``block_no`` if it has that column. Null,
    duplicate and unknown keys are ignored, and almost no data is moved for unselected blocks.
    The output has the uploaded columns plus each block's ``byte_offset`` and ``n_chunks`` spanned.
    """
    require_path_absent(spark, output)
    saved_store = SavedStore(spark, store_path)
    with scratch(spark):
        layout = saved_store.read("blocks")
        if selection is not None:
            block_columns = {"block_no"}.intersection(selection.columns)
            selected_keys = selection.selectExpr(
                "string(image_id) AS file_path", *block_columns
            )
            layout = materialize(saved_store.matching("blocks", selected_keys))
        blocks = restore_blocks(saved_store.contents(), layout).selectExpr(
            "bigint(file_path) AS image_id",
            "block_no",
            "byte_offset",
            "n_chunks",
            "block_data",
        )
        return write_table(blocks, output)


def verify_images(originals: DataFrame, restored: DataFrame) -> DataFrame:
    """Return restored block sizes and checksums; raise ``ValueError`` on a missing or mismatched block."""
    content_dfs = (
        blocks.withColumnRenamed("block_data", "content")
        for blocks in (originals, restored)
    )
    return verify_contents_match(*content_dfs, ["image_id", "block_no"], "block")
