"""Jobs that audit, repair, migrate and merge stores."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from ranksieve.jobs.upload import append_new_chunks, add_recipes
from ranksieve.operators.dedup.batches import ChunkedBatch
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig, chunk
from ranksieve.operators.dedup.commands import last_commands
from ranksieve.operators.dedup.integrity import (
    find_missing_or_corrupt_hashes,
    find_integrity_errors,
    harmed_files,
    compute_recipe_checksums,
    get_valid_hashes,
)
from ranksieve.operators.dedup.large_objects import chunk_segments, segment_length
from ranksieve.operators.dedup.restore import (
    restore_file_spans,
    find_files_missing_chunks,
    get_referenced_chunks,
)
from ranksieve.operators.dedup.segments import build_segments_from_spans
from ranksieve.operators.dedup.store import Store, count_references, unique_chunks
from ranksieve.operators.sieve import semi_join_or_prefilter
from ranksieve.operators.skew import lookup_join
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.rewriting import merge_small_files
from ranksieve.sources.stores import SavedStore, create_store
from ranksieve.workspace import materialize, scratch, write_table


def audit(store: Store, output: str) -> DataFrame:
    """Write ``faults`` and ``harmed_files`` to a new folder, and return the integrity errors."""
    require_path_absent(store.chunks.sparkSession, output)
    errors = write_table(find_integrity_errors(store), f"{output}/faults")
    harmed_files(store, errors.select("chunk_hash")).write.parquet(
        f"{output}/harmed_files"
    )
    return errors


def repair_chunks(
    source_files: DataFrame,
    store_path: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Replace missing and corrupt chunks with matching ones from the source files' ``content``.

    No stored chunk data is shuffled, and almost no source data other than the replacement chunks.
    Returns each affected file with its bad and repaired hash counts, and whether it is now intact.
    """
    saved_store = SavedStore(source_files.sparkSession, store_path)
    store = saved_store.contents()
    bad_hashes = materialize(find_missing_or_corrupt_hashes(store))
    candidates = semi_join_or_prefilter(
        chunk(source_files.select("content"), chunking), bad_hashes, "chunk_hash"
    )
    replacements = materialize(
        unique_chunks(candidates).join(bad_hashes, "chunk_hash", "left_semi")
    )
    saved_store.exclude("chunks", replacements.select("chunk_hash"))
    saved_store.append("chunks", replacements)
    saved_store.commit()

    repair_status = bad_hashes.join(
        replacements.select("chunk_hash", "chunk_size"), "chunk_hash", "left"
    )
    affected_files = harmed_files(
        store, repair_status, "count(chunk_size) AS n_repaired"
    )
    return affected_files.withColumn("is_whole", expr("n_bad = n_repaired"))


def rechunk(store: Store, output: str, chunking: ChunkingConfig) -> DataFrame:
    """Write a new store in which every restorable file is rechunked with ``chunking``.

    Files are never fully assembled. Damaged files keep their recipes and any remaining chunks.
    Returns, per file, whether it was ``migrated``, its chunk count before and after, and the
    new recipe's checksum.
    """
    target_store = create_store(store.chunks.sparkSession, output)
    damaged_paths = materialize(
        find_files_missing_chunks(store.parts, get_valid_hashes(store.chunks))
    )
    with scratch(target_store.spark):
        spans = restore_file_spans(store.without(damaged_paths))
        length = segment_length(chunking)
        segments = build_segments_from_spans(
            spans, "file_path", length, chunking.max_size
        )
        batch = ChunkedBatch.save(*chunk_segments(segments, chunking))
        cuts_with_metadata = lookup_join(
            batch.cuts, store.heads.drop("recipe"), "file_path", spread=["first_seq"]
        )
        new_chunks = append_new_chunks(target_store, batch)
        add_recipes(target_store, replace(batch, cuts=cuts_with_metadata))

        unmigrated = store.only(damaged_paths)
        retained_chunks = get_referenced_chunks(unmigrated).join(
            new_chunks, "chunk_hash", "left_anti"
        )
        target_store.add(replace(unmigrated, chunks=retained_chunks))
    target_store.commit()

    return (
        store.parts.groupBy("file_path")
        .agg(F.sum(size("recipe")).alias("old_chunks"))
        .join(compute_recipe_checksums(target_store.contents()), "file_path")
        .join(damaged_paths.withColumn("is_damaged", lit(True)), "file_path", "left")
        .selectExpr(
            "file_path",
            "is_damaged IS NULL AS migrated",
            "old_chunks",
            "n_chunks AS new_chunks",
            "if(is_damaged, NULL, recipe_md5) AS recipe_md5",
        )
    )


def _origins(first: Store, second: Store, parts: DataFrame) -> DataFrame:
    """Return both stores' chunks with their size, ``ref_count`` in ``parts`` (or null) and ``origin``."""
    first_sizes = first.sizes.toDF("chunk_hash", "old")
    second_sizes = second.sizes.toDF("chunk_hash", "new")
    origin_sql = "CASE WHEN new IS NULL THEN 'first' WHEN old IS NULL THEN 'second' ELSE 'both' END"
    return (
        first_sizes.join(second_sizes, "chunk_hash", "full")
        .join(count_references(parts), "chunk_hash", "left")
        .selectExpr(
            "chunk_hash",
            "coalesce(new, old) AS chunk_size",
            "ref_count",
            f"{origin_sql} AS origin",
        )
    )


def merge(
    spark: SparkSession, first_path: str, second_path: str, output: str
) -> DataFrame:
    """Merge the files of two stores into a new store, with one copy of each referenced chunk.

    The second store takes precedence on a path or hash conflict. Neither input is modified. Chunks
    are selected by hash and written by the task that reads them, so no chunk data is shuffled.
    Returns the merged chunks with ``ref_count`` and ``origin``: ``first``, ``second`` or ``both``.
    """
    target_store = create_store(spark, output)
    sources = SavedStore(spark, first_path), SavedStore(spark, second_path)
    first, second = (saved_store.contents() for saved_store in sources)
    with scratch(spark) as save_result:
        target_store.add_parts(
            second.parts.unionByName(first.without(second.heads).parts)
        )
        chunks = save_result(_origins(first, second, target_store.contents().parts))
        exclude_conditions = "ref_count IS NULL OR origin = 'both'", "ref_count IS NULL"
        for source, condition in zip(sources, exclude_conditions):
            target_store.copy_chunks(
                source, chunks.filter(condition).select("chunk_hash")
            )
    target_store.commit()
    return chunks.filter("ref_count IS NOT NULL")


def defragment(
    spark: SparkSession, store_path: str, target_bytes: int | None = None
) -> dict[str, int]:
    """Merge the small partitions left by uploads and removals, and return their count per table.

    Nothing is shuffled, and partitions of at least half ``target_bytes`` are skipped, so the
    cost scales with the changes since the last run rather than with the size of the store.
    """
    if target_bytes is not None and target_bytes < 1:
        raise ValueError(f"target_bytes must be positive, not {target_bytes}")
    saved_store = SavedStore(spark, store_path)
    merged_counts = {
        table: saved_store.rewrite(
            table, partial(merge_small_files, target_bytes=target_bytes)
        )
        for table in ("files", "recipe_tails", "chunks", "blocks")
    }
    saved_store.commit()
    return merged_counts


def compact(spark: SparkSession, store_path: str) -> None:
    """Rewrite a store into a few balanced partitions, clustering each chunk by one of its files.

    This shuffles every chunk twice. Routine maintenance only needs ``defragment``.
    """
    saved_store = SavedStore(spark, store_path)
    store = saved_store.contents()
    for table in ("files", "recipe_tails", "chunks"):
        saved_store.clear(table)
    saved_store.add(store)
    if saved_store.has("last_commands"):
        saved_store.replace(
            "last_commands", last_commands(saved_store.read("last_commands"))
        )
        saved_store.replace("refused_commands", saved_store.read("refused_commands"))
    saved_store.commit()
