"""Jobs that upload content to a store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, lit, now

from ranksieve.functions.measures import total
from ranksieve.jobs.removal import drop_orphan_chunks, release_chunks
from ranksieve.operators.dedup.batches import ChunkedBatch, with_source
from ranksieve.operators.dedup.chunking import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    as_objects,
    cuts,
    split_contents,
)
from ranksieve.operators.dedup.large_objects import chunk_segments, segment_length
from ranksieve.operators.dedup.segments import Segments
from ranksieve.operators.dedup.store import RECIPE_BYTES_SQL, Store, report
from ranksieve.operators.sieve import semi_join_or_prefilter, prefilter_by_keys
from ranksieve.sources.file_trees import BLOCK_BYTES, read_file_segments
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.stores import SavedStore
from ranksieve.workspace import (
    materialize,
    meanwhile,
    measure,
    scratch,
    quarantine_rows,
)


@dataclass(frozen=True)
class Upload:
    """The result of an upload: the updated store and the newly added chunks."""

    store: Store
    new_chunks: DataFrame

    @property
    def report(self) -> DataFrame:
        """The saved store's totals and deduplication ratio."""
        return report(self.store)


def chunk_files(files: DataFrame, chunking: ChunkingConfig) -> ChunkedBatch:
    """Split files into chunks, keeping the most recently modified row for each path."""
    projected = files.select("file_path", "tenant_id", "modified_at", "content")
    contents = with_source(projected, "file_path")
    batch = ChunkedBatch.save(
        contents, cuts(contents, chunking).withColumn("stored_at", now())
    )
    return batch.one_per("file_path", "modified_at", "tenant_id", "source")


def chunk_large_files(
    segments: Segments, chunking: ChunkingConfig, tenant_id: int | None
) -> ChunkedBatch:
    """Chunk one tenant's files, given as segments keyed by ``file_path``."""
    contents, parts = chunk_segments(segments, chunking)
    metadata_columns = {
        "tenant_id": lit(tenant_id).cast("bigint"),
        "modified_at": lit(None).cast("timestamp"),
        "stored_at": now(),
    }
    return ChunkedBatch.save(contents, parts.withColumns(metadata_columns))


def append_new_chunks(saved_store: SavedStore, batch: ChunkedBatch) -> DataFrame:
    """Append the batch's chunks that are not yet in the store, and return them.

    If there are none, the contents are not read again.
    """
    stored = saved_store.read("chunks")
    missing = batch.new_chunks(stored)
    if not missing.n_chunks:
        return stored.limit(0)
    appended, metrics = measure(
        batch.slice(missing), partial(saved_store.append, "chunks"), n_chunks="count(*)"
    )
    if metrics["n_chunks"] < missing.n_chunks:
        raise RuntimeError("the input changed while it was stored")
    return appended


def _changed_files(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming files that are new or changed, with the byte sizes of their recipe parts.

    Recipes are compared by digest to avoid shuffling them.
    """
    compare_columns = ["file_path", "first_seq", "tenant_id", "modified_at"]
    digest_sql = "md5(to_json(recipe)) AS digest"
    return (
        incoming.selectExpr(
            *compare_columns, digest_sql, f"{RECIPE_BYTES_SQL} AS n_bytes"
        )
        .union(
            prefilter_by_keys(stored, incoming, "file_path").selectExpr(
                *compare_columns, digest_sql, "0"
            )
        )
        .repartition("file_path")
        .groupBy(*compare_columns, "digest")
        .agg(count("*").alias("n_sides"), F.max("n_bytes").alias("n_bytes"))
        .groupBy("file_path")
        .agg(
            F.min("n_sides").alias("n_sides"),
            total("n_bytes", where="first_seq = 0").alias("head_bytes"),
            total("n_bytes", where="first_seq > 0").alias("tail_bytes"),
        )
        .filter("n_sides = 1 AND head_bytes > 0")
    )


def add_recipes(saved_store: SavedStore, batch: ChunkedBatch) -> Store | None:
    """Upsert recipes by path, leaving the rows of unchanged files in place.

    Returns the replaced files, or ``None`` if the store had no files or nothing changed.
    """
    if not saved_store.has("files"):
        saved_store.add_files(batch.parts, batch.head_bytes, batch.tail_bytes)
        return None
    changed_files, sizes = measure(
        _changed_files(batch.parts, saved_store.contents().parts),
        materialize,
        head_bytes="sum(head_bytes)",
        tail_bytes="sum(tail_bytes)",
    )
    if not sizes["head_bytes"]:
        return None
    replaced_files = saved_store.drop_files(changed_files)
    candidate_parts = semi_join_or_prefilter(batch.parts, changed_files, "file_path")
    saved_store.add_files(
        candidate_parts.join(changed_files, "file_path", "left_semi"), **sizes
    )
    return replaced_files


def store_batch(
    saved_store: SavedStore, batch: ChunkedBatch, sweep: bool = False
) -> DataFrame:
    """Write a batch to the store, and return its new chunks. The caller must commit the recipes.

    Chunks and recipes are written concurrently. The chunks are committed first so that a retried
    upload need not rewrite them. Readers are unaffected, as no recipe references them yet.
    """
    with meanwhile(
        saved_store.spark, lambda: add_recipes(saved_store, batch)
    ) as recipes_future:
        new_chunks = append_new_chunks(saved_store, batch)
        saved_store.commit("chunks")
    replaced_files = recipes_future.result()
    if sweep:
        drop_orphan_chunks(saved_store)
    elif replaced_files:
        release_chunks(saved_store, replaced_files)
    return new_chunks


def plan_upload(
    files: DataFrame, store_path: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Dry-run ``upload``, without modifying or creating the store.

    Returns each file's ``n_chunks`` and ``n_bytes``, plus ``new_chunks`` and ``new_bytes`` for its
    distinct chunks that are neither in the store nor in a file whose path sorts earlier.
    """
    saved_store = SavedStore(files.sparkSession, store_path, create=True)
    with scratch(saved_store.spark) as save_result:
        batch = chunk_files(files, chunking)
        missing = batch.new_chunks(saved_store.read("chunks"))
        new_chunk_totals = missing.places.selectExpr(
            "source", "size(at) AS new_chunks", "new_bytes"
        )
        return save_result(
            batch.cuts.selectExpr(
                "source", "file_path", "size(recipe) AS n_chunks", "n_bytes"
            )
            .join(new_chunk_totals, "source", "left")
            .selectExpr(
                *("file_path", "bigint(n_chunks) AS n_chunks", "n_bytes"),
                *(
                    f"coalesce({name}, 0L) AS {name}"
                    for name in ("new_chunks", "new_bytes")
                ),
            )
        )


def preupload_chunks(
    files: DataFrame, store_path: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Run the first phase of an upload: commit the new chunks and return them."""
    saved_store = SavedStore(files.sparkSession, store_path, create=True)
    with scratch(saved_store.spark):
        new_chunks = append_new_chunks(saved_store, chunk_files(files, chunking))
    saved_store.commit()
    return new_chunks


def upload(
    files: DataFrame,
    store_path: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    skipped: str | None = None,
    *,
    sweep: bool = False,
) -> Upload:
    """Upload rows of ``file_path``, ``tenant_id``, ``modified_at`` and ``content``.

    The store is created if it does not exist. Recipes are upserted by path, using the most recently
    modified row for each. Chunks referenced only by replaced recipes are dropped; with ``sweep``,
    all unreferenced chunks are. Files with null content are ignored, and their paths are written
    to the ``skipped`` folder if one is given.

    The store is always consistent, and rerunning an interrupted upload completes it.
    ``files`` is rescanned for its new chunks, which is cheaper than keeping a copy. If any of them
    is missing by then, ``RuntimeError`` is raised and nothing is committed.
    """
    saved_store = SavedStore(files.sparkSession, store_path, create=True)
    with scratch(saved_store.spark):
        new_chunks = store_batch(saved_store, chunk_files(files, chunking), sweep)
    saved_store.commit()
    if skipped:
        quarantine_rows(files.filter("content IS NULL").select("file_path"), skipped)
    return Upload(saved_store.contents(), new_chunks)


def upload_tree(
    spark: SparkSession,
    root: str,
    store_path: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    tenant_id: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Store:
    """Upload a directory tree or a single file, and return the updated store.

    The tree is read only once because it may be changing, and all its files appear in one commit.
    Large files are read and chunked in parallel, with the same result as a single task. Apart from
    new content, only the first few chunks of each segment are shuffled.
    """
    saved_store = SavedStore(spark, store_path, create=True)
    with scratch(spark):
        length = segment_length(chunking)
        segments_df = read_file_segments(
            spark, root, length, chunking.max_size, block_bytes
        )
        segments = Segments.save(segments_df, "file_path", length)
        store_batch(saved_store, chunk_large_files(segments, chunking, tenant_id))
    saved_store.commit()
    return saved_store.contents()


def store_column(
    df: DataFrame,
    id_column: str,
    content_column: str,
    output: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Save a text or binary column to a new folder, as ``kind=recipes`` and ``kind=chunks``.

    Both partitions come from a single scan and write. Returns each row's chunk and byte counts,
    both in total and for the chunks not found in any row with a smaller id.
    """
    require_path_absent(df.sparkSession, output)
    hashed_df = split_contents(
        as_objects(df, id_column, content_column), chunking
    ).selectExpr(
        id_column,
        "pieces.data",
        "transform(pieces, piece -> md5(piece.data)) AS hashes",
    )
    recipe_and_chunks_sql = f"""
        inline(array_prepend(
            zip_with(hashes, data, (chunk_hash, chunk_data) -> named_struct(
                'owner', NULL, 'recipe', NULL, 'chunk_hash', chunk_hash, 'chunk_data', chunk_data,
                'n_bytes', bigint(length(chunk_data)))),
            named_struct(
                'owner', {id_column}, 'recipe', hashes, 'chunk_hash', NULL, 'chunk_data', NULL,
                'n_bytes', aggregate(data, 0L, (n, piece) -> n + length(piece)))))"""
    output_df = (
        hashed_df.selectExpr(id_column, recipe_and_chunks_sql)
        .groupBy("chunk_hash", "owner", "recipe", "n_bytes")
        .agg(F.min(id_column).alias(id_column), first("chunk_data").alias("chunk_data"))
        .withColumn("kind", expr("if(recipe IS NULL, 'chunks', 'recipes')"))
        .drop("owner")
    )
    output_df.write.partitionBy("kind").parquet(output)

    written_df = df.sparkSession.read.schema(output_df.schema).parquet(output)
    return written_df.groupBy(id_column).agg(
        total("size(recipe)", where="kind = 'recipes'").alias("n_chunks"),
        total("n_bytes", where="kind = 'recipes'").alias("n_bytes"),
        total("1", where="kind = 'chunks'").alias("new_chunks"),
        total("n_bytes", where="kind = 'chunks'").alias("new_bytes"),
    )
