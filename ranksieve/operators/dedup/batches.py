"""Batches of content that are chunked and hashed once, then reused by downstream writes.

Only hashes and chunk offsets are materialized. New chunks are identified from this metadata alone,
so an existing chunk costs one hash lookup and no data transfer. New chunks are then sliced out of
the contents, which keeps each file's new chunks together and takes one shuffle:

* If the list of new chunks can be broadcast, they are sliced map-side and only their bytes are
  shuffled.
* Otherwise a prefilter drops contents with no new chunks, and the rest are co-partitioned with
  their chunk lists.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    substr,
    xxhash64,
)

from ranksieve.functions.binary import map_binary_slices
from ranksieve.operators.dedup.store import RECIPE_BYTES_SQL, explode_recipes
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import lookup_join, will_be_broadcast
from ranksieve.sources.versioned import PARTITION, repartition_by_size
from ranksieve.workspace import materialize, measure


def with_source(objects: DataFrame, key: str) -> DataFrame:
    """Drop rows with null content and add ``source``, a struct of ``key`` and the content hash."""
    source = struct(key, xxhash64("content").alias("stamp"))
    return objects.filter("content IS NOT NULL").withColumn("source", source)


def _chunk_struct(content: Column, at: Column) -> Column:
    data = substr(content, at["start"] + 1, at["chunk_size"]).alias("chunk_data")
    return struct(
        *(at[name].alias(name) for name in ("chunk_hash", "chunk_size")), data
    )


def _chunk_occurrences(recipes: DataFrame) -> DataFrame:
    """Return one row per chunk occurrence with its ``source``, ``start`` offset, hash and size."""
    locations_sql = """
        transform(recipe, (chunk_hash, i) -> named_struct(
            'chunk_hash', chunk_hash, 'start', borders[i],
            'chunk_size', int(borders[i + 1] - borders[i])))"""
    return recipes.selectExpr("source", f"inline({locations_sql})")


def _first_occurrence_per_hash(occurrences: DataFrame) -> DataFrame:
    first = F.min(struct("source", "start", "chunk_size")).alias("first")
    return occurrences.groupBy("chunk_hash").agg(first).select("chunk_hash", "first.*")


@dataclass(frozen=True)
class NewChunks:
    """Chunks not yet stored. ``places`` lists their offsets, sizes and hashes per ``source``."""

    places: DataFrame
    n_chunks: int
    n_bytes: int


@dataclass(frozen=True)
class ChunkedBatch:
    """A batch of contents and their chunk metadata.

    For each ``source``, ``contents`` holds the ``content``, and ``cuts`` holds the ``recipe``
    (chunk hashes) and ``borders`` (chunk offsets). ``n_bytes`` is the total content size.
    ``head_bytes`` and ``tail_bytes`` estimate the size of the first and subsequent recipe parts.
    """

    contents: DataFrame
    cuts: DataFrame
    n_bytes: int
    head_bytes: int
    tail_bytes: int

    @classmethod
    def save(cls, contents: DataFrame, recipes: DataFrame) -> ChunkedBatch:
        """Materialize ``recipes``. Without a ``first_seq`` column, each row is a whole recipe."""
        if "first_seq" not in recipes.columns:
            recipes = recipes.selectExpr("*", "0L AS first_seq")
        materialized, sizes = measure(
            recipes.withColumn("cut_no", monotonically_increasing_id()),
            materialize,
            n_bytes="coalesce(sum(n_bytes), 0)",
            head_bytes=f"coalesce(sum(if(first_seq = 0, {RECIPE_BYTES_SQL}, 0)), 0)",
            tail_bytes=f"coalesce(sum(if(first_seq > 0, {RECIPE_BYTES_SQL}, 0)), 0)",
        )
        return cls(contents.select("source", "content"), materialized, **sizes)

    @property
    def parts(self) -> DataFrame:
        """The recipes, with the pass-through columns from the input."""
        return self.cuts.drop("source", "borders", "n_bytes", "cut_no")

    def one_per(self, key: str, *order_cols: str) -> ChunkedBatch:
        """Deduplicate ``cuts`` by ``key``, keeping the last row as ordered by ``order_cols``.

        Rows are selected using only those columns, so no recipes are shuffled if keys are unique.
        """
        last_row_id = F.max(struct(*order_cols, "cut_no"))["cut_no"].alias("chosen")
        duplicates = (
            self.cuts.groupBy(key)
            .agg(last_row_id, count("*").alias("n"))
            .filter("n > 1")
        )
        if duplicates.isEmpty():
            return self
        joined = lookup_join(
            self.cuts, materialize(duplicates.drop("n")), key, "left", spread=["cut_no"]
        )
        deduplicated = joined.filter("chosen IS NULL OR chosen = cut_no").drop("chosen")
        return replace(self, cuts=materialize(deduplicated))

    def new_chunks(self, stored_chunks: DataFrame) -> NewChunks:
        """Find the first occurrence of each hash that is not in ``stored_chunks``.

        Stored chunk data is not read, and stored hashes absent from the batch are not shuffled.
        """
        stored_hashes = stored_chunks.select("chunk_hash")
        if not will_be_broadcast(stored_hashes):
            stored_hashes = materialize(
                prefilter_by_keys(
                    stored_hashes, explode_recipes(self.cuts), "chunk_hash"
                )
            )
        occurrences = _chunk_occurrences(self.cuts)
        if will_be_broadcast(stored_hashes):
            missing = _first_occurrence_per_hash(
                occurrences.join(broadcast(stored_hashes), "chunk_hash", "left_anti")
            )
        else:
            # Deduplicate before the join to avoid skew: one hash can be a third of recipe entries.
            missing = _first_occurrence_per_hash(occurrences).join(
                stored_hashes, "chunk_hash", "left_anti"
            )
        chunks_by_source = missing.groupBy("source").agg(
            expr(
                "sort_array(collect_list(struct(start, chunk_size, chunk_hash))) AS at"
            ),
            F.sum("chunk_size").alias("new_bytes"),
        )
        locations, totals = measure(
            chunks_by_source,
            materialize,
            n_chunks="coalesce(sum(size(at)), 0)",
            n_bytes="coalesce(sum(new_bytes), 0)",
        )
        return NewChunks(locations, **totals)

    def slice(self, new_chunks: NewChunks) -> DataFrame:
        """Re-read the contents and return the new chunks with their data, partitioned by source.

        Content modified since chunking has a different ``source``, so it produces no chunks.
        """
        locations = new_chunks.places.select("source", "at")
        chunks = map_binary_slices(col("content"), col("at"), _chunk_struct)
        if will_be_broadcast(locations):
            joined = self.contents.join(broadcast(locations), "source")
            repartitioned = repartition_by_size(
                joined.select("source", chunks.alias("new")),
                new_chunks.n_bytes,
                "source",
            )
            return repartitioned.dropDuplicates(["source"]).select(
                inline("new"), PARTITION
            )

        combined = prefilter_by_keys(self.contents, locations, "source").unionByName(
            locations, allowMissingColumns=True
        )
        return (
            repartition_by_size(combined, self.n_bytes, "source")
            .groupBy("source", PARTITION)
            .agg(
                *(
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("content", "at")
                )
            )
            .dropna()
            .select(inline(chunks), PARTITION)
        )
