"""A deduplicating store backed by two tables, and the statistics derived from them.

Reference counts and totals are always derived from the recipes, so they cannot drift. Recipes
hold no content, which keeps these shuffles to a few percent of the stored bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, expr, struct

from ranksieve.functions.measures import dedup_ratio, total, sum_columns
from ranksieve.operators.sieve import semi_join_or_prefilter, prefilter_by_keys
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize

# SQL expression that estimates the size of a recipe row in bytes.
RECIPE_BYTES_SQL = "32L * (size(recipe) + 2)"


@dataclass(frozen=True)
class Store:
    """File recipes and the deduplicated chunks they reference.

    ``heads`` has one row per ``file_path``, whose ``recipe`` lists chunk hashes in order. Recipes
    of files too large for one row continue in ``tails``, which has the same columns plus
    ``first_seq``, the position at which each part starts.

    ``chunks`` has one row per ``chunk_hash``, with ``chunk_size`` and ``chunk_data``. A *reference*
    is a recipe entry whose chunk is stored. A corrupted store may also have dangling entries.
    """

    heads: DataFrame
    chunks: DataFrame
    tails: DataFrame | None = None

    @classmethod
    def from_parts(cls, parts: DataFrame, chunks: DataFrame) -> Store:
        """Build a store by splitting recipe parts into heads and tails (inverse of ``parts``)."""
        heads = parts.filter("first_seq = 0").drop("first_seq")
        return cls(heads, chunks, parts.filter("first_seq > 0"))

    @property
    def parts(self) -> DataFrame:
        """The union of heads and tails: all recipes, in rows of bounded size."""
        heads = self.heads.selectExpr("*", "0L AS first_seq")
        return heads if self.tails is None else heads.unionByName(self.tails)

    @property
    def files(self) -> DataFrame:
        """Each file with its full recipe, which must fit in one row. Jobs use ``parts`` instead."""
        if self.tails is None:
            return self.heads
        tail_recipe_sql = "flatten(sort_array(collect_list(struct(first_seq, recipe))).recipe) AS rest"
        return (
            self.heads.join(
                self.tails.groupBy("file_path").agg(expr(tail_recipe_sql)),
                "file_path",
                "left",
            )
            .withColumn("recipe", expr("concat(recipe, coalesce(rest, array()))"))
            .drop("rest")
        )

    def map_files(self, transform: Callable[[DataFrame], DataFrame]) -> Store:
        """Return a store with ``transform`` applied to both heads and tails."""
        tails = None if self.tails is None else transform(self.tails)
        return Store(transform(self.heads), self.chunks, tails)

    def only(self, paths: DataFrame) -> Store:
        """Keep only the files in ``paths``, prefiltering to avoid shuffling most other recipes."""
        distinct_paths = paths.select("file_path").distinct()
        prefiltered = self.map_files(
            lambda df: prefilter_by_keys(df, paths, "file_path")
        )
        return prefiltered.map_files(
            lambda df: df.join(distinct_paths, "file_path", "left_semi")
        )

    def without(self, paths: DataFrame) -> Store:
        """Return a store that excludes the files in ``paths``."""
        distinct_paths = paths.select("file_path").distinct()
        return self.map_files(
            lambda df: df.join(distinct_paths, "file_path", "left_anti")
        )

    def by_length(self) -> tuple[DataFrame, DataFrame]:
        """Return the files with single-part recipes, and the ``parts`` of all multipart recipes."""
        if self.tails is None:
            return self.heads, self.parts.limit(0)
        multipart_store = replace(self, heads=self.only(self.tails).heads)
        return self.without(self.tails).heads, multipart_store.parts

    @property
    def sizes(self) -> DataFrame:
        """The hash and size of each chunk, without its data."""
        return self.chunks.select("chunk_hash", "chunk_size")


def explode_recipes(files: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``chunk_hash`` per non-null recipe entry, including duplicates."""
    entries = files.selectExpr(*columns, "explode(recipe) AS chunk_hash")
    return entries.filter("chunk_hash IS NOT NULL")


def get_distinct_entries(store: Store) -> DataFrame:
    """Return distinct (``file_path``, ``chunk_hash``) pairs, shuffling only multipart recipes."""
    single_part, multipart = (
        explode_recipes(df.withColumn("recipe", array_distinct("recipe")), "file_path")
        for df in store.by_length()
    )
    return single_part.union(multipart.distinct())


def count_references(files: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``ref_count`` per hash and ``group_columns``, including repeats within a file."""
    return (
        explode_recipes(files, *group_columns)
        .groupBy(*group_columns, "chunk_hash")
        .agg(count("*").alias("ref_count"))
    )


def count_stored_references(store: Store, *group_columns: str) -> DataFrame:
    """Return ``count_references`` for stored chunks only, with their ``chunk_size``."""
    ref_counts = count_references(store.parts, *group_columns)
    if not group_columns:
        return ref_counts.join(store.sizes, "chunk_hash")
    return lookup_join(
        ref_counts,
        store.sizes,
        "chunk_hash",
        spread=group_columns,
        like=explode_recipes(store.parts),
    )


def count_chunk_usage(store: Store) -> DataFrame:
    """Count the references (``ref_count``) and referencing files (``n_files``) of each hash.

    Requires one shuffle, plus another for multipart recipes.
    """
    single_part, multipart = store.by_length()
    # In a sorted recipe, a hash's first occurrence is the one that differs from the previous entry.
    with_predecessor = "inline(arrays_zip(hashes, array_prepend(hashes, NULL)))"
    is_first_occurrence = "chunk_hash IS DISTINCT FROM predecessor"
    return (
        single_part.selectExpr("sort_array(recipe) AS hashes")
        .selectExpr(f"{with_predecessor} AS (chunk_hash, predecessor)")
        .filter("chunk_hash IS NOT NULL")
        .selectExpr(
            "chunk_hash", "1L AS ref_count", f"int({is_first_occurrence}) AS n_files"
        )
        .union(
            count_references(multipart, "file_path").selectExpr(
                "chunk_hash", "ref_count", "1"
            )
        )
        .groupBy("chunk_hash")
        .agg(*sum_columns("ref_count", "n_files"))
    )


def build_chunk_index(store: Store) -> DataFrame:
    """Return each hash in any recipe with its size (null if missing), usage and bytes saved."""
    return (
        count_chunk_usage(store)
        .join(store.sizes, "chunk_hash", "left")
        .select("chunk_hash", "chunk_size", "ref_count", "n_files")
        .withColumn("saved_bytes", expr("(ref_count - 1) * chunk_size"))
    )


def build_chunk_inventory(store: Store) -> DataFrame:
    """Return every stored chunk with its size and usage counts (0 if unreferenced)."""
    return store.sizes.join(count_chunk_usage(store), "chunk_hash", "left").fillna(0)


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for logical and unique chunk and byte counts.

    Expects one row per chunk, with ``ref_count`` and ``chunk_size``.
    """
    return [
        total("ref_count").alias("logical_chunks"),
        count("ref_count").alias("unique_chunks"),
        total("ref_count * chunk_size").alias("logical_bytes"),
        total("chunk_size").alias("unique_bytes"),
    ]


def report(store: Store) -> DataFrame:
    """Return one row with the file count, logical and unique chunks and bytes, and dedup ratio."""
    volumes = count_stored_references(store).agg(*volume_aggregates())
    n_files = store.heads.agg(count("*")).scalar().alias("n_files")
    return volumes.select(n_files, *volumes.columns, dedup_ratio().alias("dedup_ratio"))


def unique_chunks(file_chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by hash. Duplicates within a task are dropped before the shuffle."""
    return file_chunks.select("chunk_hash", "chunk_size", "chunk_data").dropDuplicates(
        ["chunk_hash"]
    )


def classify_chunks(
    file_chunks: DataFrame, stored_chunks: DataFrame, key: str = "file_path"
) -> DataFrame:
    """Label each chunk occurrence with a ``verdict``: ``stored``, ``new`` or ``repeat``.

    A hash not in ``stored_chunks`` is new at its first occurrence, ordered by ``key`` and ``seq``.
    """
    occurrences = materialize(file_chunks.select(key, "seq", "chunk_hash"))
    first_occurrences = (
        occurrences.groupBy("chunk_hash")
        .agg(F.min(struct(key, "seq")).alias("first"))
        .join(stored_chunks.select("chunk_hash"), "chunk_hash", "left_anti")
    )
    verdict_sql = f"""
        CASE WHEN first IS NULL THEN 'stored' WHEN first = struct({key}, seq) THEN 'new'
             ELSE 'repeat' END"""
    return lookup_join(occurrences, first_occurrences, "chunk_hash", "left").selectExpr(
        key, "seq", "chunk_hash", f"{verdict_sql} AS verdict"
    )


def find_orphan_chunks(store: Store) -> DataFrame:
    """Return the hash and size of stored chunks that no recipe references."""
    return store.sizes.join(
        explode_recipes(store.parts).distinct(), "chunk_hash", "left_anti"
    )


def compute_released_chunks(
    removed_files: DataFrame, remaining_store: Store
) -> DataFrame:
    """Compute how deleting ``removed_files`` changes the reference counts of their chunks.

    Returns ``refs_removed``, ``refs_left`` and ``freed`` for each stored chunk they reference.
    ``remaining_store`` is prefiltered during the scan, so few unrelated hashes are shuffled.
    """
    removed_counts = materialize(
        count_references(removed_files).toDF("chunk_hash", "refs_removed")
    )
    sizes = prefilter_by_keys(remaining_store.sizes, removed_counts, "chunk_hash").join(
        removed_counts, "chunk_hash"
    )
    remaining_refs = semi_join_or_prefilter(
        explode_recipes(remaining_store.parts), removed_counts, "chunk_hash"
    )
    remaining_counts = remaining_refs.groupBy("chunk_hash").agg(
        count("*").alias("ref_count")
    )
    return sizes.join(remaining_counts, "chunk_hash", "left").selectExpr(
        *sizes.columns,
        "coalesce(ref_count, 0) AS refs_left",
        "ref_count IS NULL AS freed",
    )


def compute_version_delta(file_chunks: DataFrame, old_versions: DataFrame) -> DataFrame:
    """Diff the chunk set of each file in ``old_versions`` against ``file_chunks`` for that path."""
    new_entries = file_chunks.selectExpr(
        "file_path", "chunk_hash", "chunk_size", "false AS is_old"
    )
    old_entries = old_versions.selectExpr(
        "file_path", "explode_outer(recipe) AS chunk_hash", "true AS is_old"
    )
    return (
        new_entries.unionByName(old_entries, allowMissingColumns=True)
        .groupBy("file_path", "chunk_hash")
        .agg(F.max("chunk_size").alias("new_size"), F.max("is_old").alias("is_old"))
        .groupBy("file_path")
        .agg(
            expr("count_if(is_old AND new_size IS NOT NULL) AS n_kept"),
            expr("count_if(NOT is_old) AS n_added"),
            expr("count_if(chunk_hash IS NOT NULL AND new_size IS NULL) AS n_dropped"),
            total("new_size", where="NOT is_old").alias("added_bytes"),
            F.max("is_old").alias("has_old_version"),
        )
        .filter("has_old_version")
        .drop("has_old_version")
    )
