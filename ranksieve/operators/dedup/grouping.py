"""Grouping and co-location of files that share chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, xxhash64

from ranksieve.functions.measures import sum_columns
from ranksieve.operators.dedup.store import (
    Store,
    get_distinct_entries,
    count_stored_references,
)
from ranksieve.operators.graph.components import label_components
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure, scratch


def _label_files_by_component(store: Store) -> DataFrame:
    """Return each file's connected component ``label`` and its contribution to ``group_bytes``.

    A chunk's size is attributed to the first file, by path, that references it. Linking every
    other referencing file to that one gives the same components as linking all pairs, with only
    one edge per reference.
    """
    refs = get_distinct_entries(store)
    chunks = materialize(
        refs.groupBy("chunk_hash")
        .agg(F.min("file_path").alias("first_user"), count("*").alias("n_users"))
        .join(store.sizes, "chunk_hash")
    )
    shared = chunks.filter("n_users > 1").select("chunk_hash", "first_user")
    edges = lookup_join(refs, shared, "chunk_hash").selectExpr(
        "file_path AS src", "first_user AS dst"
    )
    labels = label_components(edges.filter("src != dst").distinct()).toDF(
        "file_path", "label"
    )
    owned_bytes = chunks.groupBy(col("first_user").alias("file_path")).agg(
        *sum_columns("chunk_size")
    )
    return (
        store.heads.join(labels, "file_path", "left")
        .join(owned_bytes, "file_path", "left")
        .selectExpr(
            "file_path",
            "coalesce(label, file_path) AS label",
            "chunk_size AS group_bytes",
        )
    )


def find_sharing_groups(store: Store) -> DataFrame:
    """Group files that are connected by shared chunks.

    Returns one row per file with its group's first path, file count and deduplicated size.
    """
    with scratch(store.heads.sparkSession) as persist:
        files = persist(_label_files_by_component(store))
    groups = files.groupBy("label").agg(
        F.min("file_path").alias("group_path"),
        count("*").alias("group_files"),
        *sum_columns("group_bytes"),
    )
    return lookup_join(files.drop("group_bytes"), groups, "label").drop("label")


def _find_parent_files(refs: DataFrame) -> DataFrame:
    """For each ``file_no``, find the lower-numbered file, if any, that owns most of its bytes.

    Widely referenced chunks are weighted less, as they are replicated wherever one file is placed.
    """
    return (
        refs.filter("file_no != holder")
        .groupBy("file_no", "holder")
        .agg(expr("sum(1024L * chunk_size div (n_users - 1)) AS gain"))
        .groupBy("file_no")
        .agg(expr("max_by(holder, struct(gain, holder)) AS above"))
    )


def _build_ancestor_paths(parents: DataFrame) -> DataFrame:
    """Build the root-to-file ``ancestry`` path for each file that has a parent.

    Each iteration doubles the resolved path length (pointer jumping). File numbers are random, so
    the trees are shallow.
    """
    paths = materialize(parents.withColumn("ancestry", array("above", "file_no")))
    while True:
        ancestors = paths.selectExpr(
            "file_no AS above", "above AS next", "ancestry AS upper_part"
        )
        extended = lookup_join(
            paths, ancestors, "above", "left", spread=["file_no"]
        ).selectExpr(
            "file_no",
            "next AS above",
            "coalesce(array_union(upper_part, ancestry), ancestry)",
        )
        paths, stats = measure(
            extended.toDF(*paths.columns), materialize, n_open="count(above)"
        )
        if not stats["n_open"]:
            return paths.drop("above")


def _assign_store_numbers(store: Store, n_stores: int) -> DataFrame:
    """Assign a ``store_no`` to each ``file_path``, as described in ``plan_store_split``."""
    file_no = xxhash64("file_path")
    entries = get_distinct_entries(store).withColumn("file_no", file_no)
    chunks = entries.groupBy("chunk_hash").agg(
        count("*").alias("n_users"), F.min("file_no").alias("holder")
    )
    refs = materialize(
        lookup_join(entries, chunks.join(store.sizes, "chunk_hash"), "chunk_hash")
    )
    weights, stats = measure(
        refs.selectExpr("file_path", "1024L * chunk_size div n_users AS weight")
        .union(store.heads.selectExpr("file_path", "1"))
        .groupBy("file_path")
        .agg(*sum_columns("weight")),
        materialize,
        weight="coalesce(sum(weight), 1)",
    )
    files = materialize(
        weights.withColumn("file_no", file_no)
        .join(_build_ancestor_paths(_find_parent_files(refs)), "file_no", "left")
        .selectExpr(
            "file_path", "weight", "coalesce(ancestry, array(file_no)) AS ancestry"
        )
    )

    ordered = ordered_scan(
        files, [], ["ancestry", "file_path"], running={"so_far": "weight"}
    )
    store_no = f"least(int((so_far - weight / 2) / {stats['weight']} * {n_stores}), {n_stores - 1})"
    return ordered.selectExpr("file_path", f"{store_no} AS store_no")


def plan_store_split(store: Store, n_stores: int) -> DataFrame:
    """Assign every file a ``store_no`` so that stores are balanced and few chunks are replicated.

    Each file becomes a child of the file it shares the most data with. The resulting trees are
    ordered depth-first, which keeps subtrees contiguous, then split into ranges of equal weight. A
    file's weight is the sum of its equal shares of the chunks it references. Every row also
    includes the exact ``store_files`` and ``store_bytes`` of its store.
    """
    with scratch(store.heads.sparkSession) as persist:
        plan = persist(_assign_store_numbers(store, n_stores))
    partitioned_store = store.map_files(lambda df: lookup_join(df, plan, "file_path"))
    store_totals = (
        count_stored_references(partitioned_store, "store_no")
        .selectExpr("store_no", "0 AS store_files", "chunk_size AS store_bytes")
        .union(plan.selectExpr("store_no", "1", "0"))
        .groupBy("store_no")
        .agg(*sum_columns("store_files", "store_bytes"))
    )
    # Safe to broadcast: the totals have one row per store.
    return plan.join(broadcast(store_totals), "store_no").select(
        "file_path", *store_totals.columns
    )
