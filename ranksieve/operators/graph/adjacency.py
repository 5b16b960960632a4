"""Adjacency lists, split into parts to bound the row size of hubs (high-degree vertices)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
)

from ranksieve.operators.graph.edges import IS_EDGE, IS_LINK
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure

NEIGHBOURS_PER_PART = 10_000


def _split_hub_adjacency(links: DataFrame, part_size: int) -> DataFrame:
    """Split each hub's sorted links into parts of at most ``part_size`` neighbours.

    Duplicate links are aggregated into one row with a count, which may span several parts.
    """
    pair_counts = materialize(links.groupBy("id", "out_degree", "dst").count())
    part_numbers = (
        f"sequence((stop - count) div {part_size}, (stop - 1) div {part_size})"
    )
    part_start = f"part_no * {part_size}"
    part_stop = f"(part_no + 1) * {part_size}"
    repeated_dst = f"array_repeat(dst, int(least(stop, {part_stop}) - greatest(stop - count, {part_start})))"
    return (
        ordered_scan(pair_counts, ["id"], ["dst"], running={"stop": "count"})
        .selectExpr("*", f"explode({part_numbers}) AS part_no")
        .groupBy("id", "out_degree", "part_no")
        .agg(expr(f"sort_array(flatten(collect_list({repeated_dst}))) AS neighbours"))
    )


def _collect_adjacency_lists(endpoints: DataFrame) -> DataFrame:
    return (
        endpoints.groupBy("id")
        .agg(sort_array(collect_list("dst")).alias("neighbours"))
        .selectExpr(
            "id",
            "bigint(size(neighbours)) AS out_degree",
            "0L AS part_no",
            "neighbours",
        )
    )


def adjacency(edges: DataFrame, part_size: int = NEIGHBOURS_PER_PART) -> DataFrame:
    """Build adjacency lists as rows of ``id``, ``out_degree``, ``part_no`` and ``neighbours``.

    ``neighbours`` holds up to ``part_size`` targets, including duplicates, in ascending order
    within and across parts. Every vertex has a part 0, which is empty if the vertex is dangling.
    Links are shuffled once, except for those of hubs, which need multiple parts.
    """
    degrees = edges.filter(IS_LINK).groupBy("src").count().toDF("id", "out_degree")
    hubs, metrics = measure(
        degrees.filter(f"out_degree > {part_size}"), materialize, n="count(*)"
    )
    # Emit a row with a null neighbour for each target so that it also appears as a vertex.
    endpoints = edges.filter(IS_EDGE).selectExpr(
        "explode(array(src, dst)) AS id", "dst"
    )
    endpoints = endpoints.selectExpr("id", "nullif(dst, id) AS dst")
    if not metrics["n"]:
        return _collect_adjacency_lists(endpoints)
    # Add a unique id to salt on, so even a vertex's duplicate rows can spread across partitions.
    endpoints = materialize(
        endpoints.withColumn("row_id", monotonically_increasing_id())
    )
    joined = lookup_join(endpoints, hubs, "id", "left", spread=["row_id"])
    hub_links = joined.filter("out_degree IS NOT NULL AND dst IS NOT NULL")
    return _collect_adjacency_lists(joined.filter("out_degree IS NULL")).union(
        _split_hub_adjacency(hub_links, part_size)
    )


def format_adjacency_lists(parts: DataFrame) -> DataFrame:
    """Return one row per vertex with its ``out_degree`` and comma-separated ``neighbours``.

    Intended for display and export: a vertex's entire list must fit in a single value.
    """
    is_single_part = size("neighbours") == col("out_degree")
    formatted_cols = {
        "neighbours": array_join(col("neighbours").cast("array<string>"), ",")
    }
    concatenated = (
        parts.filter(~is_single_part)
        .withColumns(formatted_cols)
        .groupBy("id", "out_degree")
        .agg(
            expr(
                "listagg(neighbours, ',') WITHIN GROUP (ORDER BY part_no) AS neighbours"
            )
        )
    )
    return (
        parts.filter(is_single_part)
        .withColumns(formatted_cols)
        .drop("part_no")
        .unionByName(concatenated)
    )
