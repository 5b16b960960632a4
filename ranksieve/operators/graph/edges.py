"""Vertices, links and degrees of an edge table.

An *edge* is a row with two non-null endpoints, and each endpoint is a *vertex*. A *link* is an edge
between two different vertices; duplicate links are counted separately. A vertex without out-links
is *dangling*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ranksieve.functions.measures import total, sum_columns
from ranksieve.operators.skew import lookup_join

IS_EDGE = "src IS NOT NULL AND dst IS NOT NULL"
IS_LINK = "src != dst"


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct vertex ``id``, even if it appears only as a target or in a self-loop."""
    return edges.filter(IS_EDGE).selectExpr("explode(array(src, dst)) AS id").distinct()


def count_vertices(edges: DataFrame) -> DataFrame:
    """Return a single row with the vertex count as ``n_vertices``."""
    return vertices(edges).agg(count("*").alias("n_vertices"))


def count_edges_by_pair(edges: DataFrame) -> DataFrame:
    """Count edges per ``(src, dst)`` as ``n_edges``, including self-loops."""
    return edges.filter(IS_EDGE).groupBy("src", "dst").agg(count("*").alias("n_edges"))


def sum_by_vertex(
    edges: DataFrame, by: Sequence[str] = (), **contributions: tuple[str, str]
) -> DataFrame:
    """Sum each edge's contributions to its two endpoints, in one scan and one shuffle.

    Each keyword argument maps an output column to two SQL expressions: the row's contribution to
    its source and its contribution to its target.
    """
    src_fields = ", ".join(
        f"{expr} AS {name}" for name, (expr, _) in contributions.items()
    )
    dst_fields = ", ".join(
        f"{expr} AS {name}" for name, (_, expr) in contributions.items()
    )
    endpoints = edges.selectExpr(
        *by,
        f"inline(array(struct(src AS id, {src_fields}), struct(dst AS id, {dst_fields})))",
    )
    return endpoints.groupBy(*by, "id").agg(*sum_columns(*contributions))


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` per vertex, counting ``self_loops`` separately."""
    return sum_by_vertex(
        edges.filter(IS_EDGE),
        out_degree=("int(src != dst)", "0"),
        in_degree=("0", "int(src != dst)"),
        self_loops=("int(src = dst)", "0"),
    )


def profile_vertices(edges: DataFrame) -> DataFrame:
    """Compute the ``degrees`` columns plus ``distinct_sources`` and ``is_dangling``."""
    pairs = count_edges_by_pair(edges).withColumn(
        "n_links", F.expr(f"if({IS_LINK}, n_edges, 0)")
    )
    return sum_by_vertex(
        pairs,
        out_degree=("n_links", "0"),
        in_degree=("0", "n_links"),
        distinct_sources=("0", "int(n_links > 0)"),
        self_loops=("n_edges - n_links", "0"),
    ).withColumn("is_dangling", F.expr("out_degree = 0"))


def links(edges: DataFrame) -> DataFrame:
    """Return one row per linked pair with the transition probability from ``src`` to ``dst``."""
    all_links = edges.filter(IS_LINK)
    pairs = all_links.groupBy("src", "dst").agg(count("*").alias("n_links"))
    out_degrees = all_links.groupBy("src").agg(count("*").alias("out_degree"))
    return lookup_join(pairs, out_degrees, "src", like=all_links).withColumn(
        "probability", F.expr("n_links / out_degree")
    )


def summarize_graph(edges: DataFrame) -> DataFrame:
    """Return a single row of graph statistics, including self-loop and dangling vertex counts."""
    counts = profile_vertices(edges).agg(
        total("out_degree + self_loops").alias("n_edges"),
        count("*").alias("n_vertices"),
        total("out_degree").alias("n_links"),
        total("self_loops").alias("n_self_loops"),
        total("distinct_sources").alias("n_distinct_links"),
        F.expr("count_if(is_dangling) AS n_dangling"),
        F.expr("count_if(in_degree = 0) AS n_unlinked"),
        F.expr("coalesce(max(out_degree), 0) AS max_out_degree"),
        F.expr("coalesce(max(in_degree), 0) AS max_in_degree"),
    )
    return counts.select(
        edges.agg(count("*")).scalar().alias("n_rows"), *counts.columns
    )


def join_vertex_attributes(
    pairs: DataFrame,
    attributes: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``attributes``, keyed by ``id``, to both endpoints as ``src_*`` and ``dst_*`` columns.

    ``pairs`` must be distinct. See ``lookup_join`` for ``how`` and ``like``.
    """
    joined = pairs
    for endpoint in ("src", "dst"):
        names = [
            endpoint if column == "id" else f"{endpoint}_{column}"
            for column in attributes.columns
        ]
        joined = lookup_join(
            joined, attributes.toDF(*names), endpoint, how, like=like or pairs
        )
    return joined
