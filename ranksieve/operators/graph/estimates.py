"""Approximate graph metrics computed with bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, hll_union_agg

from ranksieve.operators.graph.edges import IS_LINK
from ranksieve.operators.graph.link_graph import VERTEX_ROW_BYTES, LinkGraph
from ranksieve.workspace import checkpoint


def estimate_heavy_hitters(edges: DataFrame, min_share: float) -> DataFrame:
    """Find targets of at least ``min_share`` of all links in one pass with a frequent-items sketch.

    The estimation error is less than a quarter of the threshold, so every qualifying target is
    reported, and none with an in-degree below half the threshold.
    """
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(16 / min_share)
    return (
        edges.filter(IS_LINK)
        .selectExpr(
            f"approx_top_k(dst, {n_reported}, {n_tracked}) AS top",
            "count(*) AS n_links",
        )
        .selectExpr("inline(top) AS (dst, in_links_estimate)", "n_links")
        .filter(col("in_links_estimate") >= col("n_links") * (0.75 * min_share))
        .drop("n_links")
    )


def estimate_supporters(
    edges: DataFrame, distance: int, sketch_bits: int = 8
) -> DataFrame:
    """Estimate how many vertices reach each vertex within ``distance`` hops, including itself.

    Propagates HyperLogLog sketches with ``2**sketch_bits`` registers along the links instead of
    full vertex sets. The default has a standard error of 6.5% and is exact for small sets.
    """
    if distance < 1:
        raise ValueError(f"distance must be at least 1, not {distance}")
    with LinkGraph.from_edges(
        edges, vertex_bytes=VERTEX_ROW_BYTES + 2**sketch_bits
    ) as graph:
        supporters = graph.vertices.selectExpr("id", "id AS seen")
        sketch_agg = hll_sketch_agg("seen", sketch_bits)
        for _ in range(distance):
            by_target = graph.send(supporters).groupBy(expr("dst AS id"))
            supporters = checkpoint(by_target.agg(sketch_agg.alias("seen")))
            sketch_agg = hll_union_agg("seen")
    return supporters.selectExpr(
        "id", "hll_sketch_estimate(seen) AS supporters_estimate"
    )
