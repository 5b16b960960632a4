"""PageRank between and within sites, given a page-to-site mapping of ``id`` and ``site``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ranksieve.functions.measures import sum_columns
from ranksieve.operators.graph.edges import count_edges_by_pair, join_vertex_attributes
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    RankSpec,
    run_iterations,
)
from ranksieve.operators.graph.rank_variants import grouped_pagerank
from ranksieve.workspace import materialize


def rank_sites(
    edges: DataFrame,
    sites: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Collapse the pages of each site into one vertex, and rank the sites."""
    site_edges = (
        join_vertex_attributes(count_edges_by_pair(edges), sites, like=edges)
        .groupBy("src_site", "dst_site")
        .agg(*sum_columns("n_edges"))
        .toDF("src", "dst", "n_edges")
    )
    with LinkGraph.from_edges(materialize(site_edges), "n_edges") as graph:
        ranks = run_iterations(graph, iterations, [RankSpec(alpha=alpha)])
    return graph.vertices.join(ranks, "id").selectExpr(
        "id AS site", "out_weight AS out_degree", "in_weight AS in_degree", "rank"
    )


def rank_within_sites(
    edges: DataFrame,
    sites: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank pages per site using only intra-site edges. Sites of any size can span partitions."""
    intra_site_edges = (
        join_vertex_attributes(count_edges_by_pair(edges), sites, like=edges)
        .filter("src_site = dst_site")
        .selectExpr("src_site AS site", "src", "dst", "n_edges")
    )
    with LinkGraph.from_edges(
        materialize(intra_site_edges), "n_edges", by=["site"]
    ) as subgraphs:
        ranks = grouped_pagerank(
            subgraphs, subgraphs.vertices, "site", alpha, iterations
        )
    return ranks.select("id", "site", "rank")
