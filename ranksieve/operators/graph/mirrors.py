"""Detect and deduplicate mirrors: pages with byte-identical stored content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ranksieve.functions.measures import content_key
from ranksieve.operators.graph.edges import count_edges_by_pair, join_vertex_attributes
from ranksieve.operators.graph.pagerank import ALPHA, ITERATIONS, pagerank
from ranksieve.operators.graph.rank_reports import with_relative_rank
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, scratch


def get_page_content_keys(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``id`` and ``content_key`` for pages whose ``file_path`` matches a non-empty file."""
    content_keys = files.filter("length(content) > 0").select(
        "file_path", content_key("content").alias("content_key")
    )
    page_paths = pages.filter("file_path IS NOT NULL").select("id", "file_path")
    return materialize(
        lookup_join(page_paths, content_keys, "file_path").drop("file_path")
    )


def rank_with_mirrors_merged(
    edges: DataFrame,
    content_keys: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run PageRank after merging each mirror group into one vertex with the group's smallest id."""
    with scratch(edges.sparkSession) as save_result:
        groups = materialize(
            content_keys.groupBy("content_key")
            .agg(F.min("id").alias("leader"), count("*").alias("group_size"))
            .filter("group_size > 1")
        )
        id_map = materialize(
            lookup_join(content_keys, groups, "content_key").select("id", "leader")
        )
        merged_edges = join_vertex_attributes(
            count_edges_by_pair(edges), id_map, "left", like=edges
        ).selectExpr(
            "coalesce(src_leader, src) AS src",
            "coalesce(dst_leader, dst) AS dst",
            "n_edges",
        )
        ranks = pagerank(materialize(merged_edges), alpha, iterations, weight="n_edges")
        result = ranks.join(
            groups.selectExpr("leader AS id", "group_size"), "id", "left"
        )
        return save_result(
            result.selectExpr("id", "coalesce(group_size, 1) AS group_size", "rank")
        )


def select_canonical_pages(ranks: DataFrame, content_keys: DataFrame) -> DataFrame:
    """Map each ranked page that has a mirror to its group's top-ranked page and total rank."""
    pages = materialize(with_relative_rank(ranks).join(content_keys, "id"))
    groups = (
        pages.groupBy("content_key")
        .agg(
            expr("min_by(id, struct(-relative_rank, id)) AS canonical_id"),
            F.sum("rank").alias("group_rank"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return lookup_join(pages.select("id", "content_key"), groups, "content_key").select(
        "id", "canonical_id", "group_rank"
    )
