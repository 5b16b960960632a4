"""Approximate queries based on sketches, random walks and trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs import membership, models
from ranksieve.operators.dedup.chunking import chunk
from ranksieve.operators.dedup.estimates import (
    estimate_savings,
    estimate_chunk_growth,
    build_monthly_sketches,
)
from ranksieve.operators.graph.edge_lines import get_valid_edges, parse_edge_lines
from ranksieve.operators.graph.estimates import (
    estimate_heavy_hitters,
    estimate_supporters,
)
from ranksieve.operators.graph.pagerank import pagerank
from ranksieve.operators.graph.rank_reports import estimate_rank_quantiles
from ranksieve.operators.graph.related import find_related_pages
from ranksieve.plans.inputs import (
    read_existing_store,
    graph_edges,
    read_graph_pages,
    read_source_contents,
)
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path, write_table

PERMILLES = (100, 250, 500, 750, 900, 990, 999)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rank quantiles, for choosing a threshold that keeps a given fraction of vertices."""
    return estimate_rank_quantiles(pagerank(graph_edges(spark, data_dir)), PERMILLES)


def approx_heavy_targets(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which targets receive at least ``min_share`` of the links in the raw edge lines."""
    lines = read_table(spark, data_dir, "edge_lines")
    return estimate_heavy_hitters(get_valid_edges(parse_edge_lines(lines)), min_share)


def approx_supporters(
    spark: SparkSession, data_dir: str, distance: int = 3
) -> DataFrame:
    """Estimate how many pages can reach each vertex within ``distance`` hops."""
    return estimate_supporters(graph_edges(spark, data_dir), distance)


def approx_related_pages(
    spark: SparkSession, data_dir: str, min_score: float = 0.02
) -> DataFrame:
    """Find the pages with a high personalised PageRank score for each trusted page."""
    seeds = read_graph_pages(spark, data_dir).filter("is_trusted")
    return find_related_pages(graph_edges(spark, data_dir), seeds, min_score)


def approx_dedup_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deduplication savings for the source files without building an index."""
    return estimate_savings(read_source_contents(spark, data_dir))


def approx_tenant_chunk_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's monthly and cumulative distinct chunks from saved monthly sketches."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "stored_files"))
    return estimate_chunk_growth(
        write_table(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_chunk_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved Bloom filter to identify incoming chunks that are definitely not stored."""
    filter_dir = new_scratch_path(spark, "filter")
    membership.publish_bloom_filter(
        read_table(spark, data_dir, "stored_chunks"), filter_dir
    )
    incoming = chunk(read_source_contents(spark, data_dir).select("content"))
    return membership.probe_bloom_filter(
        incoming.select("chunk_hash", "chunk_size").distinct(), filter_dir
    )


def spam_vertex_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vertex for link spam, holding out 20% of the labels as a test set."""
    edges = graph_edges(spark, data_dir)
    pages = read_graph_pages(spark, data_dir)
    return models.score_spam(
        edges, pages, "id % 5 = 0", new_scratch_path(spark, "spam-model")
    )


def upload_savings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's actual and predicted already-stored fraction, using a 25% holdout."""
    files = read_source_contents(spark, data_dir)
    store = read_existing_store(spark, data_dir)
    holdout_condition = "md5(file_path) < '4'"
    return models.predict_savings(
        files, store, holdout_condition, new_scratch_path(spark, "savings-model")
    )
