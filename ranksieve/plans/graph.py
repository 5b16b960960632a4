"""Queries that load edge lists and describe a graph's structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs import edge_loading
from ranksieve.operators.graph import edges
from ranksieve.operators.graph.adjacency import format_adjacency_lists
from ranksieve.operators.graph.changes import aggregate_edges_by_pair
from ranksieve.operators.graph.components import connected_components
from ranksieve.operators.graph.dead_ends import compute_dead_end_layers
from ranksieve.operators.graph.traps import find_rank_traps
from ranksieve.plans.inputs import export_edge_text, graph_edges
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path


def edge_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into a typed edge table, quarantine invalid ones and return line statuses."""
    lines = read_table(spark, data_dir, "edge_lines")
    output_dir = new_scratch_path(spark, "line-load")
    return edge_loading.ingest_edge_lines(
        lines, f"{output_dir}/edges", f"{output_dir}/quarantine"
    )


def edge_file_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load edge-list files, rejecting a whole file if any of its lines is invalid."""
    lines = read_table(spark, data_dir, "edge_lines")
    return edge_loading.ingest_valid_files(lines, new_scratch_path(spark, "edges"))


def adjacency_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists from text files and return the saved list for each vertex."""
    output_dir = new_scratch_path(spark, "adjacency")
    edge_loading.build_adjacency(
        spark,
        export_edge_text(spark, data_dir),
        output_dir,
        new_scratch_path(spark, "quarantine"),
    )
    return format_adjacency_lists(edge_loading.load_adjacency(spark, output_dir))


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the edges and return the written table, one row per pair."""
    return edge_loading.merge_change_log(
        aggregate_edges_by_pair(graph_edges(spark, data_dir)),
        read_table(spark, data_dir, "edge_changes"),
        new_scratch_path(spark, "edges"),
        new_scratch_path(spark, "quarantine"),
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex ids included in a ranking of the graph."""
    return edges.vertices(graph_edges(spark, data_dir))


def graph_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degrees and whether it is dangling."""
    return edges.profile_vertices(graph_edges(spark, data_dir))


def graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct link with its count and transition probability."""
    return edges.links(graph_edges(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of graph size, self-loops, dangling vertices and maximum degrees."""
    return edges.summarize_graph(graph_edges(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components. Rank moves between them only by teleportation."""
    return connected_components(graph_edges(spark, data_dir))


def graph_rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank traps: strongly connected components with no outgoing links."""
    return find_rank_traps(graph_edges(spark, data_dir))


def graph_dangling_peel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that lead only to dead ends, layered by their longest path to one."""
    return compute_dead_end_layers(graph_edges(spark, data_dir))
