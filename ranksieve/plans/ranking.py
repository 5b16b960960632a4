"""PageRank queries on the link graph. Unless noted, each runs five iterations at ``alpha`` 0.15."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs import ranking
from ranksieve.operators.graph import (
    changes,
    mirrors,
    rank_reports,
    rank_variants,
    sites,
)
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    explain_first_iteration,
    run_iterations,
    compute_mass_by_iteration,
    pagerank,
    pagerank_until_converged,
)
from ranksieve.plans.inputs import (
    export_edge_text,
    graph_edges,
    read_graph_pages,
    read_source_contents,
)
from ranksieve.sources.tables import read_table
from ranksieve.sources.text_files import read_ranks, write_ranks
from ranksieve.workspace import new_scratch_path


def pagerank_all_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every vertex."""
    return pagerank(graph_edges(spark, data_dir))


def pagerank_from_text(
    spark: SparkSession, data_dir: str, threshold: float = 0.0001
) -> DataFrame:
    """Run the end-to-end job: read text edge lists and write ranks above ``threshold`` as text."""
    input_dir = export_edge_text(spark, data_dir)
    output_dir = new_scratch_path(spark, "ranks")
    ranking.rank_text_files(
        spark,
        ALPHA,
        ITERATIONS,
        threshold,
        input_dir,
        output_dir,
        new_scratch_path(spark, "quarantine"),
    )
    return read_ranks(spark, output_dir)


def pagerank_first_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first iteration's initial rank, incoming mass, dangling mass share and result."""
    return explain_first_iteration(graph_edges(spark, data_dir))


def pagerank_link_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank contribution from source to destination for each linked vertex pair."""
    return rank_reports.compute_link_flow(graph_edges(spark, data_dir))


def pagerank_mass_by_round(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Report propagated mass, dangling mass and L1 delta per iteration to tune ``iterations``."""
    return compute_mass_by_iteration(graph_edges(spark, data_dir), iterations)


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count."""
    return pagerank_until_converged(graph_edges(spark, data_dir), tolerance)


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge-weighted PageRank, treating null weights as 1."""
    return pagerank(graph_edges(spark, data_dir), weight="coalesce(weight, 1)")


def pagerank_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks for five teleport probabilities to show sensitivity to ``alpha``."""
    return rank_variants.sweep_alpha(graph_edges(spark, data_dir), (0, 5, 15, 50, 100))


def pagerank_trust_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PageRank with TrustRank, seeded from trusted pages, to detect link farms."""
    with LinkGraph.from_edges(graph_edges(spark, data_dir)) as graph:
        return rank_variants.compute_trust_ranks(
            graph, read_graph_pages(spark, data_dir).filter("is_trusted")
        )


def pagerank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, using each directory topic's pages as its teleport set."""
    topics = read_graph_pages(spark, data_dir).select("id", "topic")
    return rank_variants.topic_sensitive_pagerank(graph_edges(spark, data_dir), topics)


def pagerank_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export above-average ranks as text sorted by id, then read them back with line numbers."""
    output_dir = new_scratch_path(spark, "ranks")
    with LinkGraph.from_edges(graph_edges(spark, data_dir)) as graph:
        write_ranks(
            rank_reports.filter_above_average(run_iterations(graph), graph.n_vertices),
            output_dir,
        )
    return ranking.read_numbered_ranks(spark, output_dir)


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_graph_pages(spark, data_dir)
        .filter("site IS NOT NULL")
        .select("id", "site")
    )


def pagerank_top_vertices(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` vertices by rank, with their in-degrees and sites."""
    edges = graph_edges(spark, data_dir)
    return rank_reports.get_top_vertices(
        pagerank(edges), edges, _read_sites(spark, data_dir), k
    )


def pagerank_top_per_site(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each site's top ``k`` pages by global rank, with their share of the site's total."""
    ranks = pagerank_all_vertices(spark, data_dir)
    return rank_reports.get_top_vertices_per_site(
        ranks, _read_sites(spark, data_dir), k
    )


def pagerank_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vertices and mass retained at thresholds of 1/4 to 2**20 times the mean rank."""
    return rank_reports.compute_threshold_curve(
        pagerank_all_vertices(spark, data_dir), range(-2, 21)
    )


def rank_degree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vertex's rank with the rank predicted from its in-degree."""
    return rank_reports.fit_degree_model(graph_edges(spark, data_dir))


def site_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from the links between sites."""
    return sites.rank_sites(graph_edges(spark, data_dir), _read_sites(spark, data_dir))


def pagerank_within_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's pages using only that site's internal links."""
    return sites.rank_within_sites(
        graph_edges(spark, data_dir), _read_sites(spark, data_dir)
    )


def _read_page_content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrors.get_page_content_keys(
        read_graph_pages(spark, data_dir), read_source_contents(spark, data_dir)
    )


def pagerank_mirrors_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after merging pages with identical content into one vertex."""
    content_keys = _read_page_content_keys(spark, data_dir)
    return mirrors.rank_with_mirrors_merged(graph_edges(spark, data_dir), content_keys)


def canonical_page_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-ranked page as canonical among pages with identical content."""
    ranks = pagerank_all_vertices(spark, data_dir)
    return mirrors.select_canonical_pages(
        ranks, _read_page_content_keys(spark, data_dir)
    )


def pagerank_shift_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vertex's rank before and after applying the change log."""
    change_log = read_table(spark, data_dir, "edge_changes")
    return changes.compute_rank_shift(graph_edges(spark, data_dir), change_log)


def pagerank_warm_start(
    spark: SparkSession, data_dir: str, iterations: int = 3
) -> DataFrame:
    """Save the ranks, apply the change log, and warm-start PageRank from the saved ranks."""
    edges = graph_edges(spark, data_dir)
    ranks_dir = new_scratch_path(spark, "ranks")
    pagerank(edges).write.parquet(f"{ranks_dir}/first")
    updated_edges = changes.apply_edge_changes(
        edges, read_table(spark, data_dir, "edge_changes")
    )
    return ranking.update_ranks(
        updated_edges,
        f"{ranks_dir}/first",
        f"{ranks_dir}/updated",
        iterations,
        weight="n_edges",
    )


def pagerank_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill end-of-week ranks from the change log into a table partitioned by week."""
    change_log = read_table(spark, data_dir, "edge_changes")
    return ranking.backfill_history(
        graph_edges(spark, data_dir), change_log, new_scratch_path(spark, "history")
    )
