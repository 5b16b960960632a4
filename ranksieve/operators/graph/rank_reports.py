"""Reports on PageRank results, given as ``id`` and ``rank`` rows for all vertices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    count,
    desc,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_slope,
    row_number,
    when,
)

from ranksieve.functions.measures import total
from ranksieve.operators.graph.edges import IS_LINK, count_edges_by_pair
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    RankSpec,
    compute_contributions,
    run_iterations,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, scratch


def with_relative_rank(ranks: DataFrame, n_vertices: int | None = None) -> DataFrame:
    """Add ``relative_rank``: the rank as a multiple of the average, rounded to six decimals.

    Comparing rounded values prevents floating-point summation order from breaking ties. Triggers a
    count of ``ranks`` unless ``n_vertices`` is given.
    """
    n = ranks.count() if n_vertices is None else n_vertices
    return ranks.withColumn("relative_rank", expr(f"round(rank * {n}, 6)"))


def filter_above_average(ranks: DataFrame, n_vertices: int) -> DataFrame:
    """Return the vertices ranked above ``1 / n_vertices``."""
    return (
        with_relative_rank(ranks, n_vertices)
        .filter("relative_rank > 1")
        .drop("relative_rank")
    )


def get_top_vertices(
    ranks: DataFrame, edges: DataFrame, sites: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` vertices with their in-degree and site, breaking ties by smallest id."""
    sort_cols = (desc("relative_rank"), "id")
    top_k = with_relative_rank(ranks).orderBy(*sort_cols).limit(k)
    top_k = materialize(
        top_k.withColumn("position", row_number().over(Window.orderBy(*sort_cols)))
    )
    top_ids = broadcast(top_k.select("id"))
    in_links = edges.filter(IS_LINK).selectExpr("dst AS id").join(top_ids, "id")
    return (
        top_k.join(in_links.groupBy("id").count(), "id", "left")
        .join(sites.join(top_ids, "id"), "id", "left")
        .selectExpr("position", "id", "rank", "coalesce(count, 0) AS in_degree", "site")
    )


def get_top_vertices_per_site(ranks: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vertices per site with their share of the site's total rank."""
    ranks_with_site = with_relative_rank(ranks).join(sites, "id")
    # Spark keeps only k rows per site in each task before this window's shuffle.
    window = Window.partitionBy("site").orderBy(desc("relative_rank"), "id")
    top_k = ranks_with_site.withColumn("position", row_number().over(window)).filter(
        f"position <= {k}"
    )
    site_totals = ranks_with_site.groupBy("site").agg(F.sum("rank").alias("site_rank"))
    return top_k.join(site_totals, "site").selectExpr(
        "site", "position", "id", "rank", "try_divide(rank, site_rank) AS site_share"
    )


def compute_threshold_curve(ranks: DataFrame, exponents: range) -> DataFrame:
    """Return the count and total rank of vertices above ``2**exponent`` times the average rank."""
    exponents_sql = ", ".join(map(str, exponents))
    passed_exponents = expr(
        f"filter(array({exponents_sql}), e -> relative_rank > pow(2, e)) AS passed"
    )
    buckets = (
        with_relative_rank(ranks)
        .groupBy(passed_exponents)
        .agg(count("*").alias("n"), F.sum("rank").alias("mass"))
    )
    all_exponents = ranks.sparkSession.range(1).selectExpr(
        f"array({exponents_sql}) AS passed"
    )
    return (
        buckets.unionByName(all_exponents, allowMissingColumns=True)
        .withColumn("exponent", explode("passed"))
        .groupBy("exponent")
        .agg(total("n").alias("n_kept"), total("mass").alias("rank_kept"))
    )


def estimate_rank_quantiles(
    ranks: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return approximate quantiles, each within ``N / accuracy`` positions in the sorted ranks."""
    estimates = percentile_approx(
        "rank", [permille / 1000 for permille in permilles], accuracy
    )
    quantiles = ranks.agg(
        lit(list(permilles)).alias("permille"), estimates.alias("rank_estimate")
    )
    return quantiles.select(inline(arrays_zip("permille", "rank_estimate")))


def compute_link_flow(
    edges: DataFrame, alpha: float = ALPHA, iterations: int = ITERATIONS
) -> DataFrame:
    """Return each linked pair's final rank contribution and its share of the target's inflow."""
    with (
        scratch(edges.sparkSession) as save_result,
        LinkGraph.from_edges(
            materialize(count_edges_by_pair(edges)), "n_edges"
        ) as graph,
    ):
        ranks = run_iterations(graph, iterations, [RankSpec(alpha=alpha)])
        contributions = compute_contributions(graph, ranks).filter(IS_LINK)
        flows = save_result(
            contributions.selectExpr("src", "dst", "rank_share AS flow")
        )
    inflows = flows.groupBy("dst").agg(F.sum("flow").alias("intake"))
    return lookup_join(flows, inflows, "dst", spread=["src"]).selectExpr(
        "src", "dst", "flow", "try_divide(flow, intake) AS intake_share"
    )


def fit_degree_model(
    edges: DataFrame, alpha: float = ALPHA, iterations: int = ITERATIONS
) -> DataFrame:
    """Regress ``ln(rank)`` on ``ln(1 + in_degree)``; ``lift`` is actual rank over predicted rank."""
    with LinkGraph.from_edges(edges) as graph:
        ranks = run_iterations(graph, iterations, [RankSpec(alpha=alpha)])
    in_degrees = graph.vertices.selectExpr("id", "in_weight AS in_degree")
    points = materialize(in_degrees.join(ranks, "id"))
    x, y = log1p("in_degree"), log("rank")
    has_variance = F.min("in_degree") < F.max("in_degree")
    slope, mean_x, mean_y = points.agg(
        when(has_variance, regr_slope(y, x)).otherwise(0.0), avg(x), avg(y)
    ).first()
    return points.withColumn(
        "expected_rank", exp((x - mean_x) * slope + mean_y)
    ).withColumn("lift", expr("rank / expected_rank"))
