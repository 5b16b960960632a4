"""Feature engineering for link spam classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ranksieve.operators.graph.edges import (
    IS_LINK,
    join_vertex_attributes,
    sum_by_vertex,
)
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.graph.rank_variants import compute_trust_ranks
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize


def _log_odds_sql(n_spam: str, n_labelled: str) -> str:
    """Return SQL for the smoothed log-odds of spam. The odds are 1:4 with no labelled pages."""
    spam = f"coalesce({n_spam}, 0)"
    labelled = f"coalesce({n_labelled}, 0)"
    return f"ln(({spam} + 0.25D) / ({labelled} - {spam} + 1))"


FEATURES = {
    "log_rank": "ln(rank * n_vertices)",
    "log_trust": "log1p(trust_ratio)",
    "log_out_degree": "log1p(out_weight)",
    "log_in_degree": "log1p(in_weight)",
    "mutual_share": "coalesce(n_mutual / n_neighbours, 0)",
    "same_site_share": "coalesce(n_same_site / n_neighbours, 0)",
    "log_site_size": "log1p(coalesce(site_pages, 0))",
    "trusted": "double(is_trusted IS TRUE)",
    "neighbour_odds": _log_odds_sql("n_spam", "n_labelled"),
    # Exclude the page's own label from its site's counts to avoid target leakage.
    "site_odds": _log_odds_sql(
        "site_spam - coalesce(label, 0)", "site_labelled - int(label IS NOT NULL)"
    ),
}


def _aggregate_neighbours(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate counts over each linked vertex's distinct neighbours, in either direction."""
    pairs = materialize(
        edges.filter(IS_LINK)
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "src < dst AS ascends",
        )
        .groupBy("src", "dst")
        .agg(F.expr("int(min(ascends) != max(ascends)) AS mutual"))
    )
    same_site = "int(src_site = dst_site)"
    return sum_by_vertex(
        join_vertex_attributes(pairs, pages.select("id", "site", "label"), "left"),
        n_neighbours=("1", "1"),
        n_mutual=("mutual", "mutual"),
        n_same_site=(same_site, same_site),
        n_labelled=("int(dst_label IS NOT NULL)", "int(src_label IS NOT NULL)"),
        n_spam=("dst_label", "src_label"),
    )


def build_spam_features(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``id``, ``label`` and the ``FEATURES`` columns for every vertex.

    ``pages`` has ``id``, ``site``, ``is_trusted`` and ``label``: 1 for spam, 0 for non-spam, and
    null if the label is unknown or held out.
    """
    with LinkGraph.from_edges(edges) as graph:
        ranks = compute_trust_ranks(graph, pages.filter("is_trusted"))
    site_stats = pages.groupBy("site").agg(
        count("*").alias("site_pages"),
        count("label").alias("site_labelled"),
        F.sum("label").alias("site_spam"),
    )
    return (
        graph.vertices.join(ranks, "id")
        .join(_aggregate_neighbours(edges, pages), "id", "left")
        .join(
            lookup_join(pages, site_stats, "site", "left", spread=["id"]), "id", "left"
        )
        .withColumn("n_vertices", lit(graph.n_vertices))
        .selectExpr(
            "id", "label", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )
