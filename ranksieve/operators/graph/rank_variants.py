"""PageRank variants: personalised, warm-started and batched rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from ranksieve.functions.measures import total
from ranksieve.operators.graph.edges import IS_LINK, sum_by_vertex
from ranksieve.operators.graph.link_graph import VERTEX_ROW_BYTES, LinkGraph
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    RankSpec,
    validate_pagerank_params,
    run_iterations,
    uniform_probability,
)
from ranksieve.operators.skew import HotKeys, lookup_join
from ranksieve.workspace import checkpoint, materialize, measure, scratch


def sweep_alpha(
    edges: DataFrame, alpha_percents: Sequence[int], iterations: int = ITERATIONS
) -> DataFrame:
    """Compute one ranking per ``alpha_percent``, all in the same passes over the links."""
    specs = {p: RankSpec(f"rank_{p}", p / 100) for p in alpha_percents}
    with LinkGraph.from_edges(
        edges, vertex_bytes=VERTEX_ROW_BYTES + 8 * len(specs)
    ) as graph:
        ranks = run_iterations(graph, iterations, list(specs.values()))
    stack_args = ", ".join(
        f"{percent}, {spec.column}" for percent, spec in specs.items()
    )
    unpivoted = ranks.selectExpr(
        "id", f"stack({len(specs)}, {stack_args}) AS (alpha_percent, rank)"
    )
    return unpivoted.select("alpha_percent", "id", "rank")


def compute_trust_ranks(
    graph: LinkGraph,
    trusted_ids: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute the standard ``rank`` and a ``trust_rank`` that teleports only to ``trusted_ids``.

    A low ``trust_ratio`` indicates rank that does not come from trusted pages, as in a link farm.
    """
    trust_flags = trusted_ids.select("id", lit(1).alias("trusted")).distinct()
    flagged_vertices, stats = measure(
        graph.vertices.select("id", "is_dangling").join(trust_flags, "id", "left"),
        checkpoint,
        n_trusted="count(trusted)",
    )
    teleport = expr(f"coalesce(trusted, 0) / {max(stats['n_trusted'], 1)}")
    start_ranks = flagged_vertices.withColumns(
        {
            "rank": lit(uniform_probability(graph)),
            "trust_jump": teleport,
            "trust_rank": teleport,
        }
    ).drop("trusted")
    specs = [RankSpec("rank", alpha), RankSpec("trust_rank", alpha, jump="trust_jump")]
    return run_iterations(graph, iterations, specs, start_ranks).selectExpr(
        "id", "rank", "trust_rank", "try_divide(trust_rank, rank) AS trust_ratio"
    )


def warm_start_pagerank(
    graph: LinkGraph, previous_ranks: DataFrame, iterations: int, alpha: float = ALPHA
) -> DataFrame:
    """Run PageRank starting from the ranks of a previous version of the graph.

    Existing vertices start at their previous rank and new ones (``is_new``) at ``1/N``. The initial
    ranks are then normalised to sum to 1.
    """
    start_ranks = graph.vertices.join(
        previous_ranks.select("id", "rank"), "id", "left"
    ).select(
        "id",
        "is_dangling",
        coalesce("rank", lit(uniform_probability(graph))).alias("rank"),
        isnull("rank").alias("is_new"),
    )
    start_ranks, stats = measure(start_ranks, checkpoint, mass="sum(rank)")
    normalised = (
        col("rank") / stats["mass"]
        if stats["mass"]
        else lit(uniform_probability(graph))
    )
    return run_iterations(
        graph,
        iterations,
        [RankSpec(alpha=alpha)],
        start_ranks.withColumn("rank", normalised),
    )


def multi_version_pagerank(
    edge_counts: DataFrame,
    versions: Sequence[str],
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank a few versions of one graph in the same passes, as they share most of their links.

    ``edge_counts`` has ``src``, ``dst`` and one edge count column named after each version. Returns
    ``id`` and each ``rank_<version>``, which is null if the vertex is absent from that version.
    """
    is_link = f"int({IS_LINK})"
    vertices = sum_by_vertex(
        edge_counts,
        out_rows=(is_link, "0"),
        out_weight=(is_link, "0"),
        **{f"out_{v}": (f"{is_link} * {v}", "0") for v in versions},
        **{f"ends_{v}": (v, v) for v in versions},
    )
    links = edge_counts.filter(IS_LINK).selectExpr(
        "src", "dst", "1 AS weight", *versions
    )
    with LinkGraph(
        vertices, links, vertex_bytes=VERTEX_ROW_BYTES + 16 * len(versions)
    ) as graph:
        # From here on, a null out-degree means the vertex is absent from that version.
        degrees = graph.vertices.selectExpr(
            "id",
            "is_dangling",
            *(f"if(ends_{v} > 0, out_{v}, NULL) AS out_{v}" for v in versions),
        )
        vertex_counts = degrees.selectExpr(
            *(f"greatest(count(out_{v}), 1)" for v in versions)
        ).first()
        specs = [
            RankSpec(
                f"rank_{v}",
                alpha,
                jump=f"(int(out_{v} IS NOT NULL) / {n_vertices})",
                probability=f"if({v} > 0, {v} / out_{v}, 0)",
                dangling=f"out_{v} = 0",
            )
            for v, n_vertices in zip(versions, vertex_counts)
        ]
        start_ranks = degrees.selectExpr(
            "*", *(f"{s.jump} AS {s.column}" for s in specs)
        )
        ranks = run_iterations(graph, iterations, specs, start_ranks)
    rank_exprs = [f"if(out_{v} IS NULL, NULL, rank_{v}) AS rank_{v}" for v in versions]
    return ranks.selectExpr("id", *rank_exprs).dropna(
        how="all", subset=[s.column for s in specs]
    )


def grouped_pagerank(
    graph: LinkGraph,
    members: DataFrame,
    group_col: str,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute one ranking per group, returned as rows of ``group_col``, ``id`` and ``rank``.

    ``members`` holds each group's teleport set and must have no duplicates. Groups share the same
    links unless the graph is also keyed by ``group_col``. Only vertices that a ranking reaches are
    returned. Dangling mass stays in a DataFrame instead of being collected to the driver, so any
    number of groups is supported.
    """
    validate_pagerank_params(alpha, iterations)
    members = members.select(group_col, "id")
    damped_incoming = (expr("sum(rank * probability)") * (1 - alpha)).alias("followed")
    teleport = total("jump", where="src = dst").alias("jump")
    with scratch(members.sparkSession) as save_result:
        group_sizes = materialize(members.groupBy(group_col).count())
        hot_keys = HotKeys.from_counts(group_sizes, [group_col], "count")
        ranks = lookup_join(members, group_sizes, group_col, hot=hot_keys).selectExpr(
            group_col, "id", "1 / count AS jump", "1 / count AS rank"
        )
        for _ in range(iterations):
            by_target = graph.send(ranks).groupBy(group_col, expr("dst AS id"))
            incoming = materialize(by_target.agg(teleport, damped_incoming))
            # All mass not propagated over links is teleported, including the dangling mass.
            teleport_mass = incoming.groupBy(group_col).agg(
                expr("greatest(1 - sum(followed), 0) AS jumped")
            )
            ranks = lookup_join(
                incoming, teleport_mass, group_col, spread=["id"], hot=hot_keys
            ).selectExpr(group_col, "id", "jump", "followed + jumped * jump AS rank")
        return save_result(ranks.select(group_col, "id", "rank"))


def topic_sensitive_pagerank(
    edges: DataFrame,
    topics: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute personalised PageRank for each topic, given rows of ``id`` and ``topic``."""
    topics = topics.filter("topic IS NOT NULL")
    # Size the payload for the worst case, where every topic reaches every vertex.
    row_bytes_sql = f"{VERTEX_ROW_BYTES + 16} + octet_length(topic)"
    vertex_bytes = (
        topics.select("topic").distinct().agg(total(row_bytes_sql)).first()[0]
    )
    with LinkGraph.from_edges(
        edges, vertex_bytes=max(vertex_bytes, VERTEX_ROW_BYTES)
    ) as graph:
        members = topics.join(graph.vertices, "id", "left_semi")
        ranks = grouped_pagerank(
            graph, materialize(members), "topic", alpha, iterations
        )
    return ranks.filter("rank > 0")
