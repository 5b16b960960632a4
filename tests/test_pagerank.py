"""PageRank tests using hand-computed cases, degenerate graphs and a dense-matrix reference."""

from __future__ import annotations

from random import Random

import pytest

from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.graph.pagerank import (
    RankSpec,
    filter_above_threshold,
    advance,
    compute_contributions,
    sum_incoming_mass,
    initial_ranks,
    compute_dangling_mass,
    pagerank,
    pagerank_until_converged,
    init_uniform_state,
)
from ranksieve.workspace import checkpoint
from tests import brute_force
from tests.helpers import make_df, collect_sorted_rows

# Includes a duplicate edge, two self-loops, two dangling vertices and one without in-links.
FIVE_VERTEX_EDGES = [
    (1, 2, 9),
    (1, 2, 1),
    (1, 3, 5),
    (2, 3, 1),
    (3, 3, 4),
    (4, 1, 2),
    (5, 5, 1),
]


def values(df, column: str = "rank") -> list[float]:
    return [value for _, value in collect_sorted_rows(df, "id", column)]


def test_intermediate_results_of_single_iteration(spark):
    with LinkGraph.from_edges(
        make_df(spark, "graph_edges", FIVE_VERTEX_EDGES)
    ) as graph:
        ranks = initial_ranks(graph)
        incoming_mass = sum_incoming_mass(graph, ranks)
        contributions = compute_contributions(graph, ranks).filter(
            "src = 1 AND dst = 3"
        )
        assert graph.n_vertices == 5
        assert values(ranks) == [0.2] * 5
        assert contributions.first().rank_share == pytest.approx(0.2 / 3)
        assert compute_dangling_mass(ranks).first().rank == pytest.approx(0.4)
        assert values(incoming_mass, "rank_incoming") == pytest.approx(
            [0.2, 0.4 / 3, 0.8 / 3, 0, 0]
        )


@pytest.mark.parametrize(
    "iterations, expected, kept",
    [
        (0, [0.2] * 5, []),
        (1, [0.268, 0.211333333, 0.324666667, 0.098, 0.098], [1, 2, 3]),
        (2, [0.185153333, 0.25372, 0.35742, 0.101853333, 0.101853333], [2, 3]),
    ],
)
def test_ranks_match_hand_computed_values_and_threshold_is_exclusive(
    spark, iterations, expected, kept
):
    ranks = pagerank(
        make_df(spark, "graph_edges", FIVE_VERTEX_EDGES), iterations=iterations
    )
    assert values(ranks) == pytest.approx(expected)
    assert values(filter_above_threshold(ranks, 0.2), "id") == kept


@pytest.mark.parametrize(
    "edges, alpha, expected",
    [
        ([], 0.15, []),
        ([(1, 1), (2, 2)], 0.15, [0.5, 0.5]),
        ([(1, 2), (2, 3), (3, 1)], 0.15, [1 / 3] * 3),
        ([(1, 2)], 0, [0.25, 0.75]),
        (FIVE_VERTEX_EDGES, 1, [0.2] * 5),
    ],
)
def test_degenerate_graphs(spark, edges, alpha, expected):
    ranks = pagerank(make_df(spark, "graph_edges", edges), alpha, iterations=1)
    assert values(ranks) == pytest.approx(expected)


@pytest.mark.parametrize("alpha", [0, 0.4])
def test_ranks_match_dense_reference_with_all_edges_duplicated(spark, alpha):
    rng = Random(alpha)
    edges = [(rng.randrange(30), rng.randrange(40)) for _ in range(90)]
    ranks = pagerank(
        make_df(spark, "graph_edges", edges * 2).repartition(5), alpha, iterations=3
    )
    assert dict(ranks.collect()) == pytest.approx(
        brute_force.pagerank(edges, alpha, 3), rel=1e-12
    )


@pytest.mark.parametrize(
    "settings", [(-0.1, 1), (1.1, 1), (float("nan"), 1), (0.15, -1)]
)
def test_rejects_invalid_parameters(spark, settings):
    with pytest.raises(ValueError):
        pagerank(make_df(spark, "graph_edges", []), *settings)


def test_convergence_requires_nonzero_teleport_probability(spark):
    with pytest.raises(ValueError):
        pagerank_until_converged(make_df(spark, "graph_edges", []), 0.001, alpha=0)


class TestWithBroadcastRanks:
    JOIN = "BroadcastHashJoin"

    def test_iterations_do_not_shuffle_links_or_grow_query_plan(self, spark):
        plans = []

        def checkpoint_and_record_plan(df):
            checkpointed = checkpoint(df)
            plans.append(
                df._jdf.queryExecution().executedPlan().toString().splitlines()
            )
            return checkpointed

        with LinkGraph.from_edges(
            make_df(spark, "graph_edges", FIVE_VERTEX_EDGES)
        ) as graph:
            state = init_uniform_state(graph)
            for _ in range(4):
                state = advance(
                    graph, state, [RankSpec()], save=checkpoint_and_record_plan
                )

        last_plan = "\n".join(plans[-1])
        plan_above_scan = last_plan[: last_plan.index("InMemoryTableScan")]
        assert len(plans[-1]) == len(plans[1])
        assert "Exchange" not in plan_above_scan[plan_above_scan.index(self.JOIN) :]

    def test_ranking_continues_after_link_cache_is_cleared(self, spark):
        with LinkGraph.from_edges(
            make_df(spark, "graph_edges", FIVE_VERTEX_EDGES)
        ) as graph:
            state = advance(graph, init_uniform_state(graph), [RankSpec()])
            spark.catalog.clearCache()
            state = advance(graph, state, [RankSpec()])
        assert values(state.ranks)[:3] == pytest.approx([0.185153333, 0.25372, 0.35742])


@pytest.mark.usefixtures("as_if_large")
class TestWithPartitionedRanks(TestWithBroadcastRanks):
    JOIN = "ShuffledHashJoin"
