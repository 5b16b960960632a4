"""Tests for edge parsing, adjacency lists, connected components, rank traps and dead ends."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from ranksieve.operators.graph import dead_ends, traps
from ranksieve.operators.graph.adjacency import adjacency, format_adjacency_lists
from ranksieve.operators.graph.components import connected_components
from ranksieve.operators.graph.edge_lines import parse_edge_lines
from ranksieve.operators.graph.edges import count_vertices
from tests import brute_force
from tests.helpers import make_df, collect_sorted_rows
from tests.odd_tables import LINE_CASES


def generate_sparse_graph(seed: int) -> list[tuple[int, int]]:
    """Generate mostly short-range edges, producing many small components, cycles and dead ends."""
    rng = Random(seed)
    ids = rng.sample(range(-1000, 1000), 125)
    src_indices = [*range(120), *rng.choices(range(120), k=25)]
    return [
        (ids[i], ids[i + rng.choice([-3, -2, -1, -1, 0, 1, 1, 2, 4])])
        for i in src_indices
    ]


def test_parse_edge_lines_handles_valid_and_malformed_lines(spark):
    lines_df = make_df(
        spark, "edge_lines", [("f", n, case[0]) for n, case in enumerate(LINE_CASES)]
    )
    assert [
        row[2:] for row in collect_sorted_rows(parse_edge_lines(lines_df))
    ] == LINE_CASES


def test_vertex_count_includes_targets_and_self_loops_but_skips_edges_with_null_endpoint(
    spark,
):
    edges_df = make_df(spark, "graph_edges", [(1, 2), (1, 2), (3, 3), (4, None)])
    assert collect_sorted_rows(count_vertices(edges_df)) == [(3,)]


def test_adjacency_splits_high_degree_vertex_into_bounded_parts(spark):
    edges = [(1, 10), (1, -4), (1, 1), (1, 9), (1, 9), (1, 2), (1, 3), (2, 2)]
    adjacency_df = adjacency(make_df(spark, "graph_edges", edges), part_size=2)
    assert collect_sorted_rows(
        adjacency_df.filter("id = 1"), "part_no", "neighbours"
    ) == [
        (0, [-4, 2]),
        (1, [3, 9]),
        (2, [9, 10]),
    ]
    adjacency_lists = collect_sorted_rows(format_adjacency_lists(adjacency_df))
    assert adjacency_lists[:3] == [(-4, 0, ""), (1, 6, "-4,2,3,9,9,10"), (2, 0, "")]


def test_adjacency_uses_single_shuffle_for_low_degree_vertices(spark):
    adjacency_df = adjacency(make_df(spark, "graph_edges", generate_sparse_graph(1)))
    assert (
        adjacency_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


@pytest.mark.parametrize("slice_size", [1, 16])
def test_connected_components_match_brute_force_with_small_slices(spark, slice_size):
    edges = generate_sparse_graph(1) + list(pairwise(range(2000, 2100)))
    components = brute_force.find_reachable_vertices(
        edges + [(dst, src) for src, dst in edges]
    )
    actual_df = connected_components(make_df(spark, "graph_edges", edges), slice_size)
    assert collect_sorted_rows(actual_df) == sorted(
        (v, min(members), len(members)) for v, members in components.items()
    )


@pytest.mark.parametrize("slice_size", [1, 1000])
def test_rank_traps_match_brute_force(spark, slice_size):
    edges = generate_sparse_graph(2)
    reachable = brute_force.find_reachable_vertices(edges)
    expected = [
        (
            v,
            min(members),
            len(members),
            len({s for s, d in edges if d in members} - members),
        )
        for v, members in reachable.items()
        if len(members) > 1 and all(v in reachable[other] for other in members)
    ]
    assert len(expected) > 10
    actual_df = traps.find_rank_traps(make_df(spark, "graph_edges", edges), slice_size)
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_dead_end_layers_match_longest_path_lengths(spark):
    edges = generate_sparse_graph(3)
    edges = [(src, dst) for src, dst in edges if src < dst] + generate_sparse_graph(4)[
        :40
    ]
    reachable = brute_force.find_reachable_vertices(edges)
    cycle_vertices = {src for src, dst in edges if src != dst and src in reachable[dst]}

    @cache
    def compute_layer(vertex: int) -> int:
        return 1 + max(
            (compute_layer(dst) for src, dst in edges if src == vertex != dst),
            default=0,
        )

    expected = sorted(
        (v, compute_layer(v)) for v in reachable if not reachable[v] & cycle_vertices
    )
    assert (
        collect_sorted_rows(
            dead_ends.compute_dead_end_layers(make_df(spark, "graph_edges", edges))
        )
        == expected
    )


def test_dead_end_layers_converge_in_few_iterations_on_long_chain(spark):
    chain_df = make_df(
        spark, "graph_edges", [*pairwise(range(500)), (100, 300), (-1, -2), (-2, -1)]
    )
    with patch.object(dead_ends, "measure", wraps=dead_ends.measure) as measure_spy:
        assert collect_sorted_rows(dead_ends.compute_dead_end_layers(chain_df)) == [
            (v, 500 - v) for v in range(500)
        ]
    assert measure_spy.call_count < 25


def test_rank_trap_detection_converges_in_few_iterations_on_long_cycle(spark):
    cycle_df = make_df(spark, "graph_edges", [*pairwise(range(300)), (299, 100)])
    with patch.object(traps, "measure", wraps=traps.measure) as measure_spy:
        assert collect_sorted_rows(traps.find_rank_traps(cycle_df)) == [
            (v, 100, 200, 1) for v in range(100, 300)
        ]
    assert measure_spy.call_count < 40
