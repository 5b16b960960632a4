"""Tests for the correctness and shuffle size of block-matrix PageRank."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from random import Random

import pytest

from ranksieve.operators.graph.pagerank import (
    compute_mass_by_iteration,
    pagerank,
    pagerank_until_converged,
)
from tests import brute_force
from tests.helpers import make_df
from tests.plan_guard import recorded_shuffles

N_VERTICES = 20_000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def generate_skewed_edges() -> list[tuple[int, int]]:
    """Generate edges with duplicates, self-loops, dangling vertices and one dominant source."""
    rng = Random(0)
    uniform_edges = [(rng.randrange(-5, 30), rng.randrange(40)) for _ in range(90)]
    return uniform_edges + [(3, rng.randrange(50)) for _ in range(400)] + [(77, 77)]


def measure_shuffle_bytes_per_vertex(spark, job: Callable) -> float:
    """Return the bytes ``job`` shuffles per vertex, given hashed ids and eight links per vertex."""
    edges = spark.range(8 * N_VERTICES).selectExpr(
        *(
            f"xxhash64(pmod(hash(id, '{column}'), {N_VERTICES})) AS {column}"
            for column in ("src", "dst")
        )
    )
    with recorded_shuffles() as shuffles:
        job(edges)
    return sum(shuffle.n_bytes for shuffle in shuffles) / N_VERTICES


@pytest.mark.parametrize("kind, name", [("BIGINT", int), ("STRING", "é{}".format)])
def test_converges_in_same_iteration_as_dense_reference(spark, kind, name):
    edges, previous_ranks = generate_skewed_edges(), brute_force.pagerank(
        generate_skewed_edges(), iterations=0
    )
    for iteration in count(1):
        ranks = brute_force.pagerank(edges, iterations=iteration)
        if sum(abs(ranks[vertex] - previous_ranks[vertex]) for vertex in ranks) < 0.02:
            break
        previous_ranks = ranks

    edges_df = make_df(
        spark, f"src {kind}, dst {kind}", [tuple(map(name, edge)) for edge in edges]
    )
    rows = pagerank_until_converged(edges_df, 0.02).collect()

    assert {row.n_rounds for row in rows} == {iteration}
    assert {row.id: row.rank for row in rows} == pytest.approx(
        {name(vertex): rank for vertex, rank in ranks.items()}, rel=1e-12
    )


def test_pagerank_until_converged_shuffles_under_eight_bytes_per_link_per_iteration(
    spark,
):
    results = []
    short_run_bytes, long_run_bytes = (
        measure_shuffle_bytes_per_vertex(
            spark,
            lambda edges: results.append(pagerank_until_converged(edges, tolerance)),
        )
        for tolerance in (1, 0.05)
    )
    extra_iterations = results[1].first().n_rounds - results[0].first().n_rounds
    assert 0 < (long_run_bytes - short_run_bytes) / extra_iterations < 64


def test_mass_tracking_shuffles_under_eight_bytes_per_link_per_iteration(spark):
    one_iter_bytes, two_iter_bytes = (
        measure_shuffle_bytes_per_vertex(
            spark, lambda edges: compute_mass_by_iteration(edges, n)
        )
        for n in (1, 2)
    )
    assert 0 < two_iter_bytes - one_iter_bytes < 64


def test_pagerank_shuffles_under_eight_bytes_per_link_per_iteration(spark):
    one_iter_bytes, two_iter_bytes = (
        measure_shuffle_bytes_per_vertex(spark, lambda edges: pagerank(edges, 0.15, n))
        for n in (1, 2)
    )
    assert 0 < two_iter_bytes - one_iter_bytes < 64
