"""Find dead ends: vertices from which every path ends at a dangling vertex."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ranksieve.operators.graph.edges import IS_EDGE
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure, scratch


def _initial_state(pairs: DataFrame) -> DataFrame:
    """Build the initial per-vertex state for peeling (iteratively removing dangling vertices).

    ``n_open`` counts a vertex's unpeeled targets. ``open_xor`` is the XOR of their ids, which
    equals the target's id once only one remains. ``layer`` is a lower bound until ``n_open`` is 0.
    A vertex with one unpeeled target depends on the vertex ``awaited``, ``hops`` links downstream.
    """
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS id", "dst")
    return (
        endpoints.groupBy("id")
        .agg(
            expr("count_if(id != dst) AS n_open"),
            expr("bit_xor(if(id != dst, dst, 0)) AS open_xor"),
        )
        .selectExpr(
            "*",
            "1L AS layer",
            "if(n_open = 1, open_xor, NULL) AS awaited",
            "1L AS hops",
        )
        .withColumn("just_peeled", expr("n_open = 0"))
    )


def _peel_step(reverse: LinkGraph, state: DataFrame) -> DataFrame:
    """Update the sources of newly peeled vertices and advance along chains by pointer jumping."""
    peeled_targets = (
        reverse.send(state.filter("just_peeled").select("id", "layer"))
        .groupBy(col("dst").alias("id"))
        .agg(
            expr(
                "struct(count(*) AS n, bit_xor(src) AS ids, max(layer) AS layer) AS closed"
            )
        )
    )
    chain_state = state.filter("n_open <= 1").selectExpr(
        "id AS awaited", "struct(n_open, layer, awaited, hops) AS ahead"
    )
    joined = lookup_join(
        state.filter("n_open > 0"), chain_state, "awaited", "left", spread=["id"]
    )
    # Cap distances, which double indefinitely in a cycle. No valid one exceeds the vertex count.
    max_distance = reverse.n_vertices
    updated_state = (
        joined.join(peeled_targets, "id", "left")
        .selectExpr(
            "id",
            "if(ahead.n_open = 0, 0, n_open - coalesce(closed.n, 0)) AS n_open",
            "open_xor ^ coalesce(closed.ids, 0) AS open_xor",
            f"least(greatest(layer, closed.layer + 1, ahead.layer + hops), {max_distance}) AS layer",
            "coalesce(ahead.awaited, awaited) AS awaited",
            f"least(hops + coalesce(ahead.hops, 0), {max_distance}) AS hops",
        )
        .withColumn(
            "awaited", expr("if(n_open = 1, coalesce(awaited, open_xor), NULL)")
        )
        .withColumn("just_peeled", expr("n_open = 0"))
    )
    # Retain a peeled vertex in the state only while an unpeeled vertex still depends on it.
    awaited_ids = state.filter("n_open = 1").selectExpr("awaited AS id").distinct()
    retained_state = state.filter("n_open = 0").join(awaited_ids, "id", "left_semi")
    return updated_state.unionByName(
        retained_state.withColumn("just_peeled", lit(False))
    )


def compute_dead_end_layers(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``layer`` of every vertex that cannot reach a cycle.

    Layer 1 contains the dangling vertices; each later layer links only to earlier ones. The links
    are shuffled once. Chains are traversed by pointer jumping, so the number of iterations grows
    only logarithmically with their length.
    """
    with scratch(edges.sparkSession) as keep:
        pairs = materialize(edges.filter(IS_EDGE).select("src", "dst").distinct())
        with LinkGraph.from_edges(pairs.toDF("dst", "src")) as reverse:
            state, peeled = _initial_state(pairs), []
            while True:
                state, metrics = measure(
                    state, materialize, n_peeled="count_if(just_peeled)"
                )
                peeled.append(
                    state.filter("just_peeled").selectExpr("id", "int(layer) AS layer")
                )
                if not metrics["n_peeled"]:
                    return keep(reduce(DataFrame.union, peeled))
                state = _peel_step(reverse, state)
