"""Connected components by randomised contraction.

In each iteration, every vertex merges into the vertex with the lowest random priority that it is
known to be connected to. This eliminates a constant fraction of the vertices, so even a long chain
takes a logarithmic number of iterations. Each task first merges its local edges, like a map-side
combine before a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, row_number

from ranksieve.operators.graph.edges import IS_EDGE
from ranksieve.operators.graph.slices import (
    EDGES_PER_SLICE,
    map_slices,
    encode_vertex_ids,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure, scratch


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components of each ``src`` and ``dst`` pair and return the updated roots.

    ``roots`` maps each vertex to the smallest vertex in its component.
    """
    roots, src, dst = roots.copy(), roots[src], roots[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each vertex to the lowest-priority vertex connected to it within the slice."""
    ids, src, dst = encode_vertex_ids(edges)
    priority = np.empty(len(ids), np.int64)
    priority[src], priority[dst] = edges["src_priority"], edges["dst_priority"]
    priority_order = np.argsort(priority)
    positions = np.argsort(priority_order)
    roots = union_components(np.arange(len(positions)), positions[src], positions[dst])
    leader = priority_order[roots[positions]]
    return pa.record_batch(
        {"id": ids, "leader": ids.take(leader), "priority": priority[leader]}
    )


def _contract_graph(
    edges: DataFrame, seed: int, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return each vertex's ``parent`` and the edges between parents."""
    id_type = edges.schema["src"].dataType.simpleString()
    edges_with_priority = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_priority",
        f"xxhash64({seed}, dst) AS dst_priority",
    )
    schema = f"id {id_type}, leader {id_type}, priority BIGINT"
    candidates = map_slices(edges_with_priority, _find_local_roots, schema, slice_size)
    # Window skew is bounded: even a hub has only one candidate parent per slice.
    priority_window = Window.partitionBy("id").orderBy("priority", "leader")
    ranked_candidates = materialize(
        candidates.select(
            "id",
            "leader",
            first("leader").over(priority_window).alias("parent"),
            (row_number().over(priority_window) == 1).alias("is_best"),
        )
    )
    parents = ranked_candidates.filter("is_best").select("id", "parent")
    leader_edges = ranked_candidates.selectExpr(
        "leader AS id", "parent AS src"
    ).distinct()
    remaining = lookup_join(leader_edges, parents, "id").filter("src != parent")
    return parents, remaining.selectExpr("src", "parent AS dst").distinct()


def label_components(edges: DataFrame, slice_size: int = EDGES_PER_SLICE) -> DataFrame:
    """Return each vertex's ``id`` and component ``label``. Ids may be numbers or strings."""
    levels = []
    remaining = edges.filter(IS_EDGE)
    n_remaining = None
    with scratch(edges.sparkSession) as keep:
        while n_remaining != 0:
            parents, remaining = _contract_graph(remaining, len(levels), slice_size)
            levels.append(parents)
            remaining, metrics = measure(remaining, materialize, n_edges="count(*)")
            n_remaining = metrics["n_edges"]
            # Coalesce as the graph shrinks so slices stay full and fewer iterations are needed.
            remaining = remaining.coalesce(n_remaining // slice_size + 1)

        labels = levels.pop().toDF("id", "label")
        for parents in reversed(levels):
            parent_labels = materialize(labels.toDF("parent", "label"))
            joined = lookup_join(parents, parent_labels, "parent", "left")
            labels = joined.selectExpr("id", "coalesce(label, parent) AS label")
        return keep(labels)


def connected_components(
    edges: DataFrame, slice_size: int = EDGES_PER_SLICE
) -> DataFrame:
    """Return the smallest id and the size of each vertex's weakly connected component."""
    labels = label_components(edges, slice_size)
    components = labels.groupBy("label").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label").drop("label")
