"""Detection of rank traps: strongly connected components (SCCs) with no outgoing links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ranksieve.operators.graph.edges import (
    IS_LINK,
    join_vertex_attributes,
    sum_by_vertex,
)
from ranksieve.operators.graph.slices import (
    EDGES_PER_SLICE,
    map_slices,
    encode_vertex_ids,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, measure, scratch

# A task iterates over a slice until the labels converge or it has visited this many links.
_LINK_VISITS_PER_SLICE = 20_000_000


def _prune_links(links: DataFrame, n_links: int, stop_threshold: int) -> DataFrame:
    """Drop the out-links of vertices that link to a dangling vertex.

    Repeats while each pass halves the graph and more than ``stop_threshold`` links remain. Such
    vertices cannot be in a trap, and a few passes usually eliminate nearly all of a web graph.
    """
    while True:
        sources = links.selectExpr("src AS dst").distinct()
        to_prune = (
            lookup_join(links, sources, "dst", "left_anti").select("src").distinct()
        )
        remaining = lookup_join(links, materialize(to_prune), "src", "left_anti")
        links, metrics = measure(
            remaining.hint("rebalance"), materialize, n_links="count(*)"
        )
        if not stop_threshold < metrics["n_links"] < n_links / 2:
            return links
        n_links = metrics["n_links"]


def _propagate_labels_in_slice(messages: pa.Table) -> pa.RecordBatch:
    """Propagate each link's ``label`` through the slice and return the minimum per vertex."""
    ids, src, dst = encode_vertex_ids(messages)
    order = pc.array_sort_indices(
        messages["label"], null_placement="at_start"
    ).to_numpy()
    min_label_idx = np.full(len(ids), len(order))
    np.minimum.at(min_label_idx, dst[order], np.arange(len(order)))
    for _ in range(_LINK_VISITS_PER_SLICE // len(order)):
        active_links = np.flatnonzero(min_label_idx[src] < min_label_idx[dst])
        if not len(active_links):
            break
        np.minimum.at(
            min_label_idx, dst[active_links], min_label_idx[src[active_links]]
        )
    reached = np.flatnonzero(min_label_idx < len(order))
    labels = messages["label"].combine_chunks().take(order[min_label_idx[reached]])
    return pa.record_batch({"id": ids.take(reached), "label": labels})


def _propagate_min_labels(
    links: DataFrame, labels: DataFrame, slice_size: int
) -> DataFrame:
    """Assign each vertex the minimum ``label`` that reaches it, with nulls ordered first.

    A label is the id of an upstream vertex, so it also serves as a shortcut edge from that vertex.
    Shortcuts let long chains converge in a logarithmic number of iterations.
    """
    while True:
        shortcuts = labels.filter("label != id").selectExpr("label AS src", "id AS dst")
        messages = lookup_join(
            links.union(shortcuts), labels.toDF("src", "label"), "src"
        )
        propagated = map_slices(
            messages, _propagate_labels_in_slice, "id BIGINT, label BIGINT", slice_size
        )
        min_labels = (
            labels.withColumn("held", col("label"))
            .unionByName(propagated, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                expr("if(count(label) = count(*), min(label), NULL) AS label"),
                F.max("held").alias("held"),
            )
        )
        min_labels, metrics = measure(
            min_labels, materialize, n_changed="count_if(NOT label <=> held)"
        )
        labels = min_labels.drop("held")
        if not metrics["n_changed"]:
            return labels


def _find_candidate_sccs(links: DataFrame, slice_size: int) -> DataFrame:
    """Return ``id`` and ``root`` for a set of SCCs that includes every trap.

    In a trap, the minimum vertex reachable from any member is the trap's own minimum, its root.
    So label each vertex with its minimum reachable vertex, drop those that reach a dangling
    vertex, and keep those that are also reachable from their label.
    """
    # xxhash64 is one-to-one on 64-bit integers. Hashing randomises the id order, so the shortcuts
    # stay effective however a chain is numbered.
    forward = links.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    backward = forward.selectExpr("dst AS src", "src AS dst")
    initial_labels = sum_by_vertex(forward, n_out=("1", "0")).selectExpr(
        "id", "if(n_out > 0, id, NULL) AS label"
    )
    roots = _propagate_min_labels(
        backward, materialize(initial_labels), slice_size
    ).dropna()

    internal_links = (
        join_vertex_attributes(forward, roots)
        .filter("src_label = dst_label")
        .select("src", "dst")
    )
    forward_labels = _propagate_min_labels(
        materialize(internal_links), roots.selectExpr("id", "id AS label"), slice_size
    )
    members = roots.join(forward_labels, ["id", "label"]).toDF("hashed", "root")
    id_mapping = links.selectExpr("src AS id", "xxhash64(src) AS hashed").distinct()
    return materialize(id_mapping.join(members, "hashed").drop("hashed"))


def find_rank_traps(edges: DataFrame, slice_size: int = EDGES_PER_SLICE) -> DataFrame:
    """Return each vertex in a trap, with the trap's minimum id, size and number of feeders.

    A feeder is an outside vertex that links into the trap. A trap has at least two vertices.
    Ids must be 64-bit integers.
    """
    distinct_links = edges.filter(IS_LINK).select("src", "dst").distinct()
    with scratch(edges.sparkSession) as materialize_result:
        links, metrics = measure(distinct_links, materialize, n_links="count(*)")
        sccs = _find_candidate_sccs(
            _prune_links(links, metrics["n_links"], slice_size), slice_size
        )
        incident_links = materialize_result(
            join_vertex_attributes(links, sccs, "left")
            .filter("src_root IS NOT NULL OR dst_root IS NOT NULL")
            .selectExpr("src AS id", "src_root", "dst_root")
            .distinct()
        )
    roles = incident_links.selectExpr(
        "id",
        """inline(if(src_root = dst_root,
                     array(struct(src_root AS root, 'member' AS role)),
                     array(struct(src_root AS root, 'leak' AS role),
                           struct(dst_root AS root, 'feeder' AS role))))""",
    ).filter("root IS NOT NULL")
    traps = (
        roles.groupBy("root")
        .agg(
            expr("min(id) FILTER (WHERE role = 'member') AS trap_id"),
            expr("count_if(role = 'member') AS trap_size"),
            expr("count_if(role = 'feeder') AS n_feeders"),
            expr("count_if(role = 'leak') AS n_leaks"),
        )
        .filter("n_leaks = 0")
    )
    return lookup_join(roles.filter("role = 'member'"), traps, "root").select(
        "id", "trap_id", "trap_size", "n_feeders"
    )
