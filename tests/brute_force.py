"""Brute-force reference implementations that follow the algorithms' definitions directly."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig


def is_anchor(window: bytes, modulus: int) -> bool:
    signed_bytes = [byte - 256 if byte > 127 else byte for byte in window]
    fingerprint = sum(
        byte * 257**exponent for exponent, byte in enumerate(reversed(signed_bytes))
    )
    return fingerprint % modulus & (modulus - 1) == 0


def chunks(content: bytes, chunking: ChunkingConfig = DEFAULT_CHUNKING) -> list[bytes]:
    result = []
    while content:
        sizes = range(chunking.min_size, min(chunking.max_size, len(content)))
        windows = ((n, content[n - chunking.min_size : n]) for n in sizes)
        size = next(
            (n for n, w in windows if is_anchor(w, chunking.modulus)), chunking.max_size
        )
        result.append(content[:size])
        content = content[size:]
    return result


def _build_transition_matrix(
    edges: list[tuple[int, int]],
) -> tuple[list[int], np.ndarray]:
    """Return the vertex IDs and the dense transition matrix, with zero rows for dangling vertices."""
    ids = sorted({endpoint for edge in edges for endpoint in edge})
    vertex_index = {vertex: i for i, vertex in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for (src, dst), n in Counter(edges).items():
        matrix[vertex_index[src], vertex_index[dst]] = n * (src != dst)
    return ids, matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def pagerank(
    edges: list[tuple[int, int]], alpha: float = 0.15, iterations: int = 5
) -> dict:
    ids, matrix = _build_transition_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1 / len(ids)
    ranks = np.full(len(ids), 1 / len(ids))
    for _ in range(iterations):
        ranks = alpha / len(ids) + (1 - alpha) * ranks @ matrix
    return dict(zip(ids, ranks))


def personalised_pagerank(edges: list[tuple[int, int]], origins: set[int]) -> dict:
    """Return the exact stationary score of each (origin, vertex) with restart probability 0.15."""
    ids, matrix = _build_transition_matrix(edges)
    origin_indices = [i for i, vertex in enumerate(ids) if vertex in origins]
    identity = np.eye(len(ids))
    visits = np.linalg.solve(identity - 0.85 * matrix.T, identity[:, origin_indices]).T
    return {
        (ids[origin_index], vertex): score
        for origin_index, row in zip(origin_indices, visits)
        for vertex, score in zip(ids, row / row.sum())
    }


def find_reachable_vertices(
    edges: list[tuple[int, int]], steps: float = float("inf")
) -> dict[int, set[int]]:
    """Map each vertex to the vertices reachable within ``steps`` hops, including itself."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    reachable = {}
    for vertex in {endpoint for edge in edges for endpoint in edge}:
        visited, frontier, depth = {vertex}, {vertex}, 0
        while frontier and depth < steps:
            frontier = set().union(*(adjacency[v] for v in frontier)) - visited
            visited |= frontier
            depth += 1
        reachable[vertex] = visited
    return reachable
