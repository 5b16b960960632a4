"""Suffix arrays of integer sequences."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    Uses prefix doubling, re-sorting only the suffixes whose ranks are still tied.
    """
    n = len(symbols)
    order = np.arange(n)
    tied = np.arange(n)
    keys = symbols
    rank = np.zeros(n + 1, np.int64)
    ranks_by_level = []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied[key_order]], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            rank[order[tied]] * (n + 1) + rank[order[tied] + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.astype(np.int32))

    # Equal ranks at level k mean 2**k equal symbols, so each LCP can be computed bit by bit.
    indices = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]]) + 1
    prev_pos = order[indices - 1]
    curr_pos = order[indices]
    for level in reversed(range(len(ranks_by_level))):
        step = (ranks_by_level[level][prev_pos] == ranks_by_level[level][curr_pos]) * (
            1 << level
        )
        prev_pos = prev_pos + step
        curr_pos = curr_pos + step
    lcp = np.zeros(n, np.int64)
    lcp[indices] = curr_pos - order[indices]
    return order, lcp
