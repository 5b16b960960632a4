"""Vectorised rolling hash and cut point selection for content-defined chunking.

A window's fingerprint is its signed bytes (-128 to 127), read as big-endian digits in base 257 and
reduced by the modulus. The position just after a window is an *anchor* if
``fingerprint & (modulus - 1) == 0``.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

# Base of the fingerprint polynomial. Changing it changes every chunk boundary.
BASE = 257

# Bytes hashed per step: small enough for the working arrays to fit in the CPU cache.
_STRIDE = 1 << 16

# Performance tuning only: these select between equivalent ways to compute ``boundary_crossings``.
_CHUNKS_TO_CONVERGE = 8
_FEW_PATHS_THRESHOLD = 4


def _window_fingerprints(data: np.ndarray, window: int, modulus: int) -> np.ndarray:
    """Compute the fingerprint of every full window of ``data``, indexed by start offset.

    Two adjacent windows combine into a longer one, so doubling reaches any width in a logarithmic
    number of vectorised steps. A power-of-two modulus uses integer overflow instead of division.
    """
    is_power_of_two = modulus & (modulus - 1) == 0
    if is_power_of_two:
        digits = data.astype(np.uint16 if modulus <= 1 << 16 else np.uint32)
    else:
        digits = data.astype(np.int32 if modulus < 1 << 15 else np.int64) % modulus

    def combine(left: np.ndarray, left_width: int, right: np.ndarray, right_width: int):
        combined = (
            left[:-right_width] * pow(BASE, right_width, modulus) + right[left_width:]
        )
        return combined if is_power_of_two else combined % modulus

    fingerprints, width = digits, 1
    for bit in f"{window:b}"[1:]:
        fingerprints = combine(fingerprints, width, fingerprints, width)
        width = 2 * width
        if bit == "1":
            fingerprints = combine(fingerprints, width, digits, 1)
            width = width + 1
    return fingerprints


def anchor_flags(data: np.ndarray, window: int, modulus: int) -> bytearray:
    """Return a flag for each position 0..len(data) in signed bytes: 1 at an anchor, else 0."""
    flags = bytearray(len(data) + 1)
    view = np.frombuffer(flags, np.bool_)
    stride = max(_STRIDE, window)
    for start in range(0, len(data) - window + 1, stride):
        fingerprints = _window_fingerprints(
            data[start : start + stride + window - 1], window, modulus
        )
        view[start + window : start + window + len(fingerprints)] = (
            fingerprints & (modulus - 1) == 0
        )
    return flags


def chunk_ends(
    flags: bytearray, start: int, end: int, min_size: int, max_size: int
) -> list[int]:
    """Return the end offset of each chunk in the content between ``start`` and ``end``."""
    ends = []
    while start < end:
        limit = min(start + max_size, end)
        anchor = flags.find(1, start + min_size, limit)
        start = limit if anchor < 0 else anchor
        ends.append(start)
    return ends


def find_sync_point(
    flags: bytearray, end: int, min_size: int, max_size: int
) -> int | None:
    """Find a cut point before ``end`` shared by all of the first ``max_size`` start offsets, if any.

    An anchor is skipped only if there is a cut less than ``min_size`` before it. That cannot happen
    if the previous anchor is too far back to be that cut, yet close enough to prevent a forced cut.
    """
    anchors = np.flatnonzero(np.frombuffer(flags, np.bool_)[:end])
    gaps, candidates = np.diff(anchors), anchors[1:]
    is_gap_in_range = (min_size <= gaps) & (gaps <= max_size - min_size)
    sync_points = candidates[is_gap_in_range & (candidates >= max_size + min_size)]
    return int(sync_points[0]) if len(sync_points) else None


def _first_cuts_past_boundary(
    flags: bytearray, boundary: int, min_size: int, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each start's first cut at or past ``boundary`` and its chunk count, by pointer jumping."""
    size = len(flags) - 1
    positions = np.arange(size + 1)
    anchor_offsets = np.full(size + 1 + min_size, size)
    np.copyto(
        anchor_offsets[: size + 1], positions, where=np.frombuffer(flags, np.bool_)
    )
    next_anchor = np.minimum.accumulate(anchor_offsets[::-1])[::-1]

    next_cut = np.minimum(next_anchor[min_size:], positions + max_size)
    next_cut[boundary:] = positions[boundary:]
    n_chunks = (positions < boundary).astype(np.int32)
    while next_cut[:max_size].min() < boundary:
        n_chunks += n_chunks.take(next_cut)
        next_cut = next_cut.take(next_cut)
    # Return copies, because views would keep the full-size arrays in memory.
    return next_cut[:max_size].copy(), n_chunks[:max_size].copy()


def boundary_crossings(
    flags: bytearray, boundary: int, min_size: int, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate chunking up to ``boundary`` from each of the first ``max_size`` offsets at once.

    Returns, per start offset, how far the last chunk extends past the boundary and the number of
    chunks. The content must extend at least to the boundary.
    """
    # On high-entropy data, all starts soon converge on the same cuts, which are traced only once.
    probe_end = min(boundary, _CHUNKS_TO_CONVERGE * max_size)
    next_cut, n_chunks = _first_cuts_past_boundary(
        flags[: probe_end + max_size + 1], probe_end, min_size, max_size
    )
    unique_cuts, path_index = np.unique(next_cut, return_inverse=True)
    if len(unique_cuts) > _FEW_PATHS_THRESHOLD:
        next_cut, n_chunks = _first_cuts_past_boundary(
            flags, boundary, min_size, max_size
        )
        return next_cut - boundary, n_chunks

    size = len(flags) - 1
    paths = [
        [cut, *chunk_ends(flags, cut, size, min_size, max_size)]
        for cut in unique_cuts.tolist()
    ]
    n_remaining = np.array([bisect_left(cuts, boundary) for cuts in paths])
    last_cut = np.array([cuts[n] for cuts, n in zip(paths, n_remaining)])
    return last_cut[path_index] - boundary, n_chunks + n_remaining[path_index]
