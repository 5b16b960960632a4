"""In-memory Jaccard similarity join between two collections of sets, run within one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranksieve.llm.texts import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    slices_by_weight,
)

# Elements that occur in more than one in this many targets are counted by matrix multiplication.
_COMMON_ONE_IN = 32

_MATRIX_CELLS = 1 << 23
_STRIP_CELLS = 1 << 20


def similar_pairs(
    probes: pa.ListArray, targets: pa.ListArray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and target indices with Jaccard similarity of at least ``percent``.

    Intersection sizes are exact. The most frequent elements are counted with a dense matrix of
    bounded size, and the rest with an inverted index from element to targets.
    """
    probe_sizes, target_sizes = (
        np.array(x.value_lengths(), np.int64) for x in (probes, targets)
    )
    encoded = probes.flatten().dictionary_encode()
    n_targets = len(targets)
    probe_codes = encoded.indices.to_numpy()
    probe_offsets = lengths_to_offsets(probe_sizes)
    target_codes = (
        pc.index_in(targets.flatten(), encoded.dictionary).fill_null(-1).to_numpy()
    )
    target_ids = np.arange(n_targets, dtype=np.int32).repeat(target_sizes)[
        target_codes >= 0
    ]
    target_codes = target_codes[target_codes >= 0]

    n_postings = np.bincount(target_codes, minlength=len(encoded.dictionary))
    frequent = np.flatnonzero(n_postings > 1 + n_targets // _COMMON_ONE_IN)
    frequent = frequent[
        np.argsort(-n_postings[frequent])[: _MATRIX_CELLS // max(n_targets, 1)]
    ]
    # Map all other elements to an extra all-zero row of the matrix.
    code_to_row = np.full(len(n_postings), len(frequent), np.int32)
    code_to_row[frequent], n_postings[frequent] = np.arange(len(frequent)), 0
    target_matrix = np.zeros((len(frequent) + 1, n_targets), np.float32)
    is_sparse = code_to_row[target_codes] == len(frequent)
    target_matrix[code_to_row[target_codes], target_ids] = ~is_sparse
    postings = target_ids[is_sparse][np.argsort(target_codes[is_sparse])]
    list_starts = lengths_to_offsets(n_postings)

    hits_per_probe = reduce_segments(np.add, n_postings[probe_codes], probe_offsets)
    for rows in slices_by_weight(
        hits_per_probe + sum(target_matrix.shape), _STRIP_CELLS
    ):
        offsets = probe_offsets[rows.start : rows.stop + 1]
        codes = probe_codes[offsets[0] : offsets[-1]]
        probe_ids = segment_ids(offsets)
        probe_matrix = np.zeros((len(offsets) - 1, len(target_matrix)), np.float32)
        probe_matrix[probe_ids, code_to_row[codes]] = 1
        overlaps = (probe_matrix @ target_matrix).astype(np.int64)
        hit_ids = postings[concat_ranges(list_starts[codes], n_postings[codes])]
        np.add.at(
            overlaps.ravel(),
            probe_ids.repeat(n_postings[codes]) * n_targets + hit_ids,
            1,
        )
        overlaps *= 100 + percent
        overlaps -= percent * target_sizes
        probe_idx, target_idx = np.nonzero(
            overlaps >= percent * probe_sizes[rows, None]
        )
        yield probe_idx + rows.start, target_idx
