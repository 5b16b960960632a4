"""Helpers for combining edges map-side, within each partition, before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate limit on the edges a task buffers in memory, regardless of partition size.
EDGES_PER_SLICE = 1_000_000


def _iter_slices(
    batches: Iterator[pa.RecordBatch], slice_size: int
) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, slice_size):
            buffer.append(batch.slice(offset, slice_size))
            n_buffered_rows += buffer[-1].num_rows
            if n_buffered_rows >= slice_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_slices(
    edges: DataFrame,
    combine: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    slice_size: int,
) -> DataFrame:
    """Apply ``combine`` to bounded slices of each partition, without a shuffle.

    Sorting ensures that a task retried after executor loss produces identical slices.
    """
    sorted_edges = edges.sortWithinPartitions("src", "dst")
    return sorted_edges.mapInArrow(
        lambda batches: map(combine, _iter_slices(batches, slice_size)), schema
    )


def encode_vertex_ids(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a slice, returning its distinct ids and the ``src`` and ``dst`` indices."""
    encoded_ids = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    src, dst = np.split(encoded_ids.indices.to_numpy(), 2)
    return encoded_ids.dictionary, src, dst
