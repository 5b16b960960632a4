"""Split Arrow batches by size to bound memory usage in Python tasks.

A task makes several copies of its input, and Spark's batches grow with the partition up to tens of
megabytes. Processing smaller batches keeps the copies small at any input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 1 << 20


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield ordered zero-copy slices with at most ``MAX_BATCH_BYTES`` plus one value in ``column``."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (sizes.cumsum() - sizes) // MAX_BATCH_BYTES
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch[start:stop]
