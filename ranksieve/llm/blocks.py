"""Helpers for splitting work into blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ranksieve.operators.ordering import ordered_scan
from ranksieve.workspace import materialize, measure


def split_into_blocks(
    df: DataFrame, order_by: Sequence[str], size_limit: int
) -> list[DataFrame]:
    """Split ``df`` into one or more blocks by cumulative ``size``.

    Excluding its last row, each block's total ``size`` is below ``size_limit``.
    The ``order_by`` columns must uniquely identify each row.
    """
    df, metrics = measure(df, materialize, total="coalesce(sum(size), 0)")
    n_blocks = math.ceil(metrics["total"] / size_limit)
    if n_blocks <= 1:
        return [df]
    with_offsets = materialize(ordered_scan(df, [], order_by, running={"stop": "size"}))
    return [
        with_offsets.filter(f"(stop - size) div {size_limit} = {n}").drop("stop")
        for n in range(n_blocks)
    ]


def group_start_mask(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask marking the first row of each group, for rows sorted by numeric ``keys``."""
    is_first = np.arange(len(rows)) == 0
    for key in keys:
        values = rows[key].to_numpy()
        is_first[1:] |= values[1:] != values[:-1]
    return is_first


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split. One table may hold many small groups."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        previous_tail = [part[-1:] for part in buffered[-1:]]
        is_group_start = group_start_mask(
            pa.Table.from_batches([*previous_tail, batch]), keys
        )[len(previous_tail) :]
        for last_start in np.flatnonzero(is_group_start)[-1:].tolist():
            if buffered or last_start:
                yield pa.Table.from_batches(
                    [*buffered, batch[:last_start]]
                ).combine_chunks()
            buffered, batch = [], batch[last_start:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
