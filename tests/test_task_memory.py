"""Tests that a Python task's memory overhead stays at a few megabytes for any input batch size."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterator
from dataclasses import astuple
from random import Random

import pyarrow as pa

from ranksieve.functions.portions import MAX_BATCH_BYTES, split_batches_by_size
from ranksieve.operators.dedup import large_objects
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING
from ranksieve.sources import file_trees

SEGMENT_LENGTH = large_objects.segment_length(DEFAULT_CHUNKING)
RANDOM_SEGMENT = Random(0).randbytes(SEGMENT_LENGTH + DEFAULT_CHUNKING.max_size)
N_SEGMENTS = 96
MAX_PEAK_BYTES = N_SEGMENTS * SEGMENT_LENGTH // 3


def measure_rows_and_peak_memory(batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
    """Consume the batches and return the row count and peak bytes allocated by Python and Arrow."""
    n_rows = 0
    peak_arrow_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch in batches:
            n_rows += len(batch)
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        return n_rows, tracemalloc.get_traced_memory()[1] + peak_arrow_bytes
    finally:
        tracemalloc.stop()


def test_split_batches_preserves_rows_and_order():
    values = [b"", None, bytes(3 * MAX_BATCH_BYTES), b"a", bytes(MAX_BATCH_BYTES), b"b"]
    batch = pa.record_batch({"data": values})
    parts = [
        part["data"].to_pylist()
        for part in split_batches_by_size([batch[:0], batch], "data")
    ]
    assert parts == [values[:3], values[3:5], values[5:]]


def test_file_writes_and_reads_use_bounded_memory(tmp_path):
    root = tmp_path.as_uri()
    file_names = [f"file-{i}" for i in range(N_SEGMENTS)]
    write_batch = pa.record_batch(
        {"file_path": file_names, "data": [RANDOM_SEGMENT] * N_SEGMENTS}
    )
    read_batch = pa.RecordBatch.from_pylist(
        [{"file_path": name, "n_blocks": 1, "block_no": 0} for name in file_names]
    )
    for task in (
        file_trees._write_files(root, root, iter([write_batch])),
        file_trees._read_segments(
            root, 4 * SEGMENT_LENGTH, 2 * SEGMENT_LENGTH, 0, iter([read_batch])
        ),
    ):
        n_rows, peak_bytes = measure_rows_and_peak_memory(task)
        assert n_rows == N_SEGMENTS
        assert peak_bytes < MAX_PEAK_BYTES


def test_prechunking_segments_uses_bounded_memory():
    batch = pa.record_batch(
        {"segment_no": range(N_SEGMENTS), "data": [RANDOM_SEGMENT] * N_SEGMENTS}
    )
    n_rows, peak_bytes = measure_rows_and_peak_memory(
        large_objects._prechunk_batches(
            astuple(DEFAULT_CHUNKING), SEGMENT_LENGTH, iter([batch])
        )
    )
    assert n_rows == N_SEGMENTS
    assert peak_bytes < MAX_PEAK_BYTES


def test_chunking_zero_filled_segments_from_entry_offsets_uses_bounded_memory():
    batch = pa.record_batch(
        {"entry": range(N_SEGMENTS), "data": [bytes(len(RANDOM_SEGMENT))] * N_SEGMENTS}
    )
    n_rows, peak_bytes = measure_rows_and_peak_memory(
        large_objects._chunk_batches(
            astuple(DEFAULT_CHUNKING), SEGMENT_LENGTH, iter([batch])
        )
    )
    assert n_rows == N_SEGMENTS
    assert peak_bytes < MAX_PEAK_BYTES


def test_transition_table_for_zero_filled_segment_does_not_retain_larger_arrays():
    flags = bytearray([1]) * (len(RANDOM_SEGMENT) + 1)
    table = large_objects._build_transition_table(
        flags, SEGMENT_LENGTH, DEFAULT_CHUNKING.min_size, DEFAULT_CHUNKING.max_size
    )
    assert [(len(array), array.flags.owndata) for array in table] == [
        (DEFAULT_CHUNKING.max_size, True)
    ] * 2
