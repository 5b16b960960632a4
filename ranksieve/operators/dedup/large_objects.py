"""Parallel chunking of multi-row objects, with the same boundaries as a sequential pass.

Each boundary depends on the previous one, and in a long run of identical bytes that dependency
persists indefinitely, so a task cannot infer its start offset locally. Instead:

1. The bytes are regrouped into fixed-length *segments*. A segment owns the chunks that start in
   it and overlaps the next segment by ``max_size`` bytes.
2. A segment's first chunk has only ``max_size`` possible start offsets. For each one, a task
   computes where the next segment's first chunk would start: the segment's *transition table*.
3. Transition tables compose, so a tree of small groups resolves every segment's entry offset.
4. All segments are chunked in parallel, each from its entry offset.

Full segments are not shuffled to join with their entry offsets. In non-repetitive data, all entry
offsets quickly converge on one boundary, the *sync point*. Data after it is chunked and hashed in
step 2, and only the *head* before it, a few chunks long, is deferred to step 4.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import astuple
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ranksieve.functions.portions import split_batches_by_size
from ranksieve.functions.rolling_hash import (
    anchor_flags,
    find_sync_point,
    chunk_ends,
    boundary_crossings,
)
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig
from ranksieve.operators.dedup.segments import (
    Segments,
    compute_block_layout,
    build_segments_from_blocks,
)
from ranksieve.workspace import materialize

# Segment length as a multiple of ``max_size``. The transition table is about 5% of that size.
CHUNKS_PER_SEGMENT = 256

# Transition tables per group in the tree. With default chunking, three levels cover 4 TiB.
FAN_IN = 256

# Cap on bytes per segment and entries per group. Lowers both values above for large chunks.
MAX_ROW_LENGTH = 4 << 20

_TABLE = "exits ARRAY<INT>, counts ARRAY<BIGINT>"
_CUT = "borders ARRAY<BIGINT>, pieces ARRAY<BINARY>"


def _max_chunks_per_row(chunking: ChunkingConfig) -> int:
    return max(MAX_ROW_LENGTH // chunking.max_size, 2)


def segment_length(chunking: ChunkingConfig, n_chunks: int | None = None) -> int:
    """Return the stride in bytes between the starts of consecutive segments."""
    return (
        min(n_chunks or CHUNKS_PER_SEGMENT, _max_chunks_per_row(chunking))
        * chunking.max_size
    )


def _with_transition_tables(
    segments: pa.RecordBatch, tables: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    exits = pa.array([exit_offsets for exit_offsets, _ in tables], pa.list_(pa.int32()))
    counts = pa.array(
        [n_chunks.astype(np.int64) for _, n_chunks in tables], pa.list_(pa.int64())
    )
    metadata = segments.drop_columns("data")
    return metadata.append_column("exits", exits).append_column("counts", counts)


def _build_transition_table(
    flags: bytearray, length: int, min_size: int, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a segment's transition table. It is empty for the last, which has no successor."""
    if len(flags) - 1 <= length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return boundary_crossings(flags, length, min_size, max_size)


def _find_segment_boundaries(
    flags: bytearray, entry: int, length: int, min_size: int, max_size: int
) -> list[int]:
    """Return the boundaries of the chunks that start within the segment, from ``entry`` onward."""
    boundaries = [entry, *chunk_ends(flags, entry, len(flags) - 1, min_size, max_size)]
    return boundaries[: bisect_left(boundaries, length) + 1]


def _build_chunk_array(
    data: bytes, boundaries: list[int], kind: pa.DataType
) -> pa.Array:
    """Pack a segment's chunks into one Arrow array.

    Small chunks take six times their size in memory when held as Python objects.
    """
    return pa.array([data[start:stop] for start, stop in pairwise(boundaries)], kind)


def _to_list_array(arrays: list[pa.Array]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
    )


def _prechunk_batches(
    params: tuple[int, ...], length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's transition table, ``head``, and the ``ends`` and ``pieces`` after it."""
    min_size, modulus, max_size = params
    for batch in split_batches_by_size(batches, "data"):
        tables, heads, ends, chunks = [], [], [], []
        for data, segment_no in zip(
            batch["data"].to_pylist(), batch["segment_no"].to_pylist()
        ):
            flags = anchor_flags(np.frombuffer(data, np.int8), min_size, modulus)
            sync_point = (
                find_sync_point(flags, length, min_size, max_size) if segment_no else 0
            )
            sync_point = len(data) if sync_point is None else sync_point
            boundaries = _find_segment_boundaries(
                flags, sync_point, length, min_size, max_size
            )
            tables.append(_build_transition_table(flags, length, min_size, max_size))
            heads.append(data[:sync_point])
            ends.append(pa.array(boundaries[1:], pa.int64()))
            chunks.append(_build_chunk_array(data, boundaries, batch["data"].type))
        yield (
            _with_transition_tables(batch, tables)
            .append_column("head", pa.array(heads, batch["data"].type))
            .append_column("ends", _to_list_array(ends))
            .append_column("pieces", _to_list_array(chunks))
        )


def _transition_sql(state: str) -> str:
    """Return SQL for the entry offset and chunk number after applying group member ``m``."""
    entry, seq = f"{state}.entry", f"{state}.seq"
    return (
        f"struct(get(m.exits, {entry}) AS entry, {seq} + get(m.counts, {entry}) AS seq)"
    )


def _resolve_entry_offsets(
    tables: DataFrame, key: str, max_tables: int, fan_in: int
) -> DataFrame:
    """Resolve the ``entry`` offset and the first chunk's ``seq`` for each transition table."""
    groups = tables.groupBy(key, expr(f"segment_no div {fan_in} AS group_no")).agg(
        expr("sort_array(collect_list(struct(segment_no, exits, counts))) AS members")
    )
    if max_tables <= fan_in:
        resolved = groups.selectExpr("*", "0 AS entry", "0L AS seq")
    else:
        groups = materialize(groups)
        transition = _transition_sql("s")
        compose_sql = f"""
            transform(members[0].exits, (unused, i) ->
                aggregate(members, struct(i AS entry, 0L AS seq), (s, m) -> {transition}))"""
        composed = groups.selectExpr(
            key, "group_no", f"{compose_sql} AS ends"
        ).selectExpr(
            key, "group_no AS segment_no", "ends.entry AS exits", "ends.seq AS counts"
        )
        parents = _resolve_entry_offsets(
            composed, key, math.ceil(max_tables / fan_in), fan_in
        )
        resolved = groups.join(
            parents.withColumnRenamed("segment_no", "group_no"), [key, "group_no"]
        )

    transition = _transition_sql("element_at(so_far, -1)")
    states = f"""
        aggregate(slice(members, 1, size(members) - 1), array(struct(entry, seq)),
                  (so_far, m) -> concat(so_far, array({transition})))"""
    return resolved.selectExpr(
        key, "group_no", f"posexplode({states}) AS (i, state)"
    ).selectExpr(
        key, f"group_no * {fan_in} + i AS segment_no", "state.entry", "state.seq"
    )


def _chunk_batches(
    params: tuple[int, ...], length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_size, modulus, max_size = params
    for batch in split_batches_by_size(batches, "data"):
        boundary_arrays, chunks = [], []
        for data, entry in zip(batch["data"].to_pylist(), batch["entry"].to_pylist()):
            flags = anchor_flags(np.frombuffer(data, np.int8), min_size, modulus)
            boundaries = _find_segment_boundaries(
                flags, entry, length, min_size, max_size
            )
            boundary_arrays.append(pa.array(boundaries, pa.int64()))
            chunks.append(_build_chunk_array(data, boundaries, batch["data"].type))
        yield (
            batch.drop_columns(["data", "entry"])
            .append_column("borders", _to_list_array(boundary_arrays))
            .append_column("pieces", _to_list_array(chunks))
        )


def chunk_segments(
    segments: Segments,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    fan_in: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Chunk the segments and return the contents and cuts of a ``ChunkedBatch``.

    Segments must overlap by ``max_size`` bytes, and only their heads are shuffled. Each segment
    becomes one part of its object's recipe, starting at ``first_seq``.
    """
    segments_df = segments.rows
    key = segments.key
    length = segments.length
    key_schema = (
        f"{key} {segments_df.schema[key].dataType.simpleString()}, segment_no BIGINT"
    )
    hashes = "transform(pieces, piece -> md5(piece))"
    prechunked = segments_df.mapInArrow(
        partial(_prechunk_batches, astuple(chunking), length),
        f"{key_schema}, {_TABLE}, head BINARY, ends ARRAY<BIGINT>, pieces ARRAY<BINARY>",
    ).selectExpr("* EXCEPT (pieces)", f"{hashes} AS recipe")
    if segments.most > 1:
        prechunked = materialize(prechunked)

    chunked = prechunked.filter("segment_no = 0").selectExpr(
        key, "segment_no", "0L AS seq", "recipe", "array_prepend(ends, 0L) AS borders"
    )
    if segments.most > 1:
        tables = prechunked.filter("segment_no > 0 OR size(exits) > 0")
        fan_in = min(fan_in or FAN_IN, _max_chunks_per_row(chunking))
        entry_offsets = _resolve_entry_offsets(tables, key, segments.most, fan_in)
        chunked = chunked.unionByName(
            prechunked.filter("segment_no > 0")
            .join(entry_offsets, [key, "segment_no"])
            .selectExpr(
                key, "segment_no", "seq", "recipe", "ends", "head AS data", "entry"
            )
            .mapInArrow(
                partial(_chunk_batches, astuple(chunking), length),
                f"{key_schema}, seq BIGINT, recipe ARRAY<STRING>, ends ARRAY<BIGINT>, {_CUT}",
            )
            .selectExpr(
                *(key, "segment_no", "seq"),
                *(
                    f"concat({hashes}, recipe) AS recipe",
                    "concat(borders, ends) AS borders",
                ),
            )
        )

    source = f"struct({key}, segment_no) AS source"
    parts = chunked.filter("segment_no = 0 OR size(recipe) > 0").selectExpr(
        *(key, source, "seq AS first_seq", "recipe", "borders"),
        "element_at(borders, -1) - borders[0] AS n_bytes",
    )
    return segments_df.selectExpr(source, "data AS content"), parts


def chunk_blocks(
    blocks: DataFrame,
    key: str,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    *,
    chunks_per_segment: int = CHUNKS_PER_SEGMENT,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Chunk objects that are given as rows of ``key``, ``block_no`` and ``block_data``.

    Blocks are concatenated in ``block_no`` order; gaps are allowed and duplicate rows are ignored.
    Returns each chunk's ``seq`` and ``byte_offset`` in the whole object, its size and its hash.
    """
    length = segment_length(chunking, chunks_per_segment)
    segments = build_segments_from_blocks(
        blocks, compute_block_layout(blocks, key), key, length, chunking.max_size
    )
    _, parts = chunk_segments(segments, chunking, fan_in)
    chunks = f"""
        transform(recipe, (chunk_hash, i) -> named_struct(
            'seq', first_seq + i, 'byte_offset', source.segment_no * {length} + borders[i],
            'chunk_size', int(borders[i + 1] - borders[i]), 'chunk_hash', chunk_hash))"""
    return materialize(parts).selectExpr(key, f"inline({chunks})")
