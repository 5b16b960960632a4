"""Content-defined chunking of a table's ``content`` column.

Scanning left to right, each chunk ends at the first anchor at least ``min_size`` bytes from its
start, after ``max_size`` bytes, or at the end of the content, whichever comes first. Anchors depend
only on the preceding hash window, so an edit shifts few boundaries and the remaining chunks can
still be deduplicated.

Boundary selection is sequential within a value, which no built-in function can express. It is the
only step that runs in Python, on whole Arrow batches and without a shuffle. All other columns pass
through, so select only the required ones first. Rows with null content are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from ranksieve.functions.rolling_hash import anchor_flags, chunk_ends

CHUNKING_PARAMS = ("min_size", "modulus", "max_size")

_PIECES_TYPE = ArrayType(
    StructType()
    .add("byte_offset", "long")
    .add("at_anchor", "boolean")
    .add("data", "binary")
)
_POSITIONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    ``min_size`` is also the hash window size. About one in ``modulus`` positions is an anchor.
    """

    min_size: int = 16
    modulus: int = 512
    max_size: int = 1024

    def __post_init__(self):
        for name, value in zip(CHUNKING_PARAMS, astuple(self)):
            if not isinstance(value, int) or not 0 < value < 1 << 31 or value % 2:
                raise ValueError(
                    f"{name} must be a positive, even 32-bit integer, not {value}"
                )
        if self.max_size < self.min_size:
            raise ValueError(
                f"max_size {self.max_size} is below min_size {self.min_size}"
            )


DEFAULT_CHUNKING = ChunkingConfig()

# Pass instead of a ``ChunkingConfig`` to read the parameters from each row's ``CHUNKING_PARAMS``
# columns. The values must already be valid.
PER_ROW_CHUNKING = None


def as_objects(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Select the ID and a text or binary column as ``content``. Text is cast to raw UTF-8 bytes."""
    return df.select(id_column, col(content_column).cast("binary").alias("content"))


def _flatten_contents(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous signed-byte view of all values, and the offsets that delimit them."""
    _, offsets, data = contents.buffers()
    dtype = np.int64 if pa.types.is_large_binary(contents.type) else np.int32
    bounds = np.frombuffer(offsets, dtype, contents.offset + len(contents) + 1)[
        contents.offset :
    ]
    return (
        np.frombuffer(data or b"", np.int8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _split_into_chunks(
    contents: pa.Array, min_size: int, modulus: int, max_size: int
) -> pa.Array:
    """Split each value into chunks, using new offsets into the same buffer (zero-copy)."""
    data, bounds = _flatten_contents(contents)
    flags = anchor_flags(data, min_size, modulus)
    ends = [
        chunk_ends(flags, *span, min_size, max_size)
        for span in pairwise(bounds.tolist())
    ]
    counts = list(map(len, ends))
    ends = np.fromiter(chain([0], *ends), bounds.dtype)
    fields = {
        "byte_offset": (ends[:-1] - np.repeat(bounds[:-1], counts)).astype(np.int64),
        "at_anchor": np.frombuffer(flags, np.bool_)[ends[1:]],
        "data": pa.Array.from_buffers(
            contents.type, len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]
        ),
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.cumsum([0, *counts]), chunks)


def _chunk_batches(
    fixed: tuple[int, ...] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        if fixed:
            rows_by_params = {fixed: batch}
        else:
            groups = (
                batch.select(CHUNKING_PARAMS).to_pandas().groupby(list(CHUNKING_PARAMS))
            )
            rows_by_params = {
                params: batch.take(rows) for params, rows in groups.indices.items()
            }
        for params, rows in rows_by_params.items():
            chunks = _split_into_chunks(rows["content"], *map(int, params))
            yield rows.append_column("pieces", chunks).drop_columns("content")


def _anchor_batches(
    window_size: int, modulus: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        data, bounds = _flatten_contents(batch["content"])
        flags = np.frombuffer(anchor_flags(data, window_size, modulus), np.bool_)[:-1]
        # Every byte in a run of zeros is an anchor, so cap the positions per output batch.
        for start in range(0, len(flags), _POSITIONS_PER_BATCH):
            anchors = start + np.flatnonzero(
                flags[start : start + _POSITIONS_PER_BATCH]
            )
            row_indices = np.searchsorted(bounds, anchors, side="right") - 1
            positions = anchors - bounds[row_indices]
            has_full_window = positions >= window_size
            anchor_rows, counts = np.unique(
                row_indices[has_full_window], return_counts=True
            )
            lists = pa.ListArray.from_arrays(
                np.r_[0, counts.cumsum()], positions[has_full_window]
            )
            yield batch.drop_columns("content").take(anchor_rows).append_column(
                "positions", lists
            )


def _map_contents(
    objects: DataFrame, func, column_name: str, data_type: DataType
) -> DataFrame:
    """Replace ``content`` with the column that ``func`` appends to each batch."""
    passthrough_fields = [field for field in objects.schema if field.name != "content"]
    schema = StructType([*passthrough_fields, StructField(column_name, data_type)])
    return objects.where("content IS NOT NULL").mapInArrow(func, schema)


def split_contents(objects: DataFrame, chunking: ChunkingConfig | None) -> DataFrame:
    """Replace ``content`` with ``pieces``, an array of chunks with their bytes in ``data``."""
    params = None if chunking is PER_ROW_CHUNKING else astuple(chunking)
    return _map_contents(
        objects, partial(_chunk_batches, params), "pieces", _PIECES_TYPE
    )


def find_anchors(
    objects: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return one row per candidate boundary ``position``, excluding the end of the content."""
    scan = partial(_anchor_batches, chunking.min_size, chunking.modulus)
    anchors = _map_contents(objects, scan, "positions", ArrayType(LongType()))
    return anchors.withColumn("position", explode("positions")).drop("positions")


def fingerprint(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_size`` and ``chunk_hash``, the lower-case hex MD5 of ``chunk_data``.

    Chunks with the same hash are treated as identical. MD5 collisions can be crafted, so do not
    share a store between mutually untrusted parties.
    """
    return chunks.selectExpr(
        "*", "length(chunk_data) AS chunk_size", "md5(chunk_data) AS chunk_hash"
    )


def chunk(
    objects: DataFrame, chunking: ChunkingConfig | None = DEFAULT_CHUNKING
) -> DataFrame:
    """Return one fingerprinted row per chunk, with zero-based ``seq`` and ``byte_offset``.

    ``cut_reason`` is ``end``, ``anchor`` or ``forced``. Empty content produces no chunks.
    """
    cols = [column for column in objects.columns if column != "content"]
    reason = "CASE WHEN seq = last THEN 'end' WHEN piece.at_anchor THEN 'anchor' ELSE 'forced' END"
    return fingerprint(
        split_contents(objects, chunking)
        .selectExpr("*", "size(pieces) - 1 AS last")
        .selectExpr(*cols, "last", "posexplode(pieces) AS (seq, piece)")
        .selectExpr(
            *cols,
            "seq",
            "piece.byte_offset",
            "piece.data AS chunk_data",
            f"{reason} AS cut_reason",
        )
    )


def cuts(
    objects: DataFrame, chunking: ChunkingConfig | None = DEFAULT_CHUNKING
) -> DataFrame:
    """Replace ``content`` with ``n_bytes``, ``recipe`` and the chunk boundaries in ``borders``."""
    with_size = objects.selectExpr("*", "bigint(length(content)) AS n_bytes")
    return (
        split_contents(with_size, chunking)
        .withColumn("recipe", expr("transform(pieces, piece -> md5(piece.data))"))
        .withColumn("borders", expr("array_append(pieces.byte_offset, n_bytes)"))
        .drop("pieces")
    )


def compute_recipes(
    objects: DataFrame, chunking: ChunkingConfig | None = DEFAULT_CHUNKING
) -> DataFrame:
    """Replace ``content`` with ``n_bytes`` and ``recipe``, the ordered list of chunk hashes."""
    return cuts(objects, chunking).drop("borders")
