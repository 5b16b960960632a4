"""Vectorized text processing with NumPy, in size-bounded slices of rows.

The texts in a slice are stored contiguously in one array. Its *offsets* (``borders`` in field
names) are the start position of each text, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than a slice; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 19

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BYTES_PER_ROW = 64


def to_valid_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that can be hashed to salt a hot key."""
    return [
        f"`{name}`" for name, dtype in df.dtypes if dtype in ("bigint", "int", "string")
    ]


def slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices of about ``target_bytes`` with their texts. A text is never split."""
    texts = texts.cast(pa.large_string())
    weights = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    for rows in slices_by_weight(weights, target_bytes):
        yield rows, texts[rows]


def annotate(
    docs: DataFrame,
    text_col: str,
    annotator: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``annotator`` to each slice of texts.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def annotate_batch(batch: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(arrow_fields))]
        for _, texts in slices(batch):
            results = annotator(texts)
            columns = [
                pa.array(results[field.name], field.type) for field in arrow_fields
            ]
            parts.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
        return pa.concat_arrays(parts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    annotate_udf = arrow_udf(annotate_batch, output_schema).asNondeterministic()
    result_col = unique_column_name(docs, "found")
    return (
        docs.withColumn(result_col, annotate_udf(to_valid_text(text_col)))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights, excluding the last, sum to less than ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(weights)]):
        yield slice(start, end)


def reduce_segments(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values``, returning zero for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    dtype = np.int64 if values.dtype == bool else values.dtype
    result = np.zeros(len(offsets) - 1, dtype)
    result[non_empty] = reducer.reduceat(values, offsets[non_empty], dtype=dtype)
    return result


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a large-string or large-binary array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``values`` as an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the offsets of each text."""
    utf32 = str(utf8_buffers(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class NormalizedTexts(NamedTuple):
    """Normalized texts. ``origins`` maps each character to its position in the padded input."""

    codes: np.ndarray
    borders: np.ndarray
    origins: np.ndarray


def normalize_texts(
    texts: pa.Array, is_allowed: np.ufunc, margin: int = 1
) -> NormalizedTexts:
    """Lowercase the texts and collapse each run of disallowed characters into one space.

    Each text is padded with ``margin`` leading spaces and, if it contains an allowed character,
    one trailing space.
    """
    prefix, suffix, separator = pa.array([" " * margin, " ", ""], texts.type)
    padded = pc.binary_join_element_wise(
        prefix, pc.utf8_lower(texts), suffix, separator
    )
    codes, offsets = code_points(padded)
    allowed = is_allowed(
        np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(codes)
    keep_mask = allowed.copy()
    keep_mask[1:] |= allowed[:-1]
    keep_mask[offsets[:-1, None] + np.arange(margin)] = True
    source_indices = np.flatnonzero(keep_mask)
    codes = np.where(allowed, codes, np.uint32(ord(" "))).take(source_indices)
    return NormalizedTexts(
        codes, np.searchsorted(source_indices, offsets), source_indices
    )


class TokenizedTexts(NamedTuple):
    """The words in a slice, as indices into its ``vocabulary`` and as byte ranges."""

    ids: np.ndarray
    vocabulary: pa.Array
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split the texts into non-empty words on the given ASCII ``separators``."""
    data, offsets = utf8_buffers(texts)
    in_word = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data.tobytes().translate(None, separators), np.uint8)
    words = as_binary(word_bytes, lengths_to_offsets(ends - starts)).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, word_offsets, starts, ends
    )
