"""Regroup objects that span many rows into overlapping fixed-length segments.

A block's segment depends on its offset, which depends on the sizes of all preceding blocks. Joining
blocks to their offsets and then grouping by segment would shuffle the data twice. Instead, blocks
and offsets are co-partitioned into buckets of consecutive block numbers (the ``stretch`` column),
computed from the block number alone. Each bucket holds many segments, which are assembled within
one task. Only segments that cross a bucket boundary are shuffled again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first

from ranksieve.operators.ordering import ordered_scan
from ranksieve.workspace import materialize, measure

# Approximate number of segments in the densest buckets. One per bucket is shuffled twice.
SEGMENTS_PER_STRETCH = 64

_WIDEST_STRETCH = (1 << 63) - 1
_MOST_SEGMENTS = "coalesce(max(segment_no) + 1, 0)"
_JOINED = "listagg(data) WITHIN GROUP (ORDER BY start) AS data"


@dataclass(frozen=True)
class Segments:
    """Materialized ``rows`` of ``key``, ``segment_no`` and ``data``.

    An object's segments start ``length`` bytes apart, and each overlaps the next. ``most`` is the
    maximum number of segments per object.
    """

    rows: DataFrame
    key: str
    length: int
    most: int

    @classmethod
    def save(cls, df: DataFrame, key: str, length: int) -> Segments:
        """Materialize the segments and record the maximum segment count in a single pass."""
        segments = df.select(key, "segment_no", "data")
        materialized, metrics = measure(segments, materialize, most=_MOST_SEGMENTS)
        return cls(materialized, key, length, metrics["most"])


def _split_spans_by_segment(spans: DataFrame, length: int, overlap: int) -> DataFrame:
    """Return one row per segment a span overlaps, with that ``data`` and its ``start`` offset."""
    first_segment = f"greatest(byte_offset - {overlap}, 0) div {length}"
    last_segment = f"(stop - 1) div {length}"
    end_offset = f"least((segment_no + 1) * {length} + {overlap}, stop)"
    return (
        spans.selectExpr("*", "byte_offset + length(block_data) AS stop")
        .selectExpr(
            "*", f"explode(sequence({first_segment}, {last_segment})) AS segment_no"
        )
        .selectExpr("*", f"greatest(segment_no * {length}, byte_offset) AS start")
        .selectExpr(
            "*",
            f"substr(block_data, start - byte_offset + 1, {end_offset} - start) AS data",
        )
    )


def build_segments_from_spans(
    spans: DataFrame, key: str, length: int, overlap: int
) -> Segments:
    """Build segments from rows of ``key``, ``byte_offset`` and ``block_data``.

    The spans must cover each object without gaps or overlaps.
    """
    segments = (
        _split_spans_by_segment(spans, length, overlap)
        .groupBy(key, "segment_no")
        .agg(expr(_JOINED))
    )
    return Segments.save(segments, key, length)


def compute_block_layout(blocks: DataFrame, key: str) -> DataFrame:
    """Compute and materialize each distinct block's ``byte_offset`` and ``n_bytes``.

    ``ends_object`` is true if no bytes follow the block in its object.
    """
    sizes = blocks.selectExpr(
        key, "block_no", "bigint(length(block_data)) AS n_bytes"
    ).distinct()
    offsets = ordered_scan(
        materialize(sizes),
        [key],
        ["block_no"],
        running={"stop": "n_bytes"},
        following={"next_bytes": "nullif(n_bytes, 0)"},
    )
    offset_sql = "stop - n_bytes AS byte_offset"
    is_last_sql = "next_bytes IS NULL AS ends_object"
    return materialize(
        offsets.selectExpr(key, "block_no", offset_sql, "n_bytes", is_last_sql)
    )


def compute_block_bucket_width(layout: DataFrame, key: str, n_bytes: int) -> int:
    """Return the minimum block number distance between consecutive ``n_bytes`` boundaries.

    A bucket of this width holds at most twice ``n_bytes`` plus one block of any object, regardless
    of gaps in the numbering or variation in block size.
    """
    first_multiple = f"(byte_offset + {n_bytes - 1}) div {n_bytes}"
    last_multiple = f"(byte_offset + n_bytes - 1) div {n_bytes}"
    (width,) = (
        layout.filter(f"n_bytes > 0 AND {first_multiple} <= {last_multiple}")
        .selectExpr(
            key,
            "block_no",
            f"explode(sequence({first_multiple}, {last_multiple})) AS multiple",
        )
        .selectExpr(key, "block_no", "explode(array(multiple - 1, multiple)) AS step")
        .groupBy(key, "step")
        .agg(
            expr("try_subtract(max(block_no), min(block_no)) AS width"),
            count("*").alias("n"),
        )
        .filter("n = 2")
        .agg(F.min("width"))
        .first()
    )
    return _WIDEST_STRETCH if width is None else max(width, 1)


def build_segments_from_blocks(
    blocks: DataFrame, layout: DataFrame, key: str, length: int, overlap: int
) -> Segments:
    """Build segments from rows of ``key``, ``block_no`` and ``block_data``.

    ``layout`` comes from ``compute_block_layout``. Duplicate rows count once. Data is shuffled
    once, except for segments that cross bucket boundaries. Objects with far fewer bytes per block
    number than the densest object have more such segments.
    """
    bucket_width = compute_block_bucket_width(
        layout, key, SEGMENTS_PER_STRETCH * length
    )
    merged_columns = ("block_data", "byte_offset", "ends_object")
    spans = (
        blocks.select(key, "block_no", "block_data")
        .unionByName(layout.drop("n_bytes"), allowMissingColumns=True)
        .withColumn("stretch", expr(f"block_no div {bucket_width}"))
        .repartition(key, "stretch")
        .groupBy(key, "stretch", "block_no")
        .agg(*(first(name, ignorenulls=True).alias(name) for name in merged_columns))
        # Keep empty blocks only for empty objects; they are later merged like partial segments.
        .filter("length(block_data) > 0 OR (byte_offset = 0 AND ends_object)")
    )
    is_complete_sql = f"""
        start = segment_no * {length}
        AND (length(data) = {length + overlap} OR (length(data) > 0 AND ends_object))"""
    parts, metrics = measure(
        _split_spans_by_segment(spans, length, overlap)
        .groupBy(key, "stretch", "segment_no")
        .agg(
            *map(
                expr,
                (_JOINED, "min(start) AS start", "bool_or(ends_object) AS ends_object"),
            )
        )
        .selectExpr(
            key, "segment_no", "start", "data", f"{is_complete_sql} AS is_whole"
        ),
        materialize,
        most=_MOST_SEGMENTS,
        n_split="count_if(NOT is_whole)",
    )
    segments = parts.filter("is_whole").select(key, "segment_no", "data")
    if metrics["n_split"]:
        merged_segments = (
            parts.filter("NOT is_whole").groupBy(key, "segment_no").agg(expr(_JOINED))
        )
        segments = segments.union(materialize(merged_segments))
    return Segments(segments, key, length, metrics["most"])
