"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. The resulting pieces are hashed into
groups, which are packed independently: Spark sorts each group by descending length, and each piece
is assigned to the first sequence that fits it, found with a tournament tree of remaining
capacities. Tasks stream the pieces and keep only the tree in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from ranksieve.llm.texts import (
    as_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_valid_text,
    utf8_buffers,
)
from ranksieve.llm.tokens import broadcast_encoder
from ranksieve.operators.skew import HotKeys
from ranksieve.session import get_shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


class FirstFitPacker:
    """First-fit packer for equal-sized bins, backed by a max tournament tree of free capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_bins = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the first bin that fits it and return the bin index and offset."""
        if self._room[1] < length:
            self._double()
        free_capacity, node = self._room, 1
        while node < self._n_bins:
            node = 2 * node + (free_capacity[2 * node] < length)
        placement = node - self._n_bins, self._capacity - free_capacity[node]
        free_capacity[node] -= length
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement

    def _double(self) -> None:
        leaves = self._room[self._n_bins :] + [self._capacity] * self._n_bins
        self._n_bins, self._room = len(leaves), [0] * len(leaves) + leaves
        for node in range(self._n_bins - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def _encode_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Callable, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into full-length pieces plus a remainder.

    Token ids use the narrowest integer type that fits the vocabulary.
    """
    for batch in batches:
        for rows, token_ids, offsets in encoder().encode(batch["text"]):
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = segment_ids(lengths_to_offsets(n_pieces))
            start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": as_binary(token_ids, lengths_to_offsets(length)).cast(
                        pa.binary()
                    ),
                }
            )


def _widen_token_ids(pieces: pa.RecordBatch) -> pa.Array:
    data, _ = utf8_buffers(pieces["ids"].cast(pa.large_binary()))
    offsets = lengths_to_offsets(pieces["length"].to_numpy())
    token_ids = data.view(f"<u{len(data) // offsets[-1]}")
    return as_binary(token_ids.astype("<u4"), offsets).cast(pa.binary())


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign sequence ids and offsets to pieces sorted by group and descending length."""
    current_group, packer = None, None
    for batch in filter(len, batches):
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_idx, offset = packer.place(length)
            sequence_ids.append(group << 32 | bin_idx)
            offsets.append(offset)
        yield (
            batch.drop_columns(["ids", "group"])
            .append_column("ids", _widen_token_ids(batch))
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    capacity: int = 2048,
    vocabulary: str | None = None,
    special_as_text: bool = False,
    docs_per_group: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id``, and the
    ``offset`` in that sequence. Sequence ids are distinct but not consecutive. The result depends
    on ``seed`` and not on input partitioning, unless an id (or null) is a hot key. Rows with a hot
    key may be identical, so they are salted by input partition to avoid skewing a single group.

    Special token strings are encoded as special tokens unless ``special_as_text`` is set. Null or
    empty text yields only the end id, and long text spans as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id. Ties in piece length are broken by id.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or docs_per_group < 1:
        raise ValueError("capacity and docs_per_group must be positive")
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary, end_id, special_as_text)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), to_valid_text(text_col).alias("text")
    )
    n_groups = max(1, round(texts.count() / docs_per_group))
    is_hot_key = HotKeys.find(texts, ["doc_id"]).n_salts(["doc_id"]) > 1
    salt = when(is_hot_key, spark_partition_id())
    group = pmod(xxhash64(lit(seed), "doc_id", "start", "ids", salt), lit(n_groups))
    return (
        texts.mapInArrow(
            partial(_encode_and_split, encoder=encoder, capacity=capacity),
            _PIECE_SCHEMA,
        )
        .withColumn("group", group.cast("int"))
        .repartitionById(min(n_groups, get_shuffle_partitions(spark)), "group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "ids", "doc_tokens"
        )
        .mapInArrow(
            partial(_pack_pieces, capacity=capacity),
            f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT",
        )
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ``pieces``."""
    padding = unhex(
        repeat(
            lit(pad_id.to_bytes(4, "little").hex()), expr(f"int({capacity} - n_tokens)")
        )
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            expr("sum(length) AS n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, start))) AS pieces"
            ),
        )
        .withColumn("ids", concat("ids", padding))
    )
