"""Read and write token ids as binary shard files with per-plane compression.

The ids in a shard are split into fixed-size blocks. Each block is transposed so that the same byte
or bit position of every id is contiguous, and each such *plane* is compressed as one zstandard
frame. This keeps the low-entropy high-order planes separate from the noisier low-order ones. A
block's frames form a *chunk*, and the chunk index gives random access to any range of ids.

Shard file format (all numbers are little-endian)::

    chunks   the frames of each block, lowest plane first
    index    one frame of 64-bit integers: frame end offsets in bytes, document end offsets in
             tokens, doc ids, and null flags (1 where the doc id is null)
    footer   magic, bytes per id, bits per plane, ids per block, frames, documents, index bytes

The output folder contains ``shards/`` and the Parquet table ``manifest/``, which defines the shard
order. Only shards in the manifest are read, so orphan files from failed tasks are harmless.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, monotonically_increasing_id

from ranksieve.llm.texts import as_binary, slices_by_weight, to_valid_text
from ranksieve.llm.tokens import broadcast_encoder
from ranksieve.operators.ordering import ordered_scan
from ranksieve.session import get_shuffle_partitions
from ranksieve.sources import filesystem
from ranksieve.workspace import materialize, scratch, write_table

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<8sBBIQQQ"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)

_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShardLayout:
    """Token id storage layout. Byte planes suit text; bit planes suit ids that use few bits."""

    plane_bits: int = 8
    block_ids: int = 1 << 16

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("plane_bits must be 1 or 8, and block_ids positive")


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose a block of little-endian ids into one row of bytes per plane."""
    columns = ids.view(np.uint8).reshape(len(ids), ids.itemsize)
    if plane_bits == 1:
        bits = np.unpackbits(columns, axis=1, bitorder="little")
        columns = np.packbits(bits, axis=0, bitorder="little")
    return np.ascontiguousarray(columns.T)


def from_planes(planes: np.ndarray, plane_bits: int) -> np.ndarray:
    """Invert ``to_planes``. With bit planes, the ids are zero-padded to a multiple of eight."""
    columns = planes.T
    if plane_bits == 1:
        bits = np.unpackbits(columns, axis=0, bitorder="little")
        columns = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view(f"<u{columns.shape[1]}").ravel()


class _ShardWriter:
    """Streams documents into one new shard file."""

    def __init__(self, folder: str, layout: ShardLayout, dtype: np.dtype):
        self.name = f"{uuid.uuid4().hex}.planes"
        self.n_ids = 0
        fs, path = filesystem.get_arrow_filesystem(f"{folder}/shards/{self.name}")
        self._file = fs.open_output_stream(path, compression=None)
        self._layout = layout
        self._waiting = np.empty(0, dtype)
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._frame_ends = []
        self._doc_ends = []
        self._doc_ids = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Buffer whole documents and flush every full block."""
        self._doc_ids.append(doc_ids)
        self._doc_ends.append(self.n_ids + np.cumsum(lengths))
        self.n_ids += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in to_planes(block, self._layout.plane_bits):
            self._file.write(self._compress(plane))
            self._frame_ends.append(self._file.tell())

    def finish(self) -> pa.RecordBatch:
        """Finalize and close the file, and return its manifest row."""
        if len(self._waiting):
            self._write_chunk()
        doc_ids = pa.concat_arrays(self._doc_ids)
        index_parts = [
            self._frame_ends,
            *self._doc_ends,
            doc_ids.fill_null(0),
            doc_ids.is_null(),
        ]
        index = self._compress(np.concatenate(index_parts).astype("<i8"))
        layout_fields = (
            self._waiting.itemsize,
            self._layout.plane_bits,
            self._layout.block_ids,
        )
        counts = len(self._frame_ends), len(doc_ids), len(index)
        with self._file as file:
            file.write(
                index + struct.pack(_FOOTER_FORMAT, _MAGIC, *layout_fields, *counts)
            )
            stats = {
                "n_docs": len(doc_ids),
                "n_ids": self.n_ids,
                "n_bytes": file.tell(),
            }
        return pa.RecordBatch.from_pylist([{"shard": self.name, **stats}])


class ShardReader:
    """Random-access reader for an open shard file, usable in a training loader without Spark."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, index_end) if index_end >= 0 else b""
        if not footer.startswith(_MAGIC):
            raise ValueError("not a complete shard of token ids")
        _, id_bytes, *layout, n_frames, n_docs, n_bytes = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._layout = ShardLayout(*layout)
        self._n_planes = 8 * id_bytes // self._layout.plane_bits
        index = np.frombuffer(
            self._decompress(file.read_at(n_bytes, index_end - n_bytes)), "<i8"
        )
        doc_ends, doc_ids, is_null = index[n_frames:].reshape(3, n_docs)
        self._frames = np.append(0, index[:n_frames])
        self.doc_borders = np.append(0, doc_ends)
        self.doc_ids = pa.array(doc_ids, mask=is_null == 1)

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._frames[block_index * self._n_planes :][: self._n_planes + 1]
        chunk = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        planes = b"".join(
            map(self._decompress, np.split(chunk, offsets[1:-1] - offsets[0]))
        )
        rows = np.frombuffer(planes, np.uint8).reshape(self._n_planes, -1)
        return from_planes(rows, self._layout.plane_bits)[: self._layout.block_ids]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the chunks that contain them."""
        if not 0 <= start < end <= self.doc_borders[-1]:
            raise IndexError(f"ids {start} to {end} are not a range within the shard")
        first, offset = divmod(start, self._layout.block_ids)
        blocks = [
            self._block(i)
            for i in range(first, (end - 1) // self._layout.block_ids + 1)
        ]
        return np.concatenate(blocks, dtype="<u4")[offset : offset + end - start]


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable,
    folder: str,
    layout: ShardLayout,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    writer = None
    for batch in batches:
        for rows, ids, offsets in encoder().encode(batch["text"]):
            doc_ids = batch["doc_id"][rows]
            lengths = np.diff(offsets)
            for span in slices_by_weight(lengths, shard_ids):
                writer = writer or _ShardWriter(folder, layout, ids.dtype)
                # Copy the doc ids, since a slice would keep the whole batch in memory.
                doc_ids_copy = pa.concat_arrays([doc_ids[span]])
                writer.add(
                    doc_ids_copy,
                    ids[offsets[span.start] : offsets[span.stop]],
                    lengths[span],
                )
                if writer.n_ids >= shard_ids:
                    yield writer.finish()
                    writer = None
    if writer:
        yield writer.finish()


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    vocabulary: str | None = None,
    special_as_text: bool = False,
    layout: ShardLayout = ShardLayout(),
    shard_ids: int = 1 << 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each and write them in doc id order.

    ``folder`` must not exist yet and must be accessible to every executor. Shards roll over at a
    document boundary soon after ``shard_ids`` tokens. Returns the manifest: ``shard``, ``n_docs``,
    ``n_ids``, ``n_bytes``, ``shard_no`` and ``start``, the shard's global token offset.

    Special token strings are encoded as special tokens unless ``special_as_text`` is set. A null or
    empty text produces only ``end_id``, and a long text can span any number of chunks. Null doc ids
    sort first, ties are broken by text, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    encoder = broadcast_encoder(spark, vocabulary, end_id, special_as_text)
    filesystem.require_path_absent(spark, folder)
    filesystem.create_new_folder(spark, f"{folder}/shards")
    write_partition = partial(
        _write_shards,
        encoder=encoder,
        folder=folder,
        layout=layout,
        shard_ids=shard_ids,
    )
    shards = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            to_valid_text(text_col).alias("text"),
        )
        .repartitionByRange("doc_id", left("text", lit(16)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "shard STRING, n_docs BIGINT, n_ids BIGINT, n_bytes BIGINT"
        )
        .withColumn("place", monotonically_increasing_id())
    )
    with scratch(spark):
        running_totals = ordered_scan(
            materialize(shards),
            [],
            ["place"],
            running={"ids_so_far": "n_ids", "n_so_far": "1"},
        )
        manifest = running_totals.selectExpr(
            *shards.drop("place").columns,
            "n_so_far - 1 AS shard_no",
            "ids_so_far - n_ids AS start",
        )
        return write_table(manifest, f"{folder}/manifest")


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        fs, path = filesystem.get_arrow_filesystem(f"{folder}/shards/{entry['shard']}")
        with fs.open_input_file(path) as file:
            reader = ShardReader(file)
            for span in slices_by_weight(np.diff(reader.doc_borders), _IDS_PER_BATCH):
                offsets = reader.doc_borders[span.start : span.stop + 1]
                ids = as_binary(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[span],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids.cast(pa.binary()),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id. A corrupt chunk causes a checksum error that fails the job.
    """
    return (
        spark.read.schema("shard STRING, shard_no BIGINT, start BIGINT")
        .parquet(f"{folder}/manifest")
        .repartitionById(get_shuffle_partitions(spark), col("shard_no").cast("int"))
        .mapInArrow(
            partial(_read_shards, folder=filesystem.qualify_path(spark, folder)),
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )
    )
