"""Distributed listing, reading and writing of directory trees of arbitrary files.

Spark's ``binaryFile`` source is unsuitable for backups: it skips empty files and names that start
with a dot or an underscore, keeps the full listing on the driver, and is read-only. Here, tasks
access files through ``pyarrow.fs``, so the tree may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when

from ranksieve.functions.paths import is_safe_relative_path
from ranksieve.functions.portions import MAX_BATCH_BYTES, split_batches_by_size
from ranksieve.sources import filesystem
from ranksieve.workspace import materialize, measure

FOLDERS_PER_TASK = 2_000
FILES_PER_TASK = 10_000
BYTES_PER_TASK = 128 << 20

# Block size for reading large files.
BLOCK_BYTES = 8 << 20


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _list_folders(
    root: str, folder_quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the input folders and up to ``folder_quota`` subfolders, breadth-first.

    Subfolders beyond the quota are returned with a null size.
    """
    arrow_fs, base_path = filesystem.get_arrow_filesystem(root)
    queue = deque(folder for (folder,) in _iter_rows(batches))
    paths, sizes = [], []
    while queue:
        for entry in arrow_fs.get_file_info(
            fs.FileSelector(f"{base_path}/{queue.popleft()}")
        ):
            path = entry.path[len(base_path) + 1 :]
            if entry.type == fs.FileType.Directory and folder_quota > 0:
                queue.append(path)
                folder_quota -= 1
            elif entry.type in (fs.FileType.Directory, fs.FileType.File):
                paths.append(path)
                sizes.append(entry.size if entry.is_file else None)
        if len(paths) >= FILES_PER_TASK or not queue:
            columns = [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.record_batch(columns, names=["file_path", "n_bytes"])
            paths, sizes = [], []


def _list_files(
    spark: SparkSession, root: str, folders_per_task: int
) -> tuple[DataFrame, float]:
    """Return ``file_path`` and ``n_bytes`` of all files under ``root``, and the read task count.

    Each listing task returns the folders that exceed its quota, and the next pass repartitions
    them across the cluster.
    """
    parallelism = spark.sparkContext.defaultParallelism
    folders = spark.sql("SELECT '' AS file_path")
    folder_quota = 0
    listings, n_tasks = [], 0.0
    while True:
        entries, metrics = measure(
            folders.mapInArrow(
                partial(_list_folders, root, folder_quota),
                "file_path STRING, n_bytes BIGINT",
            ),
            materialize,
            n_folders="count_if(n_bytes IS NULL)",
            n_tasks=f"coalesce(sum(n_bytes / {BYTES_PER_TASK} + 1 / {FILES_PER_TASK}), 0)",
        )
        listings.append(entries.filter("n_bytes IS NOT NULL"))
        n_tasks += metrics["n_tasks"]
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, listings), n_tasks
        folders = entries.filter("n_bytes IS NULL").select("file_path")
        folders = folders.repartition(
            parallelism + metrics["n_folders"] // folders_per_task, "file_path"
        )
        folder_quota = folders_per_task


def _to_record_batches(rows: Iterable[dict], column: str) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches, flushing at the byte limit for ``column`` or at the row limit."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[column])
        if buffered_bytes >= MAX_BATCH_BYTES or len(buffer) == FILES_PER_TASK:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _read_blocks(
    root: str, block_bytes: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int, int, bytes]]:
    arrow_fs, base_path = filesystem.get_arrow_filesystem(root)
    for path, n_blocks, block_no in _iter_rows(batches):
        read_size = None if block_no == n_blocks - 1 else block_bytes + overlap
        with arrow_fs.open_input_file(f"{base_path}/{path}") as file:
            file.seek(block_no * block_bytes)
            block = file.read(read_size)
        if len(block) < (read_size or (overlap if block_no else 0)):
            raise OSError(f"{path} shrank while it was being read")
        yield path, n_blocks, block_no, block


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = _read_blocks(root, sys.maxsize, 0, batches)
    return _to_record_batches(
        ({"file_path": path, "content": data} for path, *_, data in files), "content"
    )


def _read_segments(
    root: str,
    block_bytes: int,
    length: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[dict]:
        for path, n_blocks, block_no, block in _read_blocks(
            root, block_bytes, overlap, batches
        ):
            block_end = block_bytes if block_no < n_blocks - 1 else max(len(block), 1)
            for start in range(0, block_end, length):
                segment_no = (block_no * block_bytes + start) // length
                data = block[start : start + length + overlap]
                yield {"file_path": path, "segment_no": segment_no, "data": data}

    return _to_record_batches(iter_segments(), "data")


def _distribute_blocks(
    spark: SparkSession,
    root: str,
    block_bytes: int,
    overlap: int,
    folders_per_task: int,
) -> tuple[str, DataFrame]:
    """Return the base folder and a ``file_path``, ``n_blocks``, ``block_no`` row per block to read.

    Blocks are hash-partitioned evenly across tasks, regardless of folder or file. Every block
    except a file's last is followed by at least ``overlap`` bytes.
    """
    root = filesystem.qualify_path(spark, root)
    size = filesystem.file_size(spark, root)
    if size is None:
        files, n_tasks = _list_files(spark, root, folders_per_task)
    else:
        root, _, name = root.rpartition("/")
        files = spark.sql("SELECT ? AS file_path, ? AS n_bytes", [name, size])
        n_tasks = size / BYTES_PER_TASK
    n_tasks = max(int(n_tasks), spark.sparkContext.defaultParallelism)
    n_blocks_expr = (
        f"greatest(n_bytes - {overlap + 1}L, 0) div {block_bytes} + 1 AS n_blocks"
    )
    return root, (
        files.selectExpr("file_path", n_blocks_expr)
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block_no")
        .repartition(n_tasks, "file_path", "block_no")
    )


def read_file_tree(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Read files recursively, returning one row of ``file_path`` and ``content`` per file.

    Paths are relative to ``root``. If ``root`` is a file, the path is its base name.
    """
    root, blocks = _distribute_blocks(spark, root, sys.maxsize, 0, folders_per_task)
    return blocks.mapInArrow(
        partial(_read_files, root), "file_path STRING, content BINARY"
    )


def read_file_segments(
    spark: SparkSession,
    root: str,
    length: int,
    overlap: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Recursively read files of any size as rows of ``file_path``, ``segment_no`` and ``data``.

    A segment starts every ``length`` bytes and overlaps the next by ``overlap`` bytes. An empty
    file has one empty segment. Tasks read about ``block_bytes`` at a time and slice each block
    locally, so no content is shuffled. A file that grew after listing is read to its new end. The
    job fails if a file is truncated and loses bytes that another task depends on.
    """
    block_bytes = max(block_bytes // length, 1) * length
    root, blocks = _distribute_blocks(
        spark, root, block_bytes, overlap, FOLDERS_PER_TASK
    )
    return blocks.mapInArrow(
        partial(_read_segments, root, block_bytes, length, overlap),
        "file_path STRING, segment_no BIGINT, data BINARY",
    )


def _write_files(
    root: str, staging_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = filesystem.get_arrow_filesystem(root)
    temp_path = f"{filesystem.get_arrow_filesystem(staging_dir)[1]}/{uuid.uuid4().hex}"
    results = []
    for path, segments in groupby(
        _iter_rows(split_batches_by_size(batches, "data")), key=itemgetter(0)
    ):
        digest, n_bytes = hashlib.md5(), 0
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as file:
            for _, data in segments:
                n_bytes += file.write(data)
                digest.update(data)
        arrow_fs.create_dir(f"{base_path}/{path}".rpartition("/")[0])
        arrow_fs.move(temp_path, f"{base_path}/{path}")
        results.append(
            {"file_path": path, "n_bytes": n_bytes, "content_md5": digest.hexdigest()}
        )
        if len(results) == FILES_PER_TASK:
            yield pa.RecordBatch.from_pylist(results)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results)


def write_file_tree(segments: DataFrame, root: str) -> DataFrame:
    """Write rows of ``file_path``, ``seq`` and ``data`` as files under the new folder ``root``.

    Each file's segments are streamed in ``seq`` order, so the whole file is never held in memory.
    Output goes to a temporary file that is renamed on completion, so a failed task leaves no
    partial file. A path that escapes ``root`` fails the job. Returns ``file_path``, ``n_bytes``
    and ``content_md5`` for each file written.
    """
    spark = segments.sparkSession
    root = filesystem.qualify_path(spark, root)
    filesystem.create_new_folder(spark, root)
    path_error = raise_error(expr("'not a plain relative path: ' || file_path"))
    sorted_df = (
        segments.repartition("file_path")
        .sortWithinPartitions("file_path", "seq")
        .select(
            when(is_safe_relative_path(), col("file_path")).otherwise(path_error),
            "data",
        )
        .toDF("file_path", "data")
    )
    with filesystem.staging_folder(spark, beside=root) as staging_dir:
        schema = "file_path STRING, n_bytes BIGINT, content_md5 STRING"
        return materialize(
            sorted_df.mapInArrow(partial(_write_files, root, staging_dir), schema)
        )
