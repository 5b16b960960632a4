"""Copy-on-write deletes and small-file compaction for Parquet, without shuffling retained rows.

Rows to delete are located using only the key columns. Only files with a match are then read, and
each row is read and written by the same task. Files in which every row matches are not read.

Keys that fit within the session's broadcast threshold are broadcast directly. Otherwise, row
positions are broadcast as bitmasks: one 64-bit word per group of 64 rows with a match. Bitmask
sizes are computed per file, and files are rewritten in enough passes to keep each broadcast within
``PASS_BYTES``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, lit, spark_partition_id

from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import will_be_broadcast
from ranksieve.sources.filesystem import from_url
from ranksieve.workspace import materialize, scratch

# Optional partition column. Each value gets its own subfolder, which can be replaced independently.
PARTITION = "partition"

# Soft limit on the broadcast size per pass, exceeded by at most the last file's bitmasks.
PASS_BYTES = 64 << 20

# Sentinel for ``min_share``: rewrite all files, even those with no matching rows.
EVERY_FILE = None

# Lower bound on the default target file size; smaller data is never split into partitions.
_SMALLEST_TARGET = 1 << 18

_POSITION = {
    "_file": "_metadata.file_path",
    "_word": "_metadata.row_index div 64",
    "_bit": "1L << int(_metadata.row_index % 64)",
}


def compute_num_partitions(n_bytes: int) -> int:
    """Return the number of partitions for ``n_bytes`` of data.

    Partition count and size both grow with the square root of the data size: 1 GB gives 128
    partitions of 8 MB, and 1 TB gives 4,096 of 256 MB. This keeps both rewrites and listings cheap.
    """
    return math.isqrt(n_bytes >> 16) or 1


def _with_row_positions(scan: DataFrame) -> DataFrame:
    return scan.withColumns({name: F.expr(expr) for name, expr in _POSITION.items()})


def _build_row_bitmasks(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each row's file and position bit (0 if unmatched), for broadcastable ``keys``."""
    return (
        _with_row_positions(scan)
        .join(keys.withColumn("_matches", lit(True)), keys.columns, "left")
        .selectExpr("_file", "1 AS n_rows", "if(_matches, _bit, 0) AS _marks")
    )


def _build_word_bitmasks(scan: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a bitmask of matching rows for each group of 64 rows that contains a match.

    Prefiltering drops almost all non-matching keys before the shuffle.
    """
    positions = _with_row_positions(scan).select(*keys.columns, *_POSITION)
    return (
        prefilter_by_keys(positions, keys, keys.columns[0])
        .join(keys, keys.columns, "left_semi")
        .groupBy("_file", "_word")
        .agg(bit_or("_bit").alias("_marks"))
    )


def _group_files_by_size(sizes: dict[str, int]) -> Iterator[list[str]]:
    """Yield groups of files whose total size, excluding the last file, is under ``PASS_BYTES``."""
    group_ids = (
        offset // PASS_BYTES for offset in accumulate(sizes.values(), initial=0)
    )
    for _, group in groupby(zip(group_ids, sizes), itemgetter(0)):
        yield [file for _, file in group]


def rewrite_without(
    scan: DataFrame,
    keys: DataFrame,
    read: Callable[[Sequence[str]], DataFrame],
    write: Callable[[DataFrame], object],
    min_share: float | None = 0.0,
) -> set[str]:
    """Rewrite affected files without the rows matching ``keys``, and return their original paths.

    ``scan`` is a full table scan, ``read`` loads a subset of its files, and ``write`` receives the
    retained rows. ``keys`` must be deduplicated. A file is skipped if its fraction of matching rows
    is below ``min_share``; with ``EVERY_FILE``, even files with no matches are copied. The output
    has one ``PARTITION`` per file, or per split of a large file. Source files are never modified or
    deleted.
    """
    with scratch(scan.sparkSession):
        can_broadcast = will_be_broadcast(keys)
        if can_broadcast:
            row_matches = _build_row_bitmasks(scan, keys)
        else:
            bitmasks = materialize(_build_word_bitmasks(scan, keys))
            row_counts = _with_row_positions(scan).selectExpr(
                "_file", "1 AS n_rows", "0L AS _marks"
            )
            row_matches = row_counts.union(bitmasks.selectExpr("_file", "0", "_marks"))
        rewrite_condition = (
            "true"
            if min_share is EVERY_FILE
            else f"share > 0 AND share >= {min_share}D"
        )
        affected_files = (
            row_matches.groupBy("_file")
            .agg(
                F.expr("sum(bit_count(_marks)) / sum(n_rows) AS share"),
                F.expr("count_if(_marks != 0) * (octet_length(_file) + 32) AS n_bytes"),
            )
            .filter(rewrite_condition)
            .collect()
        )
        bitmask_sizes = {
            file: 0 if can_broadcast else size
            for file, match_ratio, size in sorted(affected_files)
            if match_ratio < 1
        }
        for files in _group_files_by_size(bitmask_sizes):
            split_id = F.expr(
                "crc32(_metadata.file_path || _metadata.file_block_start)"
            )
            source_df = read(list(map(from_url, files))).withColumn(PARTITION, split_id)
            if can_broadcast:
                retained_df = source_df.join(broadcast(keys), keys.columns, "left_anti")
            else:
                file_bitmasks = bitmasks.filter(col("_file").isin(files))
                retained_df = (
                    _with_row_positions(source_df)
                    .join(broadcast(file_bitmasks), ["_file", "_word"], "left")
                    .filter("coalesce(_marks, 0) & _bit = 0")
                )
            write(retained_df.select(source_df.columns))
    return {from_url(file) for file, *_ in affected_files}


def merge_small_files(
    scan: DataFrame,
    read: Callable[[Sequence[str]], DataFrame],
    write: Callable[[DataFrame], object],
    target_bytes: int | None = None,
) -> set[str]:
    """Compact files smaller than half of ``target_bytes``, and return their original paths.

    The default target is the partition size that ``compute_num_partitions`` implies for the whole
    table. Each task reads that much on average and writes one ``PARTITION``. Nothing is written if
    there are fewer than two small files.
    """
    sizes = dict(
        scan.select("_metadata.file_path", "_metadata.file_size").distinct().collect()
    )
    n_bytes = sum(sizes.values())
    target_bytes = target_bytes or max(
        n_bytes // compute_num_partitions(n_bytes), _SMALLEST_TARGET
    )
    small_files = {
        from_url(file): size for file, size in sizes.items() if 2 * size < target_bytes
    }
    if len(small_files) < 2:
        return set()
    compacted_df = read(sorted(small_files)).coalesce(
        sum(small_files.values()) // target_bytes or 1
    )
    write(compacted_df.withColumn(PARTITION, spark_partition_id()))
    return set(small_files)
