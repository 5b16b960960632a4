"""Near-duplicate clustering with SimHash (Charikar, 2002) and a byte-level inverted index.

Two 64-bit fingerprints within Hamming distance ``k`` have the same byte in at least ``8 - k`` of
their eight positions. An inverted index from (position, byte) to fingerprints therefore finds
every match: count the posting lists each pair shares, keep the pairs that share at least ``8 - k``
(count filtering), and verify their distance.

There are only 2,048 posting lists, so they grow with the corpus and must be partitioned:

1. Fingerprints are deduplicated before indexing.
2. A pair's first shared position is among the first ``k + 1``. Each posting list for those
   positions is a *cell*.
3. A cell that is too large for a task is intersected with the posting lists of every position that
   its pairs could share next. If it is still too large after ``8 - k`` steps, it is hash-partitioned
   into blocks that are compared pairwise. Each final cell or block pair is a *tile*.
4. Each task indexes the remaining positions of its cells, applies the count filter and verifies
   the candidates. It emits one spanning edge per fingerprint instead of all matching pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from xxhash import xxh64_intdigest

from ranksieve.llm.blocks import group_start_mask, rebatch_by_group
from ranksieve.llm.texts import annotate, concat_ranges, slices_by_weight
from ranksieve.operators.graph.components import label_components, union_components
from ranksieve.operators.skew import HotKeys, lookup_join
from ranksieve.workspace import materialize, measure, scratch

CELL_FINGERPRINTS = 2048

_N_BYTES = 8
_MEETINGS_PER_STEP = 1 << 20
_TILE = ("mask", "shared", "tile")

# Long texts are hashed in chunks of this many bytes, extended to the next word boundary.
_STRETCH = re.compile(rb"(?s).{1,262144}\S*")


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between matching fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < _N_BYTES:
            raise ValueError(
                f"need shingle_words >= 1 and 0 <= max_distance < {_N_BYTES}"
            )

    @property
    def min_shared_bytes(self) -> int:
        """The minimum number of byte positions at which matching fingerprints are equal."""
        return _N_BYTES - self.max_distance

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash: the bits set in more than half of the text's shingle hashes."""
        bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
        for chunk in _STRETCH.finditer(text):
            words = words[max(len(words) + 1 - self.shingle_words, 0) :]
            words += chunk[0].lower().split()
            shingles = map(
                b" ".join, zip(*(words[i:] for i in range(self.shingle_words)))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
            )
            n_shingles += len(hashes)
        if words and not n_shingles:
            return xxh64_intdigest(b" ".join(words), self.seed)
        return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def with_fingerprints(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig(), *, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column holding the SimHash as a signed 64-bit integer.

    Words are delimited by ASCII whitespace, with A-Z lower-cased. Shingles are weighted by
    frequency, and a tie gives a zero bit. A text with too few words is treated as one shingle, and
    a null or blank text has fingerprint zero. Texts are processed in full, in a few MB of memory.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        fingerprints = map(
            simhash.fingerprint, texts.cast(pa.large_binary()).to_pylist()
        )
        return {"fingerprint": np.fromiter(fingerprints, np.uint64).view(np.int64)}

    return annotate(docs, text_col, compute_fingerprints, "fingerprint BIGINT")


def _refine_cells(cells: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one cell per byte position that a pair could share next.

    ``mask`` selects the bytes shared within a cell, and ``position`` is the index of the last one.
    """
    next_position = (
        f"explode(sequence(position + 1, {max_distance + depth - 1})) AS position"
    )
    return (
        cells.selectExpr("fingerprint", "mask", next_position)
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("shared", expr("fingerprint & mask"))
    )


def _tiles(fingerprints: DataFrame, simhash: SimHashConfig, size: int) -> DataFrame:
    """Group fingerprints into tiles of up to about ``size``, so every matching pair shares one."""
    cell_keys, tiles = ["mask", "shared"], []
    members = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    for depth in range(1, simhash.min_shared_bytes + 1):
        members = _refine_cells(members, depth, simhash.max_distance)
        oversized_cells, metrics = measure(
            members.groupBy(cell_keys).count().filter(f"count > {size}"),
            materialize,
            n_cells="count(*)",
        )
        if not metrics["n_cells"]:
            tiles.append(members.selectExpr("*", "0L AS tile"))
            break
        hot_keys = HotKeys.from_counts(oversized_cells, cell_keys, "count")
        joined = materialize(
            lookup_join(members, oversized_cells, cell_keys, "left", hot=hot_keys)
        )
        tiles.append(
            joined.filter("count IS NULL").selectExpr(*members.columns, "0L AS tile")
        )
        members = joined.filter("count IS NOT NULL")
    else:
        tile_expr = (
            "least(block, partner) * n_blocks + greatest(block, partner) AS tile"
        )
        tiles.append(
            members.selectExpr("*", f"ceil(2 * count / {size}) AS n_blocks")
            .selectExpr("*", "pmod(xxhash64(fingerprint), n_blocks) AS block")
            .selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS partner")
            .filter("partner != block")
            .selectExpr("fingerprint", "position", *cell_keys, tile_expr)
        )
    return reduce(DataFrame.unionByName, tiles)


def _candidate_pairs(
    tiles: pa.Table, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs within each tile that pass the count filter, in bounded batches."""
    n_rows = len(tiles)
    tile_ids = group_start_mask(tiles, _TILE).cumsum()
    n_missing = (
        min_shared - np.bitwise_count(tiles["mask"].to_numpy().view(np.uint64)) // 8
    )
    # If the cell already shares enough bytes, index its last shared position to emit every pair.
    first_indexed = tiles["position"].to_numpy() + (n_missing > 0)
    rows, positions = np.nonzero(np.arange(_N_BYTES) >= first_indexed[:, None])
    values = tiles["fingerprint"].to_numpy()[rows] >> 8 * positions & 255
    entries = np.sort(
        ((tile_ids[rows] * _N_BYTES + positions) * 256 + values) * n_rows + rows
    )
    list_ids, postings = np.divmod(entries, n_rows)
    n_following = (
        list_ids.searchsorted(list_ids, "right") - np.arange(len(list_ids)) - 1
    )

    row_order = np.argsort(postings, kind="stable")
    row_offsets = postings[row_order].searchsorted(np.arange(n_rows + 1))
    pairs_per_row = np.bincount(postings, n_following, n_rows).astype(np.int64)
    for probe_rows in slices_by_weight(pairs_per_row, _MEETINGS_PER_STEP):
        probe_idx = row_order[
            row_offsets[probe_rows.start] : row_offsets[probe_rows.stop]
        ]
        candidate_rows = postings[concat_ranges(probe_idx + 1, n_following[probe_idx])]
        pair_keys = (
            postings[probe_idx].repeat(n_following[probe_idx]) * n_rows + candidate_rows
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(pairs[counts >= n_missing[pairs // n_rows]], n_rows)


def _spanning_links(
    simhash: SimHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, _TILE):
        fingerprints = tiles["fingerprint"].to_numpy()
        roots = np.arange(len(tiles))
        for a, b in _candidate_pairs(tiles, simhash.min_shared_bytes):
            distances = np.bitwise_count(
                (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
            )
            is_match = distances <= simhash.max_distance
            roots = union_components(roots, a[is_match], b[is_match])
        non_root = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"src": fingerprints[non_root], "dst": fingerprints[roots[non_root]]}
        )


def fingerprint_links(
    fingerprints: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    cell_size: int = CELL_FINGERPRINTS,
) -> DataFrame:
    """Return ``src``/``dst`` edges spanning each near-duplicate cluster of distinct fingerprints."""
    tiles = _tiles(fingerprints, simhash, cell_size).repartition(*_TILE)
    return tiles.sortWithinPartitions(*_TILE, "fingerprint").mapInArrow(
        partial(_spanning_links, simhash), "src BIGINT, dst BIGINT"
    )


def cluster_by_simhash(
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    *,
    cell_size: int = CELL_FINGERPRINTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. The text is read once and never shuffled. ``cell_size`` bounds the work per task and does
    not affect the result.

    Null and blank texts have fingerprint zero, which is matched like any other, and texts are
    never truncated. Every row, including duplicates, is clustered by its own text and returned. A
    row with a null id can connect other rows, but is kept only if all ids in its component are
    null. Other columns are ignored, and an empty input gives an empty result.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    with scratch(docs.sparkSession) as persist_result:
        fingerprinted = materialize(with_fingerprints(texts, simhash).drop("text"))
        distinct = materialize(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
            )
        )
        edges = materialize(fingerprint_links(distinct, simhash, cell_size))
        labelled = materialize(
            label_components(edges)
            .toDF("fingerprint", "label")
            .join(distinct, "fingerprint")
        )
        min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("linked_id"))
        linked_ids = lookup_join(labelled, min_ids, "label").select(
            "fingerprint", "linked_id"
        )
        clusters = (
            distinct.filter("n_copies > 1")
            .join(linked_ids, "fingerprint", "full")
            .selectExpr("fingerprint", "coalesce(linked_id, first_id) AS class_id")
        )
        hot_keys = HotKeys.from_counts(distinct, ["fingerprint"], "n_copies")
        return persist_result(
            lookup_join(fingerprinted, clusters, "fingerprint", "left", hot=hot_keys)
            .selectExpr(
                "doc_id", "fingerprint", "coalesce(class_id, doc_id) AS component_id"
            )
            .withColumn("kept", expr("doc_id <=> component_id"))
        )
