"""Find duplicate and near-duplicate files using only their recipes.

Recipes are never assembled in full, so large files such as disk images scale across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ranksieve.operators.dedup.store import Store, get_distinct_entries
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.skew import HotKeys, lookup_join
from ranksieve.workspace import materialize, scratch

# Number of 64-bit words in a set's bitmap sketch.
SKETCH_WORDS = 8

# Sets are intersected in slices of up to about this many hashes.
HASHES_PER_SLICE = 1 << 14

_SKETCH_COLUMNS = [f"sketch_{index}" for index in range(SKETCH_WORDS)]


@dataclass(frozen=True)
class ChunkSets:
    """Distinct non-empty sets of chunk hashes, each keyed by the smallest ``path`` with that set.

    ``summaries`` has one row per set, with its size ``n``, its sketch and ``n_slices``, a power of
    two. ``slices`` holds each set's ``hashes``, hash-partitioned by ``slice_no``.
    """

    summaries: DataFrame
    slices: DataFrame


def _fingerprint(*columns: str | Column) -> Column:
    """Aggregate distinct rows into a 128-bit fingerprint, independent of order and partitioning."""
    hash_words = (bit_xor(xxhash64(lit(seed), *columns)) for seed in (0, 1))
    return array(*hash_words).alias("fingerprint")


def find_duplicate_files(store: Store) -> DataFrame:
    """Return every file that has an exact duplicate, with its group's earliest file and size.

    Recipes are compared by a fingerprint of their hashes and positions. Empty files are excluded.
    """
    fingerprints = materialize(
        store.parts.selectExpr("*", "posexplode(recipe) AS (place, chunk_hash)")
        .groupBy("file_path")
        .agg(
            F.min("stored_at").alias("stored_at"),
            _fingerprint(col("first_seq") + col("place"), "chunk_hash"),
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("fingerprint")
        .agg(
            expr("min(struct(stored_at, file_path)).file_path AS original_path"),
            count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    return lookup_join(
        fingerprints.drop("stored_at"), duplicate_groups, "fingerprint"
    ).drop("fingerprint")


def _sketch_word(index: int) -> Column:
    """Aggregate one word of a set's bitmap sketch, in which each hash flips one ``bit``."""
    bit_mask = expr(f"if(bit div 64 = {index}, shiftleft(1L, bit % 64), 0L)")
    return bit_xor(bit_mask).alias(_SKETCH_COLUMNS[index])


def build_chunk_sets(store: Store, slice_hashes: int = HASHES_PER_SLICE) -> ChunkSets:
    """Build the files' chunk sets, deduplicating identical sets before collecting their hashes."""
    members = get_distinct_entries(store).withColumnRenamed("file_path", "path")
    n_slices_sql = (
        f"shiftleft(1L, int(ceil(log2(ceil(n / {slice_hashes}))))) AS n_slices"
    )
    summaries = materialize(
        members.withColumn("bit", pmod(F.hash("chunk_hash"), lit(64 * SKETCH_WORDS)))
        .groupBy("path")
        .agg(
            count("*").alias("n"),
            _fingerprint("chunk_hash"),
            *map(_sketch_word, range(SKETCH_WORDS)),
        )
        .groupBy("n", "fingerprint", *_SKETCH_COLUMNS)
        .agg(F.min("path").alias("path"))
        .selectExpr("path", "n", n_slices_sql, *_SKETCH_COLUMNS)
    )
    slices = (
        lookup_join(
            members,
            summaries.drop(*_SKETCH_COLUMNS),
            "path",
            hot=_find_hot_sets(summaries),
        )
        .groupBy(
            "path", "n", pmod(xxhash64("chunk_hash"), "n_slices").alias("slice_no")
        )
        .agg(collect_list("chunk_hash").alias("hashes"))
    )
    return ChunkSets(summaries, materialize(slices))


def _find_hot_sets(summaries: DataFrame) -> HotKeys:
    return HotKeys.from_counts(summaries, ["path"], "n")


def _get_prefix_hashes(sets: ChunkSets, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the hashes that could be the rarest shared with a similar set.

    ``n_left`` counts the hash itself and those after it in the set, in rarest-first order.
    """
    p, q = threshold.as_integer_ratio()
    members = sets.slices.selectExpr("path", "n", "explode(hashes) AS chunk_hash")
    shared_hashes = members.groupBy("chunk_hash").count().filter("count > 1")
    shared_members = lookup_join(
        members,
        shared_hashes.selectExpr("chunk_hash", "-count AS rarity"),
        "chunk_hash",
    )
    prefixes = (
        ordered_scan(
            materialize(shared_members),
            ["path"],
            ["rarity", "chunk_hash"],
            running={"n_left": "1"},
        )
        .filter(f"{q} * n_left >= {p} * n")
        .selectExpr("*", f"{p + q} * n_left >= {2 * p} * n AS suits_smaller_set")
    )
    sketches = sets.summaries.drop("n")
    return lookup_join(
        prefixes.drop("rarity"), sketches, "path", hot=_find_hot_sets(sets.summaries)
    )


def find_candidate_pairs(sets: ChunkSets, threshold: Fraction) -> DataFrame:
    """Find a superset of the similar pairs by prefix and positional filtering (Xiao et al., 2008).

    All sets use the same ordering, rarest hash first. The overlap of two sets is bounded by the
    hashes remaining in either from their first shared hash onward, so similar sets must match
    within a short prefix. Frequent hashes, such as that of an all-zero chunk, sort last and
    generate no candidates.

    The Hamming distance between two sketches is also a lower bound on the size of the sets'
    symmetric difference (Sandes et al., 2020). This prunes most false positives in the join,
    before the next shuffle, with no false negatives.

    Returns ``a`` and ``b`` ordered by path, each with its ``path``, ``n`` and ``n_slices``.
    """
    p, q = threshold.as_integer_ratio()
    prefixes = materialize(_get_prefix_hashes(sets, threshold))
    join_keys = ["chunk_hash"]
    pair_counts = prefixes.groupBy(join_keys).agg(
        expr("count(*) * count_if(suits_smaller_set) AS n")
    )
    hot_keys = HotKeys.from_counts(pair_counts, join_keys, "n")
    larger = hot_keys.scatter(prefixes, join_keys, ["path"]).alias("larger")
    smaller = hot_keys.replicate(prefixes.filter("suits_smaller_set"), join_keys).alias(
        "smaller"
    )
    hamming_distance = " + ".join(
        f"bit_count(smaller.{word} ^ larger.{word})" for word in _SKETCH_COLUMNS
    )
    pair_structs = ", ".join(
        f"struct({side}.path, {side}.n, {side}.n_slices)"
        for side in ("smaller", "larger")
    )
    return (
        larger.join(smaller, hot_keys.salted(join_keys))
        .filter("struct(smaller.n, smaller.path) < struct(larger.n, larger.path)")
        .filter(
            f"{p + q} * least(smaller.n_left, larger.n_left) >= {p} * (smaller.n + larger.n)"
        )
        .filter(f"{p + q} * ({hamming_distance}) <= {q - p} * (smaller.n + larger.n)")
        .selectExpr(f"least({pair_structs}) AS a", f"greatest({pair_structs}) AS b")
        .distinct()
    )


def _compute_overlaps(pairs: DataFrame, slices: DataFrame) -> DataFrame:
    """Compute the intersection size ``n_shared`` and union size ``n_union`` of each pair of sets.

    Each slice of the set with more slices can share hashes with only one slice of the other set.
    """
    slice_pairs = pairs.selectExpr(
        "*", "explode(sequence(0, greatest(a.n_slices, b.n_slices) - 1)) AS step"
    ).selectExpr(
        *(f"{side}.path AS path_{side}" for side in "ab"),
        *(f"step % {side}.n_slices AS slice_{side}" for side in "ab"),
        "a.n + b.n AS n_both",
    )
    with_hashes = slice_pairs
    for side in "ab":
        join_keys = [f"path_{side}", f"slice_{side}"]
        hashes = slices.select("path", "slice_no", "hashes").toDF(*join_keys, side)
        with_hashes = lookup_join(
            with_hashes, hashes, join_keys, spread=slice_pairs.columns, like=slice_pairs
        )
    return (
        with_hashes.groupBy("path_a", "path_b", "n_both")
        .agg(expr("sum(size(array_intersect(a, b))) AS n_shared"))
        .selectExpr("path_a", "path_b", "n_shared", "n_both - n_shared AS n_union")
    )


def find_similar_files(
    store: Store, similarity: Fraction, slice_hashes: int = HASHES_PER_SLICE
) -> DataFrame:
    """Return all pairs of distinct chunk sets with a Jaccard index of at least ``similarity``.

    ``slice_hashes`` bounds the row size and does not affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    p, q = similarity.as_integer_ratio()
    with scratch(store.heads.sparkSession) as persist_result:
        sets = build_chunk_sets(store, slice_hashes)
        overlaps = _compute_overlaps(
            materialize(find_candidate_pairs(sets, similarity)), sets.slices
        )
        return persist_result(overlaps.filter(f"{q} * n_shared >= {p} * n_union"))
