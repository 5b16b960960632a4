"""Near-duplicate clustering using min-max hash LSH, with links verified on full shingle sets.

1. Documents with equal shingle sets are deduplicated to one representative before any LSH band is
   shuffled.
2. Each bucket's *leader* is the member with the largest total bucket size, which among near-copies
   is most likely the original. Buckets with the same leader form a *candidate group*. Every
   candidate pair falls within a group, and a set is shuffled once per leader, not once per band.
3. Each group is hash-partitioned into blocks of bounded size. A task compares one *tile* (a pair of
   blocks) by matrix multiplication, and returns one spanning link per member instead of all pairs.
4. In an oversized group, each block is first compared only with block 0: the leader and a random
   sample. This linear pass connects a large cluster into one *core*, whose members need no further
   comparison with each other.
5. Members of oversized groups are then rebucketed by their rarest shingles, with no false negatives
   (prefix filtering; Xiao et al., 2008). This separates documents that only share boilerplate.
6. Pages generated from one template have no rare shingles. In their groups, members outside the
   largest component are compared with a sample of all members. Components are merged, and the step
   repeats with a sample four times as large until it covers the group, so no link is missed. The
   more pages a template has, the more of them are resolved by the first sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
)

from ranksieve.llm.overlaps import similar_pairs
from ranksieve.llm.signatures import SimilarityConfig, with_lsh_bands, with_shingles
from ranksieve.llm.texts import lengths_to_offsets, segment_ids, unique_column_name
from ranksieve.operators.graph.components import (
    label_components,
    connected_components,
    union_components,
)
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import HotKeys, lookup_join
from ranksieve.workspace import materialize, measure, scratch

BLOCK_SHINGLES = 1 << 17

# Fixed overhead added to each member's set size, to bound the number of members per block.
_MEMBER_WEIGHT = 128

_MATRIX_CELLS = 1 << 22

# Maximum blocks per side of a tile, used when many members are outside the largest component.
_WIDE_BLOCKS = 16

_SAMPLE_GROWTH = 4


def _links(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Return the adjacency matrix of set pairs that meet the Jaccard threshold."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    rows = segment_ids(lengths_to_offsets(sizes))[shared_mask]
    columns = lengths_to_offsets(is_shared)[shingles[shared_mask]]
    n_columns = is_shared.sum()
    chunk_width = _MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += chunk @ chunk.T
    return (100 + percent) * intersections >= percent * (sizes[:, None] + sizes)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the first ``n_probes`` of each group's ``n_blocks`` with all its other blocks.

    Returns one row per member and tile, with the member's component ``root`` in that tile. The core
    is the component of block 0's highest-degree member, which is the same member in every tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        adjacency = _links(tile["shingles"].combine_chunks(), percent)
        roots = _component_roots(adjacency)
        sample = np.flatnonzero(tile["block"].to_numpy() == 0)
        degrees = adjacency[np.ix_(sample, sample)].sum(axis=1)
        hub = sample[np.lexsort([tile["id"].to_numpy()[sample], -degrees])[:1]]
        return (
            tile.select(["leader", "id"])
            .append_column("root", tile["id"].take(roots))
            .append_column("in_core", pa.array(np.isin(roots, roots[hub])))
        )

    partners_sql = "sequence(0, if(block < n_probes, n_blocks, n_probes) - 1)"
    tile_sql = "least(block, partner) * n_blocks + greatest(block, partner) AS tile"
    return materialize(
        members.join(sets, "id")
        .selectExpr("*", f"explode({partners_sql}) AS partner")
        .filter("partner != block OR n_blocks = 1")
        .selectExpr("leader", tile_sql, "block", "id", "shingles")
        .groupBy("leader", "tile")
        .applyInArrow(
            compare_tile, "leader BIGINT, id BIGINT, root BIGINT, in_core BOOLEAN"
        )
    )


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Assign ids that share a bucket to candidate groups, keyed by ``leader``.

    ``entries`` has the columns ``id``, ``weight`` and ``bucket``.
    """
    buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    hot_keys = HotKeys.from_counts(buckets, ["bucket"], "count")
    total_bucket_size = F.sum("count").over(Window.partitionBy("id"))
    collisions = lookup_join(
        entries, buckets.hint("shuffle_hash"), "bucket", hot=hot_keys
    )
    collisions = materialize(collisions.withColumn("company", total_bucket_size))
    leaders = collisions.groupBy("bucket").agg(
        expr("max(struct(company, id)).id AS leader")
    )
    members = lookup_join(collisions, materialize(leaders), "bucket", hot=hot_keys)
    return materialize(members.select("leader", "id", "weight").distinct())


def _set_weight_sql(block_shingles: int) -> str:
    """Return the SQL expression for how much block capacity a set uses."""
    return f"least(n_shingles + {_MEMBER_WEIGHT}, {block_shingles}) AS weight"


def _prefix_filter_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles, one per row in the ``bucket`` column.

    A prefix shingle could be the rarest one shared with a similar set. The intersection of two sets
    is bounded by the number of shingles remaining in either, from that one on in rarest-first order.
    """
    sized_sets = sets.selectExpr("*", "bigint(size(shingles)) AS n_shingles")
    shingles = sized_sets.selectExpr(
        "id", "set_no", "n_shingles", "explode(shingles) AS bucket"
    )
    counts = materialize(
        shingles.groupBy("bucket")
        .agg(count("*").alias("count"), F.min("n_shingles").alias("smallest"))
        .filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_no").orderBy(desc("count"), "bucket")
    min_match_size_sql = f"greatest(smallest, n_shingles * {percent} div 100)"
    return (
        lookup_join(
            shingles,
            counts,
            "bucket",
            hot=HotKeys.from_counts(counts, ["bucket"], "count"),
        )
        .withColumn("n_left", row_number().over(frequency_window).cast("long"))
        .filter(
            f"{100 + percent} * n_left >= {percent} * (n_shingles + {min_match_size_sql})"
        )
    )


def _compare_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each of a group's ``n_probes`` probe splits with its ``n_targets`` target splits.

    ``probe`` and ``target`` hold a member's split indices, or null if it is not on that side.
    Returns one link per member and tile.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        side_rows = [np.flatnonzero(tile[side]) for side in ("is_probe", "is_target")]
        shingles = tile["shingles"].combine_chunks()
        roots = np.arange(len(tile))
        for probe_idx, target_idx in similar_pairs(
            *map(shingles.take, side_rows), percent
        ):
            roots = union_components(
                roots, side_rows[0][probe_idx], side_rows[1][target_idx]
            )
        return pa.table({"src": tile["id"], "dst": tile["id"].take(roots)})

    probe_sql = (
        "transform(sequence(0, n_targets - 1), other -> probe * n_targets + other)"
    )
    target_sql = (
        "transform(sequence(0, n_probes - 1), other -> other * n_targets + target)"
    )
    tiles = f"array_union(nvl2(probe, {probe_sql}, array()), nvl2(target, {target_sql}, array()))"
    return materialize(
        members.filter("coalesce(probe, target) IS NOT NULL")
        .join(sets, "id")
        .selectExpr("*", f"explode({tiles}) AS tile")
        .selectExpr(
            *("leader", "tile", "id", "shingles"),
            "probe <=> tile div n_targets AS is_probe",
            "target <=> tile % n_targets AS is_target",
        )
        .groupBy("leader", "tile")
        .applyInArrow(compare_tile, "src BIGINT, dst BIGINT")
    )


def _plan_group_splits(members: DataFrame, size: int, n_sampled: int) -> DataFrame:
    """Return the ``main_core`` and split counts of each group with members outside that core.

    This round compares against ``n_targets`` of the group's ``n_sides`` splits, which is all of
    them if the members outside the core fit in a single split.
    """
    largest_core_sql = (
        "max(struct(if(core IS NULL, 0, weight) AS weight, core)) AS largest"
    )
    split_size_sql = f"least(greatest(outside, {size}), {_WIDE_BLOCKS * size})"
    return (
        members.groupBy("leader", "core")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(F.sum("weight").alias("weight"), expr(largest_core_sql))
        .selectExpr("*", "weight - largest.weight AS outside")
        .filter("outside > 0")
        .selectExpr(
            "*", f"if(weight <= 2 * {split_size_sql}, weight, {split_size_sql}) AS side"
        )
        .selectExpr(
            *("leader", "largest.core AS main_core"),
            *("ceil(outside / side) AS n_probes", "ceil(weight / side) AS n_sides"),
        )
        .selectExpr(
            "*", f"if(n_probes = 1, n_sides, least(n_sides, {n_sampled})) AS n_targets"
        )
    )


def _add_cross_core_links(
    links: DataFrame, cores: DataFrame, sets: DataFrame, percent: int, size: int
) -> DataFrame:
    """Add links between similar ids in ``cores``, skipping pairs already in the same ``core``."""
    prefixes = _prefix_filter_shingles(sets.join(cores, "id", "left_semi"), percent)
    members = _build_candidate_groups(
        materialize(prefixes.selectExpr("id", _set_weight_sql(size), "bucket"))
    )
    hash_sql, n_sampled = "xxhash64(leader, id)", 1
    while True:
        members = members.select("leader", "id", "weight").join(cores, "id", "left")
        split_plans, metrics = measure(
            _plan_group_splits(members, size, n_sampled),
            materialize,
            n_open="count(*)",
            n_unfinished="count_if(n_targets < n_sides)",
        )
        assignments = lookup_join(members, split_plans, "leader").selectExpr(
            "*",
            f"if(core = main_core, NULL, pmod({hash_sql}, n_probes)) AS probe",
            f"if(pmod({hash_sql}, n_sides) < n_targets, pmod({hash_sql}, n_sides), NULL) AS target",
        )
        if metrics["n_open"]:
            links = links.union(_compare_across(assignments, sets, percent))
        if not metrics["n_unfinished"]:
            return links
        members = materialize(assignments.filter("n_targets < n_sides"))
        cores = label_components(links.filter("src != dst")).toDF("id", "core")
        n_sampled *= _SAMPLE_GROWTH


def _verify_candidate_links(
    members: DataFrame, sets: DataFrame, percent: int, size: int
) -> DataFrame:
    """Return links that connect all pairs meeting the threshold within each candidate group."""
    oversized_groups, metrics = measure(
        members.groupBy("leader")
        .agg(ceil(F.sum("weight") / size).alias("n_blocks"))
        .filter("n_blocks > 1"),
        materialize,
        n_unfinished="count_if(n_blocks > 2)",
    )
    assignments = lookup_join(members, oversized_groups, "leader", "left").selectExpr(
        *("leader", "id", "1 AS n_probes", "coalesce(n_blocks, 1) AS n_blocks"),
        "if(id = leader, 0, pmod(xxhash64(leader, id), coalesce(n_blocks, 1))) AS block",
    )
    tile_roots = _compare_blocks(assignments, sets, percent)
    links = tile_roots.selectExpr("id AS src", "root AS dst")
    if not metrics["n_unfinished"]:
        return links
    # If a member belongs to several cores, use the one from the largest candidate group.
    cores = materialize(
        lookup_join(tile_roots, oversized_groups.filter("n_blocks > 2"), "leader")
        .groupBy("id")
        .agg(expr("max(if(in_core, struct(n_blocks, leader), NULL)).leader AS core"))
    )
    return _add_cross_core_links(links, cores, sets, percent, size)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text's set holds its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. ``block_shingles``
    bounds task memory and does not affect the result.

    Texts are never truncated. A row with no words, or with a null text or id, is kept and adds no
    links. Rows with the same id are one document, linked through any of their texts. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    with scratch(docs.sparkSession) as keep:
        signatures = materialize(with_lsh_bands(texts, similarity).drop("text"))
        valid_signatures = signatures.filter("n_shingles > 0 AND id IS NOT NULL")
        representatives = materialize(
            valid_signatures.groupBy("digest").agg(
                F.min("id").alias("id"),
                count("*").alias("n_copies"),
                *(first(name).alias(name) for name in ("n_shingles", "bands")),
            )
        )
        exact_links = lookup_join(
            valid_signatures.selectExpr("digest", "id AS src"),
            representatives.filter("n_copies > 1").selectExpr("digest", "id AS dst"),
            "digest",
            hot=HotKeys.from_counts(representatives, ["digest"], "n_copies"),
        )

        members = _build_candidate_groups(
            representatives.selectExpr(
                "id", _set_weight_sql(block_shingles), "explode(bands) AS bucket"
            )
        )
        candidate_ids = members.select("id").hint("shuffle_hash")
        candidates = prefilter_by_keys(texts, members, "id").join(
            candidate_ids, "id", "left_semi"
        )
        sets = materialize(
            with_shingles(candidates, similarity)
            .dropDuplicates(["id", "digest"])
            .select("id", "shingles", monotonically_increasing_id().alias("set_no"))
        )
        links = _verify_candidate_links(
            members, sets, similarity.percent, block_shingles
        )
        components = connected_components(
            links.union(exact_links.drop("digest")).filter("src != dst")
        )
        return keep(
            signatures.join(components, "id", "left").selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component_id, id) AS component_id",
                "coalesce(component_id = id, true) AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    join_key = unique_column_name(docs, "marked_id")
    clusters = cluster_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    duplicate_ids, metrics = measure(
        clusters.groupBy(col("doc_id").alias(join_key))
        .agg(bool_and("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1"),
        materialize,
        n_repeated="count_if(kept)",
    )
    same_id = col(id_col) == col(join_key)
    retained = docs.join(
        duplicate_ids.select(join_key).hint("shuffle_hash"), same_id, "left_anti"
    )
    if not metrics["n_repeated"]:
        return retained
    repeated = docs.join(
        duplicate_ids.filter("kept").select(join_key), same_id, "left_semi"
    )
    return retained.union(repeated.dropDuplicates([id_col, text_col]))
