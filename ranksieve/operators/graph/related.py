"""Approximate personalised PageRank for many origins using weighted random walks.

A vertex's score is its visit frequency in a random walk that restarts at the origin with
probability ``alpha`` at each step, and always from a dangling vertex. This equals the vertex's
share of visits on a single walk from the origin, with a visit after ``t`` steps weighted by
``(1 - alpha)**t``.

Each origin starts with one row representing a group of walkers. A group splits evenly across the
out-links while it is large enough, so the early steps, which determine the top scores, are exact. A
group smaller than the out-degree samples links by index, which avoids expanding all of a hub's
links. Work per origin is bounded by the walker count, regardless of the graph. All randomness is
hash-based, so task retries are deterministic.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from ranksieve.operators.graph.edges import IS_LINK, degrees
from ranksieve.operators.graph.pagerank import ALPHA
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.skew import HotKeys, lookup_join, will_be_broadcast
from ranksieve.workspace import materialize, measure, scratch

# With this many walkers per origin, 99% of the reported scores have an error below about 0.006.
WALKERS = 1000

# Steps per walk segment. After each segment, walks are materialized and walkers with the same
# origin and current vertex are merged.
STEPS_PER_LEG = 6

ROWS_PER_TASK = 2_000_000

_LINK = ["id", "link_no"]


def _hash_uniform_sql(*exprs: object) -> str:
    """Build SQL that hashes the given expressions to a deterministic uniform value in [0, 1)."""
    return f"(pmod(xxhash64({', '.join(map(str, exprs))}), {1 << 40}) / {1 << 40})"


def _index_out_links(edges: DataFrame, out_degrees: DataFrame) -> DataFrame:
    """Return out-links as ``id``, zero-based ``link_no``, ``dst`` and the target's out-degree."""
    links = edges.filter(IS_LINK).select("src", "dst")
    hot_keys = HotKeys.from_counts(out_degrees, ["id"], "out_degree")
    is_hot_src = hot_keys.n_salts(["src"]) > 1
    row_number_sql = (
        "bigint(row_number() OVER (PARTITION BY src ORDER BY dst)) AS n_so_far"
    )
    indexed_links = links.filter(~is_hot_src).selectExpr("*", row_number_sql)
    if hot_keys.tiers:
        # Only hot keys have too many links for one task and justify a multi-pass ordered scan.
        hot_links = materialize(
            links.filter(is_hot_src).withColumn("row", monotonically_increasing_id())
        )
        indexed_hot_links = ordered_scan(
            hot_links, ["src"], ["dst", "row"], running={"n_so_far": "1"}
        )
        indexed_links = indexed_links.unionByName(indexed_hot_links.drop("row"))
    dst_degrees = out_degrees.toDF("dst", "dst_degree")
    return materialize(
        lookup_join(indexed_links, dst_degrees, "dst", like=links).selectExpr(
            "src AS id", "n_so_far - 1 AS link_no", "dst", "dst_degree"
        )
    )


def _step(walks: DataFrame, links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Advance all walks by one link. Terminated walks retain their row and path."""
    branches = walks.selectExpr(
        "*", "greatest(least(out_degree, floor(walkers)), 1) AS n_ways"
    ).selectExpr("*", "explode(sequence(0, n_ways - 1)) AS way")
    # Terminated walks get a pseudorandom negative join key, which matches no link and avoids skew.
    link_no_sql = f"""
        if(out_degree = 0, luck | {-(1 << 63)},
           least(floor((way + {_hash_uniform_sql("luck")}) * out_degree / n_ways), out_degree - 1))"""
    keyed_walks = branches.selectExpr(
        "origin_id",
        "id",
        f"{link_no_sql} AS link_no",
        "walkers / n_ways AS walkers",
        "xxhash64(luck, way) AS luck",
        "trail",
    )
    joined = hot_keys.scatter(keyed_walks, ["id"], ["luck"]).join(
        links, hot_keys.salted(_LINK), "left"
    )
    return joined.selectExpr(
        "origin_id",
        "dst AS id",
        "coalesce(dst_degree, 0) AS out_degree",
        "walkers",
        "luck",
        "array_append(trail, dst) AS trail",
    )


def _resample_walkers(
    walks: DataFrame, survival_prob: float, segment: int
) -> DataFrame:
    """Merge active walkers by origin and vertex, then downsample, preserving the expected count."""
    return (
        walks.filter("out_degree > 0")
        .groupBy("origin_id", "id", "out_degree")
        .agg((F.sum("walkers") * survival_prob).alias("walkers"))
        .filter(f"walkers > {_hash_uniform_sql(segment, 'origin_id', 'id')}")
        .withColumn("walkers", expr("greatest(walkers, 1)"))
    )


def _simulate_visits(
    frontier: DataFrame, links: DataFrame, hot_keys: HotKeys, alpha: float
) -> DataFrame:
    """Simulate the walks and return each visit as ``origin_id``, ``id`` and weighted ``walkers``.

    Walkers are resampled after each segment, and the simulation runs until none remain.
    """
    survival_prob = (1 - alpha) ** STEPS_PER_LEG
    weight = col("walkers") * F.pow(lit(1 - alpha), col("step") + 1)
    visit_dfs = [frontier.select("origin_id", "id", "walkers")]
    for segment in count(1):
        walks = frontier.selectExpr(
            "*",
            f"xxhash64(origin_id, id, {segment}) AS luck",
            "cast(array() AS ARRAY<BIGINT>) AS trail",
        )
        for _ in range(STEPS_PER_LEG):
            walks = _step(walks, links, hot_keys)
        walks, stats = measure(
            walks.drop("luck"), materialize, n_going="count_if(out_degree > 0)"
        )
        visits = walks.selectExpr(
            "origin_id", "walkers", "posexplode(trail) AS (step, id)"
        )
        visit_dfs.append(
            visits.filter("id IS NOT NULL").select("origin_id", "id", weight)
        )
        if not stats["n_going"]:
            return reduce(DataFrame.union, visit_dfs)
        frontier = _resample_walkers(walks, survival_prob, segment)


def _compute_visit_scores(
    visits: DataFrame, min_score: float, n_walkers: int
) -> DataFrame:
    """Return each vertex's share of an origin's weighted visits, if at least ``min_score``."""
    origin_totals = visits.groupBy("origin_id").agg(F.sum("walkers").alias("trip_time"))
    return (
        visits.groupBy("origin_id", "id")
        .agg(F.sum("walkers").alias("time"))
        # The initial visit makes each origin's total at least n_walkers, so this pre-filter is safe
        # and leaves few vertices per origin to join.
        .filter(col("time") >= min_score * n_walkers)
        .join(origin_totals, "origin_id")
        .selectExpr("origin_id", "id", "time / trip_time AS score_estimate")
        .filter(col("score_estimate") >= min_score)
    )


def find_related_pages(
    edges: DataFrame,
    origins: DataFrame,
    min_score: float,
    alpha: float = ALPHA,
    n_walkers: int = WALKERS,
) -> DataFrame:
    """For each ``id`` in ``origins``, return vertices estimated to score at least ``min_score``."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    vertices, stats = measure(
        degrees(edges), materialize, n_links="coalesce(sum(out_degree), 0)"
    )
    frontier = vertices.join(origins, "id", "left_semi").selectExpr(
        "id AS origin_id", "id", "out_degree", f"double({n_walkers}) AS walkers"
    )
    # Each origin row fans out into many walks, so size the partitions by the walk count.
    n_rows = stats["n_links"] + frontier.count() * n_walkers
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )

    hot_keys = HotKeys.from_counts(
        vertices, ["id"], "try_divide(in_degree, out_degree)"
    )
    links = hot_keys.replicate(
        _index_out_links(edges, vertices.select("id", "out_degree")), ["id"]
    )
    if not will_be_broadcast(links):
        join_keys = hot_keys.salted(_LINK)
        links = (
            links.repartition(n_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
    try:
        with scratch(edges.sparkSession) as save_result:
            visits = _simulate_visits(
                frontier.repartition(n_partitions, "origin_id"), links, hot_keys, alpha
            )
            return save_result(_compute_visit_scores(visits, min_score, n_walkers))
    finally:
        links.unpersist()
