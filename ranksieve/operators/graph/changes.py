"""Apply a change log to an edge table.

A ``put`` replaces a pair's edges with a single edge, and a ``remove`` deletes them all. Only the
latest change per pair is applied, ordered by ``changed_at`` and then ``change_id``, so out-of-order
and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide, when

from ranksieve.functions.utc import utc_week
from ranksieve.operators.graph.edges import IS_EDGE, count_edges_by_pair
from ranksieve.operators.graph.pagerank import ALPHA, ITERATIONS
from ranksieve.operators.graph.rank_variants import multi_version_pagerank
from ranksieve.workspace import materialize

_IS_VALID_CHANGE = f"{IS_EDGE} AND op IN ('put', 'remove')"


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with non-null endpoints and a known ``op``."""
    return changes.filter(_IS_VALID_CHANGE)


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, with a rejection ``reason``."""
    reason = expr(f"if({IS_EDGE}, 'unknown_op', 'null_end')")
    return (
        changes.filter(f"({_IS_VALID_CHANGE}) IS NOT TRUE")
        .distinct()
        .withColumn("reason", reason)
    )


def latest_change_agg() -> Column:
    """Return an aggregate that selects each group's latest change as the struct ``last``."""
    return expr(
        "max(struct(changed_at, change_id, op = 'put' AS is_put, weight)) AS last"
    )


def aggregate_edges_by_pair(edges: DataFrame) -> DataFrame:
    """Aggregate edges into the schema that ``merge_changes`` accepts and returns.

    The result has one row per pair, with ``n_edges``, ``total_weight`` and the last applied
    ``change_id`` (initially null). Rank it with ``weight="n_edges"``.
    """
    return (
        edges.filter(IS_EDGE)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_edges"), F.sum("weight").alias("total_weight"))
        .withColumn("change_id", lit(None).cast("bigint"))
    )


def merge_changes(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change log into the output of ``aggregate_edges_by_pair``.

    Both sides of the join have one row per pair.
    """
    latest_changes = (
        get_valid_changes(changes).groupBy("src", "dst").agg(latest_change_agg())
    )
    return (
        pairs.join(latest_changes, ["src", "dst"], "full")
        .filter("last IS NULL OR last.is_put")
        .selectExpr(
            "src",
            "dst",
            "if(last IS NULL, n_edges, 1) AS n_edges",
            "if(last IS NULL, total_weight, last.weight) AS total_weight",
            "coalesce(last.change_id, change_id) AS change_id",
        )
    )


def apply_edge_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes and materialize ``src``, ``dst`` and ``n_edges`` for ranking."""
    return materialize(
        merge_changes(aggregate_edges_by_pair(edges), changes).select(
            "src", "dst", "n_edges"
        )
    )


def build_edge_versions(
    edges: DataFrame, changes: DataFrame, version_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the edge count per pair, with one column for each version of the graph.

    ``version_filters`` maps each version name to a predicate selecting the changes to apply.
    """
    change = expr("struct(changed_at, change_id, int(op = 'put') AS n_edges)")
    latest_changes = (
        get_valid_changes(changes)
        .groupBy("src", "dst")
        .agg(
            *(
                F.max(when(predicate, change)).alias(name)
                for name, predicate in version_filters.items()
            )
        )
    )
    count_exprs = [
        f"coalesce({name}.n_edges, n_edges, 0) AS {name}" for name in version_filters
    ]
    joined = count_edges_by_pair(edges).join(latest_changes, ["src", "dst"], "full")
    return materialize(joined.selectExpr("src", "dst", *count_exprs))


def compute_rank_shift(
    edges: DataFrame,
    changes: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute each vertex's rank before and after the changes, or null where it is absent."""
    version_filters = {"before": lit(False), "after": lit(True)}
    pairs = build_edge_versions(edges, changes, version_filters)
    ranks = multi_version_pagerank(pairs, list(version_filters), alpha, iterations)
    return ranks.withColumn("growth", try_divide("rank_after", "rank_before"))


def list_change_weeks(changes: DataFrame) -> list[date]:
    """Collect the Monday of each UTC week in the change log (at most 53 per year)."""
    return sorted(
        row[0] for row in changes.select(utc_week("changed_at")).distinct().collect()
    )


def compute_weekly_ranks(
    edges: DataFrame,
    changes: DataFrame,
    weeks: Sequence[date],
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute end-of-week ranks (``week_start``, ``id``, ``rank``) for a small number of weeks."""
    weeks_by_version = {f"week_{week:%Y%m%d}": week for week in weeks}
    version_filters = {
        name: utc_week("changed_at") <= week for name, week in weeks_by_version.items()
    }
    pairs = build_edge_versions(edges, changes, version_filters)
    stack_args = ", ".join(
        f"DATE '{week}', rank_{name}" for name, week in weeks_by_version.items()
    )
    return (
        multi_version_pagerank(pairs, list(weeks_by_version), alpha, iterations)
        .selectExpr(
            f"stack({len(weeks_by_version)}, {stack_args}) AS (week_start, rank)", "id"
        )
        .filter("rank IS NOT NULL")
        .select("week_start", "id", "rank")
    )
