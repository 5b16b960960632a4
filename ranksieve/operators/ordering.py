"""Running totals and lag/lead values that scale to groups of any size.

A standard window processes a whole group in one task. Here the rows are first range-partitioned
by ``(keys, order)`` into slices of similar size, so a large group spans many slices. Windows run
within each slice, and one summary row per slice carries values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from ranksieve.workspace import materialize, measure

_SLICE_COLUMN = "_slice"


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns within each ordered group.

    Each mapping is from an output column name to a SQL expression. ``running`` sums it up to and
    including the current row; ``previous`` and ``following`` take its nearest non-null value
    strictly before and after the row. Keys must not be null, and ``order`` must be unique within
    a group. Without keys the whole table is one group. ``df`` is read twice, once to sample the
    partition boundaries.
    """
    partitioned, metrics = measure(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        materialize,
        n_slices=f"coalesce(max({_SLICE_COLUMN}) + 1, 0)",
    )
    slice_keys = [*keys, _SLICE_COLUMN]
    sort_key = f"struct({', '.join(order)})"
    prior_slices_window = _over_clause(
        keys, [_SLICE_COLUMN], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    running_window = _over_clause(slice_keys, order, "ROWS UNBOUNDED PRECEDING")
    slice_window = _over_clause(keys, [_SLICE_COLUMN])
    row_window = _over_clause(slice_keys, order)

    summary_exprs = []
    carry_exprs = []
    output_exprs = []
    for name, expr in (running or {}).items():
        summary_exprs.append(f"sum({expr}) AS {name}")
        carry_exprs.append(f"sum({name}) {prior_slices_window} AS _{name}")
        output_exprs.append(
            f"coalesce(sum({expr}) {running_window}, 0) + coalesce(_{name}, 0) AS {name}"
        )
    for columns, agg_fn, offset_fn in (
        (previous, "max_by", "lag"),
        (following, "min_by", "lead"),
    ):
        for name, expr in (columns or {}).items():
            summary_exprs.append(
                f"{agg_fn}({expr}, if(isnull({expr}), NULL, {sort_key})) AS {name}"
            )
            carry_exprs.append(
                f"{offset_fn}({name}) IGNORE NULLS {slice_window} AS _{name}"
            )
            output_exprs.append(
                f"coalesce({offset_fn}({expr}) IGNORE NULLS {row_window}, _{name}) AS {name}"
            )

    # Only a slice's first and last groups can cross a boundary, leaving at most two rows per slice.
    crosses_boundary = f"coalesce(lag({_SLICE_COLUMN}) {slice_window}, lead({_SLICE_COLUMN}) {slice_window}) IS NOT NULL AS _crosses"
    carry_values = (
        partitioned.groupBy(*slice_keys)
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(*slice_keys, *carry_exprs, crosses_boundary)
        .filter("_crosses")
    )
    n_tasks = max(metrics["n_slices"], df.sparkSession.sparkContext.defaultParallelism)
    return (
        partitioned.repartitionById(n_tasks, _SLICE_COLUMN)
        .join(broadcast(carry_values), slice_keys, "left")
        .selectExpr(*df.columns, *output_exprs)
    )
