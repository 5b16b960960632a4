"""Streaming jobs over edge change events: latest edge state and in-link burst detection.

Events may be duplicated or arrive arbitrarily late. They are deduplicated, and late data is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from ranksieve.functions.utc import MICROS_PER_DAY
from ranksieve.operators.graph.changes import latest_change_agg, get_valid_changes
from ranksieve.operators.graph.edges import IS_LINK
from ranksieve.sources.versioned import PARTITION, VersionedTables
from ranksieve.streaming.runner import start_versioned_stream
from ranksieve.workspace import materialize

_PERIOD_KEYS = ["period_start", "dst"]

open_tables = partial(
    VersionedTables,
    schemas={
        "states": (
            "src BIGINT, dst BIGINT, change_id BIGINT, is_live BOOLEAN, weight INT, "
            "n_changes BIGINT"
        ),
        "puts": "changed_at TIMESTAMP, src BIGINT, dst BIGINT",
        "bursts": "period_start TIMESTAMP, dst BIGINT, n_puts BIGINT, n_sources BIGINT",
    },
)


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each edge, which is the row with the highest ``n_changes``."""
    latest_state = expr(
        "max_by(struct(change_id, is_live, weight, n_changes), n_changes) AS state"
    )
    return (
        states.groupBy("src", "dst").agg(latest_state).select("src", "dst", "state.*")
    )


def track_edge_states(
    changes: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest state of each edge. Each micro-batch writes only the edges it updates."""
    states = (
        get_valid_changes(changes)
        .dropDuplicates(["change_id"])
        .groupBy("src", "dst")
        .agg(latest_change_agg(), count("*").alias("n_changes"))
        .selectExpr(
            "src",
            "dst",
            "last.change_id",
            "last.is_put AS is_live",
            "if(last.is_put, last.weight, NULL) AS weight",
            "n_changes",
        )
    )

    def apply_batch(tables: VersionedTables, updated_states: DataFrame) -> None:
        tables.append("states", updated_states)

    return start_versioned_stream(
        states, root, open_tables, apply_batch, output_mode="update", every=every
    )


def read_edge_states(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest state and change count of each edge seen by ``track_edge_states``."""
    return _get_latest_states(open_tables(spark, root).read("states"))


def _get_max_burst_counts(bursts: DataFrame) -> DataFrame:
    """Return the maximum counts per window and target. Counts only grow, so these are the latest."""
    return bursts.groupBy(*_PERIOD_KEYS).agg(
        *(F.max(c).alias(c) for c in ("n_puts", "n_sources"))
    )


def _week_index(timestamp_col: str) -> Column:
    return expr(f"unix_micros({timestamp_col}) div {7 * MICROS_PER_DAY}")


def _with_week_partition(puts: DataFrame) -> DataFrame:
    return puts.select(
        "changed_at", "src", "dst", _week_index("changed_at").alias(PARTITION)
    )


def track_bursts(
    changes: DataFrame,
    root: str,
    min_sources: int,
    period: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Track sliding windows in which at least ``min_sources`` distinct sources link to a target.

    Streaming state holds only the change IDs used to deduplicate puts. Each micro-batch appends its
    puts, recomputes counts for the affected windows and targets, and appends those that meet the
    threshold. It reads only the weekly partitions that overlap those windows, so its cost does not
    grow with the history.
    """
    puts = changes.filter(f"op = 'put' AND {IS_LINK}").dropDuplicates(["change_id"])
    window = F.window("changed_at", period, slide)
    period_start = window["start"].alias("period_start")

    def apply_batch(tables: VersionedTables, new_puts: DataFrame) -> None:
        appended_puts = tables.append("puts", _with_week_partition(new_puts))
        periods = appended_puts.select(
            period_start, window["end"].alias("period_end"), "dst"
        )
        affected_periods = materialize(periods.distinct())
        weeks = affected_periods.select(
            explode(sequence(_week_index("period_start"), _week_index("period_end")))
        )
        counts = (
            tables.read_partitions(
                "puts", [week for (week,) in weeks.distinct().collect()]
            )
            .select(period_start, "dst", "src")
            .groupBy(*_PERIOD_KEYS, "src")
            .count()
            .join(affected_periods, _PERIOD_KEYS, "left_semi")
            .groupBy(*_PERIOD_KEYS)
            .agg(F.sum("count").alias("n_puts"), count("*").alias("n_sources"))
        )
        tables.append("bursts", counts.filter(col("n_sources") >= min_sources))

    return start_versioned_stream(puts, root, open_tables, apply_batch, every=every)


def read_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Return the bursts detected by ``track_bursts`` so far, including those in open windows."""
    return _get_max_burst_counts(open_tables(spark, root).read("bursts"))


def compact_changes(spark: SparkSession, root: str) -> None:
    """Compact the tables, dropping superseded rows to speed up reads. The stream must be stopped."""
    tables = open_tables(spark, root)
    for table, compact_fn in (
        ("states", _get_latest_states),
        ("bursts", _get_max_burst_counts),
        ("puts", _with_week_partition),
    ):
        if tables.has(table):
            tables.replace(table, compact_fn(tables.read(table)))
    tables.commit()
