"""Streaming jobs that maintain vertex degrees and PageRank from edge-list lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ranksieve.functions.measures import sum_columns
from ranksieve.operators.graph.edge_lines import (
    get_valid_edges,
    parse_edge_lines,
    get_rejected_lines,
)
from ranksieve.operators.graph.edges import degrees
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    validate_pagerank_params,
    pagerank,
)
from ranksieve.sources.versioned import VersionedTables
from ranksieve.streaming.runner import start_versioned_stream

open_tables = partial(
    VersionedTables,
    schemas={
        "degrees": "id BIGINT, out_degree BIGINT, in_degree BIGINT, self_loops BIGINT",
        "quarantine": "file_name STRING, line_text STRING, reason STRING",
        "edges": "src BIGINT, dst BIGINT",
        "ranks": "id BIGINT, rank DOUBLE",
    },
)


def _summed(increments: DataFrame) -> DataFrame:
    return increments.groupBy("id").agg(
        *sum_columns("out_degree", "in_degree", "self_loops")
    )


def track_degrees(
    lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update vertex degrees incrementally and write invalid lines to the ``quarantine`` table.

    Degrees are additive, so each micro-batch appends only its own counts and the query is stateless.
    """

    def apply_batch(tables: VersionedTables, parsed_lines: DataFrame) -> None:
        tables.append("quarantine", get_rejected_lines(parsed_lines))
        tables.append("degrees", degrees(get_valid_edges(parsed_lines)))

    return start_versioned_stream(
        parse_edge_lines(lines), root, open_tables, apply_batch, every=every
    )


def read_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Return vertex degrees summed over all micro-batches committed by ``track_degrees``."""
    return _summed(open_tables(spark, root).read("degrees"))


def compact_degrees(spark: SparkSession, root: str) -> None:
    """Compact the per-batch counts into totals to speed up reads. The stream must be stopped."""
    tables = open_tables(spark, root)
    tables.replace("degrees", _summed(tables.read("degrees")))
    tables.replace("quarantine", tables.read("quarantine"))
    tables.commit()


def refresh_ranks(
    lines: DataFrame,
    root: str,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's valid edges and recompute PageRank over the full graph.

    Edges and ranks are committed atomically, so readers always see complete ranks.
    """
    validate_pagerank_params(alpha, iterations)

    def apply_batch(tables: VersionedTables, edges: DataFrame) -> None:
        tables.append("edges", edges)
        tables.replace("ranks", pagerank(tables.read("edges"), alpha, iterations))

    edges = get_valid_edges(parse_edge_lines(lines))
    return start_versioned_stream(edges, root, open_tables, apply_batch, every=every)


def read_published_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest ranks published by ``refresh_ranks``."""
    return open_tables(spark, root).read("ranks")
