"""Jobs that run PageRank on a graph and save the ranks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs.edge_loading import read_edges
from ranksieve.operators.graph.changes import list_change_weeks, compute_weekly_ranks
from ranksieve.operators.graph.link_graph import LinkGraph, prepare_graph
from ranksieve.operators.graph.pagerank import (
    ALPHA,
    ITERATIONS,
    RankSpec,
    filter_above_threshold,
    advance,
    validate_pagerank_params,
    pagerank,
    init_state_from_ranks,
    init_uniform_state,
)
from ranksieve.operators.graph.rank_variants import warm_start_pagerank
from ranksieve.operators.ordering import ordered_scan
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.text_files import read_ranks, write_ranks
from ranksieve.sources.versioned import VersionedTables
from ranksieve.workspace import scratch, write_table

RUN_SCHEMAS = {
    "vertices": "id BIGINT, out_rows BIGINT, out_weight BIGINT, in_weight BIGINT",
    "links": "src BIGINT, dst BIGINT, weight INT",
    "state": "id BIGINT, is_dangling BOOLEAN, rank DOUBLE",
    "ranks": "id BIGINT, rank DOUBLE",
}
HISTORY_SCHEMAS = {"ranks": "week_start DATE, id BIGINT, rank DOUBLE"}

# Number of weeks ranked in one pass. Each week adds a few columns to every row.
WEEKS_PER_PASS = 8


def rank_text_files(
    spark: SparkSession,
    alpha: float,
    iterations: int,
    threshold: float,
    input_path: str,
    output: str,
    quarantine: str | None = None,
) -> None:
    """Rank edge-list text files, and write the ranks above ``threshold`` as text to a new folder.

    The input is not modified. All failures propagate to the caller, including invalid lines
    unless a ``quarantine`` folder is given.
    """
    validate_pagerank_params(alpha, iterations)
    if math.isnan(threshold):
        raise ValueError("threshold must be a number")
    require_path_absent(spark, output)
    with scratch(spark):
        ranks = pagerank(read_edges(spark, input_path, quarantine), alpha, iterations)
        write_ranks(filter_above_threshold(ranks, threshold), output)


def read_numbered_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported ranks and add a ``line_no`` that runs across the files in name order."""
    # Within a file split, row ids increase in line order.
    sort_key_sql = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"
    lines = read_ranks(spark, folder).selectExpr(
        "id", "rank", f"{sort_key_sql} AS place"
    )
    return ordered_scan(lines, [], ["place"], running={"line_no": "1"}).drop("place")


def init_ranking_run(edges: DataFrame, folder: str, alpha: float = ALPHA) -> None:
    """Prepare a graph for ranking and save it to a new folder for ``resume_ranking_run``."""
    validate_pagerank_params(alpha)
    run = VersionedTables(edges.sparkSession, folder, RUN_SCHEMAS)
    if run.version:
        raise FileExistsError(f"{folder} already holds a run")
    with scratch(run.spark):
        vertices, links = prepare_graph(edges)
        run.append("vertices", vertices)
        run.append("links", links)
    run.commit(alpha=alpha, iterations_done=0)


def resume_ranking_run(spark: SparkSession, folder: str, iterations: int) -> DataFrame:
    """Resume a saved run up to a total of ``iterations``, then save and return the final ranks.

    Each iteration is committed once it is fully written, so a retry after any interruption
    skips completed iterations and ignores partial output.
    """
    run = VersionedTables(spark, folder, RUN_SCHEMAS)
    if not run.version:
        raise FileNotFoundError(f"there is no ranking run at {folder}")
    iterations_done = run.notes["iterations_done"]
    if iterations < iterations_done:
        raise ValueError(f"the run at {folder} is already past iteration {iterations}")

    rank_specs = [RankSpec(alpha=run.notes["alpha"])]
    with LinkGraph(run.read("vertices"), run.read("links")) as graph:
        state = (
            init_state_from_ranks(run.read("state"))
            if iterations_done
            else init_uniform_state(graph)
        )
        for iteration in range(iterations_done + 1, iterations + 1):
            state = advance(
                graph, state, rank_specs, save=partial(run.replace, "state")
            )
            run.commit(iterations_done=iteration)
    ranks = run.replace("ranks", state.ranks.select("id", "rank"))
    run.commit()
    return ranks


def update_ranks(
    edges: DataFrame,
    ranks_path: str,
    output: str,
    iterations: int,
    alpha: float = ALPHA,
    weight: str = "1",
) -> DataFrame:
    """Rank an updated graph, warm-starting from its previous ranks, and write a new table."""
    spark = edges.sparkSession
    require_path_absent(spark, output)
    previous_ranks = spark.read.schema(RUN_SCHEMAS["ranks"]).parquet(ranks_path)
    with scratch(spark), LinkGraph.from_edges(edges, weight) as graph:
        return write_table(
            warm_start_pagerank(graph, previous_ranks, iterations, alpha), output
        )


def backfill_history(
    edges: DataFrame,
    changes: DataFrame,
    folder: str,
    weeks: Sequence[date] | None = None,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Save the end-of-week ranks for ``weeks``, and return the full history.

    ``weeks`` defaults to every week in the change log. The table is partitioned by week, and
    rerunning a week overwrites only that partition.
    """
    weeks = list_change_weeks(changes) if weeks is None else sorted(set(weeks))
    if any(week.weekday() for week in weeks):
        raise ValueError("weeks are named by their Monday")
    history = VersionedTables(edges.sparkSession, folder, HISTORY_SCHEMAS)
    for week_batch in batched(weeks, WEEKS_PER_PASS):
        with scratch(history.spark):
            ranks = compute_weekly_ranks(edges, changes, week_batch, alpha, iterations)
            history.replace_partitions("ranks", ranks, "week_start", week_batch)
        history.commit()
    return history.read("ranks")
