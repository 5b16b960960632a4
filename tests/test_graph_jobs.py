"""Tests for ranking job output, interruption and recovery."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from ranksieve.jobs import ranking
from ranksieve.jobs.edge_loading import (
    ADJACENCY_SCHEMAS,
    build_adjacency,
    merge_change_log,
)
from ranksieve.operators.graph.changes import aggregate_edges_by_pair, merge_changes
from ranksieve.sources.tables import read_table
from ranksieve.sources.text_files import write_ranks
from ranksieve.sources.versioned import VersionedTables
from tests import brute_force
from tests.helpers import at, read_files_by_path, make_df, collect_sorted_rows


@pytest.fixture
def edge_lists(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.txt").write_bytes(b"10 9 1\r\n9 -1 1\r-1 10\n")
    (input_dir / "b.txt").write_bytes(b"# not an edge\n2 10 5")
    return input_dir


def test_rank_text_files_writes_ranks_and_quarantines_invalid_lines(
    spark, edge_lists, tmp_path
):
    files_before = read_files_by_path(edge_lists)
    output_dir = tmp_path / "out"
    ranking.rank_text_files(
        spark, 0.5, 1, 0.125, str(edge_lists), str(output_dir), f"{tmp_path}/bad"
    )

    text = "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))
    assert text == "-1\t0.25\n9\t0.25\n10\t0.375\n"
    assert read_files_by_path(edge_lists) == files_before
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert collect_sorted_rows(quarantined_df, "line_text", "reason") == [
        ("# not an edge", "not_integer")
    ]
    with pytest.raises(FileExistsError):
        ranking.rank_text_files(spark, 0.5, 1, 0, str(edge_lists), str(output_dir))


def test_invalid_line_fails_job_without_quarantine_path(spark, edge_lists, tmp_path):
    with pytest.raises(ValueError, match="not an edge.*b.txt"):
        ranking.rank_text_files(spark, 0.15, 1, 0, str(edge_lists), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_build_adjacency_records_vertex_count(spark, edge_lists, tmp_path):
    output_dir = f"{tmp_path}/out"
    assert build_adjacency(spark, str(edge_lists), output_dir, f"{tmp_path}/bad") == 4
    assert VersionedTables(spark, output_dir, ADJACENCY_SCHEMAS).notes == {
        "n_vertices": 4
    }
    with pytest.raises(FileExistsError):
        build_adjacency(spark, str(edge_lists), output_dir)


def test_exported_ranks_are_globally_sorted_and_round_trip_exactly(spark, tmp_path):
    ranks_df = spark.range(-150, 150).selectExpr(
        "id * 7 AS id", "exp(-abs(id) / 7) AS rank"
    )
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "25")
    try:
        write_ranks(ranks_df.repartition(3), f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")

    assert len(list((tmp_path / "out").glob("part-*"))) >= 12
    assert collect_sorted_rows(
        ranking.read_numbered_ranks(spark, f"{tmp_path}/out")
    ) == [
        (*row, line_no)
        for line_no, row in enumerate(collect_sorted_rows(ranks_df), start=1)
    ]


def test_interrupted_run_resumes_from_last_committed_iteration(spark, tmp_path):
    edges = [(1, 2), (1, 3), (2, 3), (4, 1)]
    run_dir = str(tmp_path)
    ranking.init_ranking_run(make_df(spark, "graph_edges", edges), run_dir, alpha=0.3)
    ranking.resume_ranking_run(spark, run_dir, iterations=2)
    with patch.object(VersionedTables, "commit", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            ranking.resume_ranking_run(spark, run_dir, iterations=4)

    with patch.object(ranking, "advance", wraps=ranking.advance) as advance_spy:
        ranks_df = ranking.resume_ranking_run(spark, run_dir, iterations=4)

    assert advance_spy.call_count == 2
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.pagerank(edges, 0.3, 4)
    )
    with pytest.raises(ValueError):
        ranking.resume_ranking_run(spark, run_dir, iterations=3)


def test_change_log_merge_is_idempotent(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "edge_changes")
    edge_pairs_df = aggregate_edges_by_pair(read_table(spark, odd_dir, "graph_edges"))
    merged_df = merge_change_log(
        edge_pairs_df, changes_df, f"{tmp_path}/out", f"{tmp_path}/bad"
    )

    assert collect_sorted_rows(
        merge_changes(merged_df, changes_df)
    ) == collect_sorted_rows(merged_df)
    reasons_df = spark.read.parquet(f"{tmp_path}/bad").select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [("null_end",), ("unknown_op",)]


def test_backfill_overwrites_only_requested_week(spark, tmp_path):
    changes_df = make_df(
        spark,
        "edge_changes",
        [(1, "put", 2, 3, 1, at(1)), (2, "put", 3, 4, 1, at(170))],
    )
    first_week = date(2024, 3, 4)
    second_week = date(2024, 3, 11)

    def backfill(edges, weeks=None):
        edges_df = make_df(spark, "graph_edges", edges)
        return ranking.backfill_history(
            edges_df, changes_df, str(tmp_path), weeks, iterations=1
        )

    backfill([(1, 2)])
    history_df = backfill([(9, 2)], [second_week])

    assert collect_sorted_rows(history_df, "week_start", "id") == [
        *((first_week, vertex) for vertex in (1, 2, 3)),
        *((second_week, vertex) for vertex in (2, 3, 4, 9)),
    ]
