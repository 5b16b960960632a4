"""Tests that jobs clean up all scratch tables except the one backing their result."""

from __future__ import annotations

from pathlib import Path

import pytest

from ranksieve.jobs import ranking, removal
from ranksieve.operators.graph.mirrors import rank_with_mirrors_merged
from ranksieve.operators.graph.rank_reports import compute_link_flow
from ranksieve.plans.inputs import create_writable_store
from ranksieve.plans.usage import store_similar_files
from ranksieve.sources.filesystem import get_arrow_filesystem, qualify_path
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path
from tests.helpers import make_df


@pytest.fixture
def n_left(spark):
    """Return a function that counts the remaining scratch tables created during the test."""
    scratch_dir = Path(
        get_arrow_filesystem(qualify_path(spark, new_scratch_path(spark, "any")))[1]
    ).parent
    existing_tables = set(scratch_dir.glob("step*"))
    return lambda: len(set(scratch_dir.glob("step*")) - existing_tables)


@pytest.fixture
def edges(spark):
    return make_df(spark, "src BIGINT, dst BIGINT", [(1, 2), (2, 3), (3, 1), (3, 2)])


def test_rank_text_files_leaves_no_scratch_tables(spark, tmp_path, n_left):
    (tmp_path / "edges.txt").write_text("1 2 1\n2 1 1\n")
    ranking.rank_text_files(
        spark, 0.15, 1, 0, f"{tmp_path}/edges.txt", f"{tmp_path}/ranks"
    )
    assert n_left() == 0
    assert ranking.read_numbered_ranks(spark, f"{tmp_path}/ranks").count() == 2


def test_backfill_history_leaves_no_scratch_tables(spark, odd_dir, tmp_path, n_left):
    edges, changes = (
        read_table(spark, odd_dir, name) for name in ("graph_edges", "edge_changes")
    )
    history = ranking.backfill_history(
        edges, changes, f"{tmp_path}/history", iterations=1
    )
    assert n_left() == 0 and history.count()


def test_mirror_merge_keeps_only_result_table(spark, edges, n_left):
    contents = make_df(
        spark, "id BIGINT, content_key BINARY", [(1, b"same"), (2, b"same")]
    )
    ranks = rank_with_mirrors_merged(edges, contents, iterations=1)
    assert n_left() == 1 and ranks.count() == 2


def test_link_flow_keeps_only_result_table(edges, n_left):
    flows = compute_link_flow(edges, iterations=1)
    assert n_left() == 1 and flows.count() == 4


def test_delete_keeps_only_result_table(spark, odd_dir, tmp_path, n_left):
    requests = read_table(spark, odd_dir, "store_requests")
    released = removal.delete(
        requests, create_writable_store(spark, odd_dir), f"{tmp_path}/unmatched"
    )
    assert n_left() == 1 and released.count()


def test_store_similar_files_keeps_only_result_table(spark, odd_dir, n_left):
    store_similar_files(spark, odd_dir).collect()
    assert n_left() == 1
