"""Tests for versioned tables, file tree I/O and the shared working directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from ranksieve.sources import versioned
from ranksieve.sources.file_trees import read_file_tree, write_file_tree
from ranksieve.sources.filesystem import exists
from ranksieve.workspace import materialize, scratch, get_shared_folder
from tests.helpers import read_files_by_path, make_df, md5, collect_sorted_rows

KEY_VALUE_SCHEMA = "k INT, v BIGINT"
PIECES_SCHEMA = "file_path STRING, seq INT, data BINARY"


@pytest.fixture
def open_tables(spark, tmp_path):
    return lambda: versioned.VersionedTables(
        spark, f"{tmp_path}/my tables", {"t": KEY_VALUE_SCHEMA}
    )


def test_readers_see_only_committed_versions(spark, open_tables):
    writer = open_tables()
    writer.append("t", make_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    assert collect_sorted_rows(open_tables().read("t")) == []
    writer.commit()
    snapshot_df = open_tables().read("t")

    writer.replace("t", make_df(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
    writer.commit(step=2)

    assert collect_sorted_rows(snapshot_df) == [(1, 1)]
    assert collect_sorted_rows(open_tables().read("t")) == [(2, 2)]
    assert open_tables().notes == {"step": 2}


def test_conflicting_concurrent_commit_fails(open_tables):
    first_writer = open_tables()
    second_writer = open_tables()
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")


def test_exclude_rewrites_only_partitions_with_matching_keys(spark, open_tables):
    tables = open_tables()
    df = spark.range(6).selectExpr("int(id) AS k", "id AS v", "id div 2 AS partition")
    tables.append("t", df)
    original_files = collect_sorted_rows(
        tables.read("t").filter("k < 2"), "input_file_name()"
    )

    tables.exclude("t", make_df(spark, "k INT", [(2,), (4,), (5,), (9,)]))
    tables.commit()

    result_df = open_tables().read("t")
    assert collect_sorted_rows(result_df) == [(0, 0), (1, 1), (3, 3)]
    assert (
        collect_sorted_rows(result_df.filter("k < 2"), "input_file_name()")
        == original_files
    )


def test_exclude_supports_attached_and_unpartitioned_directories(
    spark, open_tables, tmp_path
):
    external_dir = tmp_path / "t" / "looks like" / "partition=1"
    make_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 2)]).write.parquet(str(external_dir))
    files_before = read_files_by_path(external_dir)
    tables = open_tables()
    tables.attach("t", str(external_dir))
    tables.exclude("t", make_df(spark, "k INT", [(1,)]))
    tables.append("t", make_df(spark, KEY_VALUE_SCHEMA, [(3, 3), (4, 4)]))
    tables.exclude("t", make_df(spark, "k INT", [(3,)]))

    assert collect_sorted_rows(tables.read("t")) == [(2, 2), (4, 4)]
    assert read_files_by_path(external_dir) == files_before


def test_exclude_copies_only_affected_files_from_attached_directory(
    spark, open_tables, tmp_path
):
    external_dir = tmp_path / "100% + more"
    spark.range(0, 9, 1, 3).selectExpr("int(id) AS k", "id AS v").write.parquet(
        str(external_dir)
    )
    tables = open_tables()
    tables.attach("t", str(external_dir))

    for keys_to_delete, n_external_rows in (([0], 6), ([3, 4, 5], 3), ([1, 7], 0)):
        tables.exclude("t", make_df(spark, "k INT", zip(keys_to_delete)))
        assert (
            tables.read("t").filter("_metadata.file_path LIKE '%more/%'").count()
            == n_external_rows
        )

    assert collect_sorted_rows(tables.read("t"), "k") == [(2,), (6,), (8,)]


def test_scratch_deletes_intermediate_files_and_preserves_kept_results(spark):
    with scratch(spark) as keep:
        intermediate_df = materialize(spark.range(3))
        result_df = keep(intermediate_df)
    assert not any(exists(spark, file) for file in intermediate_df.inputFiles())
    assert result_df.count() == 3


def test_file_tree_with_unusual_paths_round_trips(spark, tmp_path):
    files = {
        "_SUCCESS": b"",
        ".git/.x.crc": b"\xff\x00",
        "a b/100%25 #1+[?]*:.gz": b"not compressed",
        "a b/\N{SNOWMAN}/1/2/3/deep": b"0123456789",
        "a b/z/A": b"upper",
        "a b/z/a": b"lower",
    }
    pieces = [(p, 2, data[3:]) for p, data in files.items()]
    pieces += [(p, 1, data[:3]) for p, data in files.items()]
    root = tmp_path / "my tree %20"

    manifest_df = write_file_tree(make_df(spark, PIECES_SCHEMA, pieces), str(root))
    (root / "an empty folder").mkdir()

    assert read_files_by_path(root) == files
    assert list(tmp_path.iterdir()) == [root]
    assert collect_sorted_rows(manifest_df) == sorted(
        (p, len(data), md5(data)) for p, data in files.items()
    )
    assert dict(read_file_tree(spark, str(root), folders_per_task=1).collect()) == files


@pytest.mark.parametrize("path", ["../escaped", "/absolute", "a//b", "a/./b", "a/", ""])
def test_write_file_tree_rejects_unsafe_or_unnormalized_paths(spark, tmp_path, path):
    with pytest.raises(PySparkException, match="not a plain relative path"):
        write_file_tree(
            make_df(spark, PIECES_SCHEMA, [(path, 0, b"x")]), f"{tmp_path}/tree"
        )
    assert read_files_by_path(tmp_path) == {}


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_mock_session("local[4]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))
