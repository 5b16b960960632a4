"""End-to-end CLI tests, from argument parsing to exit code."""

from __future__ import annotations

from pathlib import Path

import pytest

from ranksieve.cli import main
from ranksieve.workspace import new_scratch_path
from tests.helpers import read_files_by_path


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns (exit code, output)."""

    def run_command(command_line: str) -> tuple[int, str]:
        exit_code = main(
            [arg.replace("~", str(tmp_path)) for arg in command_line.split()]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_missing_arguments_are_rejected(run):
    with pytest.raises(SystemExit, match="2"):
        run("rank 0.15 5 0.001 ~/in")


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("rank 1.5 5 0 ~/in ~/out", "alpha"),
        ("rank 0.15 -1 0 ~/in ~/out", "iterations"),
        ("rank 0.15 1 0 ~/in ~/out", "does not exist"),
        ("adjacency ~/in ~", "already exists"),
        ("upload 15 512 1024 ~/in ~/store", "even"),
        ("upload 16 512 1024 ~/in ~/store", "does not exist"),
        ("report ~/store", "no store"),
        ("query nonsense ~/in ~/out", "unknown query"),
    ],
)
def test_failed_job_prints_error_and_returns_exit_code_1(run, line, complaint):
    exit_code, output = run(line)
    assert exit_code == 1 and complaint in output


def test_rank_single_file(run, tmp_path):
    (tmp_path / "edges.txt").write_text("1 2 3\n")
    assert run("rank 0 1 0.5 ~/edges.txt ~/out") == (0, "")
    assert [part.read_text() for part in (tmp_path / "out").glob("part-*")] == [
        "2\t0.75\n"
    ]


def test_upload_directory_and_download_file(run, tmp_path):
    (tmp_path / "in/sub").mkdir(parents=True)
    (tmp_path / "in/a").write_bytes(bytes(7))
    (tmp_path / "in/sub/.b").write_bytes(b"\1" * 9)

    exit_code, output = run("upload 2 4 4 ~/in ~/store")
    assert (
        exit_code == 0 and "n_files\t2\n" in output and "dedup_ratio\t2.00\n" in output
    )
    assert run("delete ~/store --file a") == (0, "freed_chunks\t2\n")
    assert run("download ~/store ~/none --file a a")[0] == 1

    assert run("compact ~/store") == (0, "")
    assert "n_files\t1\n" in run("merge ~/store ~/store ~/merged")[1]
    assert run("download ~/merged ~/out --file sub/.b copy/b") == (0, "ok\t1\n")
    assert read_files_by_path(tmp_path / "out") == {"copy/b": b"\1" * 9}


def test_plan_upload_and_sweep_after_delete(run, odd_dir, tmp_path):
    source_path = f"{odd_dir}/source_files.parquet"
    exit_code, plan_output = run(f"plan 16 512 1024 {source_path} ~/store")
    assert exit_code == 0 and not (tmp_path / "store").exists()
    new_bytes = dict(map(str.split, plan_output.splitlines()))["new_bytes"]
    assert (
        f"unique_bytes\t{new_bytes}\n"
        in run(f"upload 16 512 1024 {source_path} ~/store --table")[1]
    )

    assert run("delete ~/store --file a/_b/.hidden --min-dead-share 1") == (
        0,
        "freed_chunks\t1\n",
    )
    assert run("sweep ~/store --min-dead-share 0.5") == (0, "dropped_chunks\t0\n")
    assert run("sweep ~/store") == (0, "dropped_chunks\t1\n")


def test_upload_images_and_restore_selected_image(spark, run, odd_dir, tmp_path):
    assert (
        run(f"upload-images 16 512 1024 {odd_dir}/image_blocks.parquet ~/store")[0] == 0
    )
    assert run("defragment ~/store")[0] == 0
    spark.range(3, 4).toDF("image_id").write.parquet(f"{tmp_path}/wanted")
    assert run("restore-images ~/store ~/out --only ~/wanted") == (0, "n_blocks\t9\n")
    blocks = spark.read.parquet(f"{tmp_path}/out").orderBy("block_no").collect()
    assert b"".join(block.block_data for block in blocks) == b"tiny"


def test_upload_single_file(run, tmp_path):
    (tmp_path / "_notes").write_bytes(b"hello")
    assert run("upload 2 4 4 ~/_notes ~/store")[0] == 0
    assert run("download ~/store ~/out --file _notes again") == (0, "ok\t1\n")
    assert read_files_by_path(tmp_path / "out") == {"again": b"hello"}


def test_command_cleans_up_intermediate_tables(spark, run, odd_dir, tmp_path):
    workspace = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(workspace.glob("*"))
    assert run(f"query store_duplicate_files {odd_dir} ~/copies")[0] == 0
    assert not spark.read.parquet(f"{tmp_path}/copies").isEmpty()
    assert workspace.is_dir() and set(workspace.glob("*")) == paths_before
