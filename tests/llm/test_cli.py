"""End-to-end tests for the corpus CLI."""

from __future__ import annotations

import pytest

from ranksieve.llm.cli import main
from tests.helpers import collect_sorted_rows
from tests.llm.samples import documents, generate_prose


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_writes_output_and_fails_if_it_already_exists(spark, tmp_path, capsys):
    documents(spark, [generate_prose(1, 50), "again " * 50]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["repetition_rules", str(tmp_path), f"{tmp_path}/out"]

    assert (main(argv), main(argv)) == (0, 1)

    assert "already exists" in capsys.readouterr().err
    assert collect_sorted_rows(spark.read.parquet(argv[-1]), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
