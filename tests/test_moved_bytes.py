"""Tests for how many bytes the store jobs shuffle and rewrite, using incompressible data."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ranksieve.jobs import maintenance, removal
from ranksieve.jobs.download import download
from ranksieve.jobs.upload import append_new_chunks, chunk_files, plan_upload, upload
from ranksieve.operators.dedup.batches import ChunkedBatch
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING
from ranksieve.operators.dedup.integrity import find_integrity_errors
from ranksieve.operators.dedup.restore import ENTRY_BYTES, restore_file_runs, plan_runs
from ranksieve.operators.dedup.store import Store, find_orphan_chunks
from ranksieve.sources import rewriting
from ranksieve.sources.stores import SavedStore, load_store
from ranksieve.workspace import materialize
from tests.helpers import (
    make_arrow_table,
    at,
    read_files_by_path,
    make_df,
    collect_sorted_rows,
)
from tests.plan_guard import Shuffle, recorded_plans, recorded_shuffles
from tests.test_store_jobs import make_delete_requests

FILE_BYTES = 20_000
CONTENTS = {f"file {n}": Random(n).randbytes(FILE_BYTES) for n in range(600)}
TOTAL_BYTES = len(CONTENTS) * FILE_BYTES

# Tenant 0's files (1% of all files).
SAMPLE_PATHS = list(CONTENTS)[::100]


def get_payload_shuffle_sizes(shuffles: list[Shuffle]) -> list[int]:
    """Return the sizes of shuffles with binary columns other than aggregation buffers."""
    return [
        x.n_bytes for x in shuffles if "binary" in x.schema.replace("buf:binary", "")
    ]


def verify_and_count_stored_bytes(spark, root: str) -> int:
    """Assert that the store has no missing or corrupt chunks and return its total chunk bytes."""
    store = load_store(spark, root)
    assert find_integrity_errors(store).isEmpty()
    return collect_sorted_rows(store.chunks, "sum(length(chunk_data))")[0][0]


def list_chunk_files(root: str) -> set[Path]:
    return set(Path(root, "chunks").rglob("*.parquet"))


@pytest.fixture(scope="module")
def as_table(spark, tmp_path_factory) -> Callable[[dict[str, bytes]], DataFrame]:
    def make_source_table(contents: dict[str, bytes]) -> DataFrame:
        rows = [
            (path, n % 100, None, data)
            for n, (path, data) in enumerate(contents.items())
        ]
        path = tmp_path_factory.mktemp("batch") / "files.parquet"
        pq.write_table(make_arrow_table("source_files", rows), path, row_group_size=150)
        return spark.read.parquet(str(path))

    return make_source_table


@pytest.fixture(scope="module")
def first_upload(as_table, tmp_path_factory) -> tuple[str, list[Shuffle]]:
    root = f"{tmp_path_factory.mktemp('first')}/store"
    with recorded_shuffles() as shuffles:
        upload(as_table(CONTENTS), root)
    return root, shuffles


@pytest.fixture
def root(first_upload, tmp_path) -> str:
    """Return the path to a copy of the ``CONTENTS`` store that the test may modify."""
    return shutil.copytree(first_upload[0], f"{tmp_path}/my store")


def test_initial_upload_shuffles_content_once(first_upload):
    assert get_payload_shuffle_sizes(first_upload[1]) == [
        pytest.approx(TOTAL_BYTES, rel=0.15)
    ]


def test_upload_of_edited_files_shuffles_only_new_chunks(spark, as_table, root):
    edited = {
        path: data[:9000] + b"edit" + data[9000:] for path, data in CONTENTS.items()
    }
    with recorded_shuffles() as shuffles:
        upload(as_table(edited), root)
    (shuffled_bytes,) = get_payload_shuffle_sizes(shuffles)
    assert shuffled_bytes < 0.08 * TOTAL_BYTES
    assert verify_and_count_stored_bytes(spark, root) == sum(map(len, edited.values()))


def test_mostly_duplicate_batch_shuffles_few_bytes_including_hashes(as_table, root):
    with recorded_shuffles() as shuffles:
        upload(
            as_table(CONTENTS | {"new": Random("new").randbytes(TOTAL_BYTES // 100)}),
            root,
        )
    assert sum(shuffle.n_bytes for shuffle in shuffles) < 0.05 * TOTAL_BYTES


def test_duplicate_batch_is_read_once_and_writes_nothing(as_table, root):
    files = as_table(CONTENTS)
    before = read_files_by_path(Path(root))
    with recorded_plans() as plans:
        upload(files, root)
    assert sum("content#" in plan for plan in plans) == 1
    assert read_files_by_path(Path(root)) == before


def test_plan_upload_reports_new_chunks_without_modifying_store(as_table, root):
    files = as_table(
        {"copy": CONTENTS["file 1"], "grown": CONTENTS["file 2"] + bytes(99), "": b""}
    )
    before = read_files_by_path(Path(root))
    plan = plan_upload(files, root)
    assert read_files_by_path(Path(root)) == before

    added = collect_sorted_rows(
        upload(files, root).new_chunks, "count(*)", "sum(chunk_size)"
    )[0]

    assert collect_sorted_rows(
        plan, "file_path", "n_bytes", "new_chunks", "new_bytes"
    ) == [
        ("", 0, 0, 0),
        ("copy", FILE_BYTES, 0, 0),
        ("grown", FILE_BYTES + 99, *added),
    ]


class TestWithBroadcasts:
    def test_mostly_duplicate_batch_shuffles_little_content(
        self, spark, as_table, root
    ):
        new_files = {f"new {path}": CONTENTS[path][::-1] for path in SAMPLE_PATHS}
        with recorded_shuffles() as shuffles:
            upload(as_table(CONTENTS | new_files), root)
        (shuffled_bytes,) = get_payload_shuffle_sizes(shuffles)
        assert shuffled_bytes < 0.02 * TOTAL_BYTES
        assert (
            verify_and_count_stored_bytes(spark, root)
            == TOTAL_BYTES + len(SAMPLE_PATHS) * FILE_BYTES
        )

    def test_rejects_content_modified_between_reads(self, spark, as_table, root):
        first, second = (
            chunk_files(as_table({"a": data}), DEFAULT_CHUNKING)
            for data in (b"old", b"new")
        )
        with pytest.raises(RuntimeError, match="changed while"):
            append_new_chunks(
                SavedStore(spark, root),
                ChunkedBatch(second.contents, first.cuts, 3, 99, 0),
            )

    @pytest.mark.parametrize("job", ["delete", "expire", "sweep"])
    def test_removal_does_not_shuffle_chunk_data(self, spark, root, monkeypatch, job):
        monkeypatch.setattr(rewriting, "PASS_BYTES", 1000)
        with recorded_shuffles() as shuffles:
            if job == "expire":
                removal.expire(
                    make_df(spark, "store_tenants", [(0, "a", 1)]), root, at(10**6)
                )
            else:
                removal.delete(
                    make_delete_requests(spark, *SAMPLE_PATHS),
                    root,
                    min_dead_share=int(job == "sweep"),
                )
            if job == "sweep":
                removal.sweep(spark, root)
        assert not get_payload_shuffle_sizes(shuffles)
        assert (
            verify_and_count_stored_bytes(spark, root)
            == TOTAL_BYTES - len(SAMPLE_PATHS) * FILE_BYTES
        )

    def test_repair_shuffles_only_replacement_chunks(self, spark, as_table, root):
        saved_store = SavedStore(spark, root)
        chunks_to_corrupt = materialize(
            saved_store.read("chunks").filter("chunk_hash LIKE '00%'")
        )
        saved_store.exclude("chunks", chunks_to_corrupt.select("chunk_hash"))
        saved_store.append(
            "chunks",
            chunks_to_corrupt.selectExpr(
                "chunk_hash", "chunk_size", "X'' AS chunk_data"
            ),
        )
        saved_store.commit()
        maintenance.compact(spark, root)

        with recorded_shuffles() as shuffles:
            maintenance.repair_chunks(as_table(CONTENTS), root)

        assert sum(get_payload_shuffle_sizes(shuffles)) < 0.01 * TOTAL_BYTES
        assert verify_and_count_stored_bytes(spark, root) == TOTAL_BYTES

    def test_small_delete_shuffles_few_unrelated_hashes(self, spark, root):
        with recorded_shuffles() as shuffles:
            removal.delete(make_delete_requests(spark, *SAMPLE_PATHS), root)
        assert sum(shuffle.n_bytes for shuffle in shuffles) < 0.02 * TOTAL_BYTES

    def test_merge_does_not_shuffle_chunk_data(self, spark, as_table, root, tmp_path):
        updated_files = {path: CONTENTS[path][::-1] for path in SAMPLE_PATHS}
        second_root = f"{tmp_path}/second"
        merged_root = f"{tmp_path}/merged"
        upload(
            as_table(updated_files | {"copy": CONTENTS["file 1"], "gone": b"unused"}),
            second_root,
        )
        removal.delete(
            make_delete_requests(spark, "gone"), second_root, min_dead_share=1
        )

        with recorded_shuffles() as shuffles:
            maintenance.merge(spark, root, second_root, merged_root)

        assert not get_payload_shuffle_sizes(shuffles)
        assert verify_and_count_stored_bytes(spark, merged_root) == TOTAL_BYTES
        assert all(
            merged_root in file
            for file in load_store(spark, merged_root).chunks.inputFiles()
        )

    def test_download_shuffles_only_requested_data_without_materializing_it(
        self, spark, root, tmp_path
    ):
        requests = [
            (n, "download", path, path, at(0)) for n, path in enumerate(SAMPLE_PATHS)
        ]
        with recorded_shuffles() as shuffles:
            download(
                make_df(spark, "store_requests", requests), root, f"{tmp_path}/out"
            )
        assert sum(get_payload_shuffle_sizes(shuffles)) < 0.03 * TOTAL_BYTES
        assert not any("binary" in shuffle.result for shuffle in shuffles)
        assert read_files_by_path(tmp_path / "out") == {
            path: CONTENTS[path] for path in SAMPLE_PATHS
        }


@pytest.mark.usefixtures("as_if_large")
class TestWithoutBroadcasts(TestWithBroadcasts):
    """The same bounds hold when no list of keys is small enough to be broadcast."""


def test_orphan_chunks_are_retained_until_partition_reaches_min_dead_share(spark, root):
    before = list_chunk_files(root)
    removal.delete(
        make_delete_requests(spark, *SAMPLE_PATHS), root, min_dead_share=0.25
    )
    assert removal.sweep(spark, root, min_dead_share=0.25).isEmpty()
    removal.delete(
        make_delete_requests(spark, *list(CONTENTS)[1::2]), root, min_dead_share=1
    )
    assert list_chunk_files(root) == before
    orphans = collect_sorted_rows(find_orphan_chunks(load_store(spark, root)))

    dropped = collect_sorted_rows(removal.sweep(spark, root, min_dead_share=0.5))

    remaining = collect_sorted_rows(find_orphan_chunks(load_store(spark, root)))
    assert dropped and remaining and sorted(dropped + remaining) == orphans
    assert verify_and_count_stored_bytes(spark, root) == TOTAL_BYTES - sum(
        size for _, size in dropped
    )


def test_partition_without_live_chunks_is_dropped_without_rewrite(
    spark, as_table, root
):
    upload(as_table({"extra": CONTENTS["file 0"][::-1]}), root)
    before = list_chunk_files(root)
    removal.delete(make_delete_requests(spark, "extra"), root)
    assert (
        list_chunk_files(root) == before
        and verify_and_count_stored_bytes(spark, root) == TOTAL_BYTES
    )


def test_defragment_merges_only_small_partitions_without_shuffling_chunk_data(
    spark, as_table, root
):
    large_chunk_files = set(load_store(spark, root).chunks.inputFiles())
    small_files = {"a": b"one", "b": b"two"}
    for path, data in small_files.items():
        upload(as_table({path: data}), root)
    recipes = collect_sorted_rows(load_store(spark, root).heads, "file_path", "recipe")

    with recorded_shuffles() as shuffles:
        merged_counts = maintenance.defragment(spark, root, target_bytes=20_000)

    store = load_store(spark, root)
    assert merged_counts == {"files": 2, "recipe_tails": 0, "chunks": 2, "blocks": 0}
    assert (
        not get_payload_shuffle_sizes(shuffles)
        and len(large_chunk_files ^ set(store.chunks.inputFiles())) == 1
    )
    assert collect_sorted_rows(store.heads, "file_path", "recipe") == recipes
    assert verify_and_count_stored_bytes(spark, root) == TOTAL_BYTES + 6

    before = read_files_by_path(Path(root))
    assert not any(maintenance.defragment(spark, root, target_bytes=20_000).values())
    assert read_files_by_path(Path(root)) == before


def test_defragment_produces_partitions_near_target_size(spark, root):
    maintenance.defragment(spark, root, target_bytes=TOTAL_BYTES // 2)
    assert len(load_store(spark, root).chunks.inputFiles()) == 2
    assert verify_and_count_stored_bytes(spark, root) == TOTAL_BYTES
    with pytest.raises(ValueError, match="target_bytes"):
        maintenance.defragment(spark, root, target_bytes=0)


def test_sweep_rejects_min_dead_share_above_one(spark, root):
    with pytest.raises(ValueError, match="min_dead_share"):
        removal.sweep(spark, root, min_dead_share=25)


def test_restore_runs_are_split_by_byte_size_per_file(spark):
    chunks = {"large": bytes(1 << 20), "a": b"a" * (100 - ENTRY_BYTES), "b": b"b" * 200}
    recipes = {
        "even": ["a"] * 250,
        "mixed": ["a", "b", "large", "b", "a", "b"],
        "empty": [],
    }
    store = Store(
        make_df(
            spark, "stored_files", [(path, 1, at(0), x) for path, x in recipes.items()]
        ),
        make_df(
            spark, "stored_chunks", [(name, len(x), x) for name, x in chunks.items()]
        ),
    )

    runs = collect_sorted_rows(
        restore_file_runs(store, 10_000), "file_path", "seq", "n_chunks", "data"
    )

    assert [run[:3] for run in runs] == [
        ("empty", 0, 0),
        *(("even", 0, 100), ("even", 100, 100), ("even", 200, 50)),
        *(("mixed", 0, 3), ("mixed", 3, 3)),
    ]
    for path, seq, n_chunks, run_data in runs:
        assert run_data == b"".join(
            chunks[name] for name in recipes[path][seq : seq + n_chunks]
        )
    assert plan_runs(store, 10_000).filter("file_path = 'even'").count() == 3
