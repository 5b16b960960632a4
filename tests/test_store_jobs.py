"""Tests for the persisted output of store jobs, including interrupted runs and reruns."""

from __future__ import annotations

from pathlib import Path
from random import Random
from time import monotonic
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from ranksieve.jobs import (
    command_log,
    history,
    images,
    maintenance,
    removal,
    replication,
)
from ranksieve.jobs import upload as uploading
from ranksieve.jobs.download import download, verify_backup
from ranksieve.jobs.upload import upload
from ranksieve.operators.dedup.chunking import ChunkingConfig, compute_recipes
from ranksieve.operators.dedup.integrity import (
    find_missing_or_corrupt_hashes,
    get_valid_hashes,
)
from ranksieve.operators.dedup.restore import restore_file_runs, restore
from ranksieve.operators.dedup.store import Store, find_orphan_chunks, report
from ranksieve.operators.dedup.tuning import compare_dedup_methods
from ranksieve.plans.inputs import (
    read_existing_store,
    read_source_contents,
    create_writable_store,
)
from ranksieve.sources import filesystem
from ranksieve.sources.stores import SavedStore, load_store, save_store
from ranksieve.sources.tables import read_table
from ranksieve.streaming.feeds import stream_table
from ranksieve.streaming.uploads import upload_files
from tests import brute_force
from tests.helpers import at, read_files_by_path, make_df, md5, collect_sorted_rows
from tests.plan_guard import recorded_plans

TINY_CHUNKING = ChunkingConfig(2, 4, 4)
CONTENTS = {
    "a": bytes(7),
    "b": b"\1" * 9,
    "c": bytes.fromhex("010301010101010302"),
    "d": bytes(7),
}


def batch(spark, contents: dict[str, bytes | None]):
    return make_df(
        spark, "source_files", [(p, 1, None, data) for p, data in contents.items()]
    )


def make_delete_requests(spark, *paths: str | None):
    return make_df(
        spark, "store_requests", [(i, "delete", p) for i, p in enumerate(paths)]
    )


def restored(store: Store) -> dict[str, bytes]:
    return dict(collect_sorted_rows(restore(store), "file_path", "content"))


def exclude_corrupt_files(store: Store) -> Store:
    return Store(store.files.filter("file_path NOT LIKE 'bad/%'"), store.chunks)


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/store"


def test_store_upload_and_delete_lifecycle(spark, root):
    steps = [
        ("upload", "a", (1, 4, 2, 7, 3, 2.33)),
        ("upload", "bc", (3, 11, 6, 25, 11, 2.27)),
        ("upload", "d", (4, 15, 6, 32, 11, 2.91)),
        ("delete", "b", (3, 12, 5, 23, 10, 2.30)),
        ("delete", "ad", (1, 4, 3, 9, 7, 1.29)),
        ("delete", "c", (0, 0, 0, 0, 0, None)),
    ]
    expected_files = {}
    for operation, paths, expected_report in steps:
        if operation == "upload":
            expected_files |= {path: CONTENTS[path] for path in paths}
            upload(
                batch(spark, {path: CONTENTS[path] for path in paths}),
                root,
                TINY_CHUNKING,
            )
        else:
            expected_files = {
                path: data for path, data in expected_files.items() if path not in paths
            }
            removal.delete(make_delete_requests(spark, *paths), root)
        store = load_store(spark, root)
        assert collect_sorted_rows(report(store)) == [expected_report]
        assert store.chunks.count() == expected_report[2]
        assert restored(store) == expected_files


def test_dedup_ratio_rounds_half_up(spark):
    files_df = make_df(
        spark, "stored_files", [("f", 1, at(0), ["big", "small", "small"])]
    )
    chunks_df = make_df(spark, "stored_chunks", [("big", 199), ("small", 1)])
    assert report(Store(files_df, chunks_df)).first().dedup_ratio == 1.01


def test_upload_is_idempotent(spark, root, tmp_path):
    files_df = batch(spark, {**CONTENTS, "unreadable": None})
    first = upload(files_df, root, TINY_CHUNKING, f"{tmp_path}/skipped")
    second = upload(files_df, root, TINY_CHUNKING)

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/skipped"), "file_path"
    ) == [("unreadable",)]
    assert second.new_chunks.isEmpty()
    assert collect_sorted_rows(second.store.files) == collect_sorted_rows(
        first.store.files
    )
    assert collect_sorted_rows(second.store.chunks) == collect_sorted_rows(
        first.store.chunks
    )


def test_upload_stores_latest_version_in_batch(spark, root):
    versions_df = make_df(
        spark, "source_files", [("a", 1, at(2), b"new"), ("a", 1, at(1), b"old")]
    )
    store = upload(versions_df, root).store
    assert collect_sorted_rows(store.chunks, "chunk_data") == [(b"new",)]


def test_interrupted_upload_preserves_existing_files_and_can_resume(spark, root):
    upload(batch(spark, {"a": b"old a", "kept": b"kept"}), root, TINY_CHUNKING)
    with patch.object(uploading, "add_recipes", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            upload(batch(spark, CONTENTS), root, TINY_CHUNKING, f"{root}-skipped")
    assert restored(load_store(spark, root)) == {"a": b"old a", "kept": b"kept"}

    retry_result = upload(
        batch(spark, CONTENTS), root, TINY_CHUNKING, f"{root}-skipped"
    )

    assert retry_result.new_chunks.isEmpty()
    assert restored(retry_result.store) == {**CONTENTS, "kept": b"kept"}
    assert (
        retry_result.store.chunks.count() == retry_result.report.first().unique_chunks
    )


def test_multi_block_recipes_match_whole_file_chunking(spark, root, tmp_path):
    rng = Random(6)
    chunking = ChunkingConfig(4, 8, 12)
    large_data = rng.randbytes(4000) + bytes(3001)
    contents = {
        "large": large_data,
        "two blocks": large_data[:200],
        "one block": large_data[:100],
        "empty": b"",
    }
    (tmp_path / "in").mkdir()
    for path, content in contents.items():
        (tmp_path / "in" / path).write_bytes(content)
    upload(batch(spark, {"large": b"an earlier version"}), root)

    store = uploading.upload_tree(
        spark, f"{tmp_path}/in", root, chunking, 7, block_bytes=100
    )

    assert collect_sorted_rows(
        store.files, "file_path", "tenant_id", "recipe"
    ) == sorted(
        (path, 7, list(map(md5, brute_force.chunks(content, chunking))))
        for path, content in contents.items()
    )
    assert restored(store) == contents
    assert find_orphan_chunks(store).isEmpty()


def test_verify_backup_fails_on_mismatched_or_missing_files(spark, root):
    upload(batch(spark, CONTENTS), root, TINY_CHUNKING)
    with pytest.raises(ValueError, match="2 file"):
        verify_backup(
            batch(spark, {**CONTENTS, "b": b"changed", "never sent": b""}), root
        )


def test_restore_fails_on_missing_chunk_instead_of_truncating(spark, odd_dir):
    with pytest.raises(PySparkException, match="a chunk is missing from bad/"):
        restored(read_existing_store(spark, odd_dir))


def test_download_prevents_path_traversal_and_name_collisions(spark, root, tmp_path):
    recipes = {"a": ["x", "y", "x"], "empty": [], "bad": ["x", "?"]}
    file_rows = [(path, 1, at(0), recipe) for path, recipe in recipes.items()]
    chunks_df = make_df(spark, "stored_chunks", [("x", 1, b"x"), ("y", 1, b"y")])
    save_store(Store(make_df(spark, "stored_files", file_rows), chunks_df), root)
    files_before = read_files_by_path(Path(root))
    # The path traversal case is synthetic test data.
    source_target_pairs = [
        ("a", "same"),
        ("empty", "same"),
        ("a", "../escaped"),
        ("a", "folder"),
        ("a", "folder/file"),
        ("bad", "damaged"),
        ("A", "unknown"),
        ("a", None),
    ]
    requests = [
        (i, "download", *paths, at(i)) for i, paths in enumerate(source_target_pairs)
    ]

    statuses_df = download(
        make_df(spark, "store_requests", requests), root, f"{tmp_path}/out"
    )

    assert [row[1] for row in collect_sorted_rows(statuses_df)] == [
        *["ok"] * 5,
        "damaged",
        "not_found",
        "invalid",
    ]
    assert read_files_by_path(tmp_path / "out") == {
        "same": b"",
        "folder/file": b"xyx",
        **{f"_displaced/{request_id}": b"xyx" for request_id in (0, 2, 3)},
    }
    assert read_files_by_path(Path(root)) == files_before


def test_delete_raises_or_records_unmatched_paths_per_run(spark, odd_dir, tmp_path):
    root = create_writable_store(spark, odd_dir)
    requests_df = make_delete_requests(spark, "a/unreadable", "?", None)
    with pytest.raises(FileNotFoundError):
        removal.delete(requests_df, root)
    assert SavedStore(spark, root).version == 1

    unmatched_dir = f"{tmp_path}/unmatched"
    with patch.object(SavedStore, "commit", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            removal.delete(requests_df, root, unmatched_dir)
    assert not removal.delete(requests_df, root, unmatched_dir).isEmpty()
    assert removal.delete(requests_df, root, unmatched_dir).isEmpty()

    ids_by_run_df = (
        spark.read.parquet(unmatched_dir)
        .groupBy("run")
        .agg({"request_id": "collect_list"})
    )
    assert sorted(sorted(ids) for _, ids in ids_by_run_df.collect()) == [
        [0, 1, 2],
        [1, 2],
        [1, 2],
    ]
    assert SavedStore(spark, root).version == 2
    assert collect_sorted_rows(
        find_orphan_chunks(load_store(spark, root))
    ) == collect_sorted_rows(find_orphan_chunks(read_existing_store(spark, odd_dir)))


def test_sweep_fails_on_missing_store(spark, root):
    with pytest.raises(FileNotFoundError):
        removal.sweep(spark, root)


def test_sweep_and_expire_are_idempotent(spark, odd_dir):
    root = create_writable_store(spark, odd_dir)
    tenants_df = read_table(spark, odd_dir, "store_tenants")
    files_before = restored(exclude_corrupt_files(load_store(spark, root)))
    assert not removal.sweep(spark, root).isEmpty()
    removal.expire(tenants_df, root, at(28 * 24))

    assert removal.sweep(spark, root).isEmpty()
    assert (
        removal.expire(tenants_df, root, at(28 * 24)).filter("n_expired > 0").isEmpty()
    )
    assert SavedStore(spark, root).version == 3
    assert (
        restored(exclude_corrupt_files(load_store(spark, root))).items()
        < files_before.items()
    )


def test_audit_reports_corrupt_files(spark, odd_dir, tmp_path):
    maintenance.audit(read_existing_store(spark, odd_dir), f"{tmp_path}/audit")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit/harmed_files")
    ) == [
        ("bad/corrupt", 2),
        ("bad/hollow", 1),
        ("bad/mislabelled", 1),
        ("bad/missing", 2),
    ]


def test_repair_changes_only_missing_or_corrupt_chunks(spark, odd_dir):
    root = create_writable_store(spark, odd_dir)
    before = read_existing_store(spark, odd_dir)
    maintenance.repair_chunks(read_source_contents(spark, odd_dir), root)

    after = load_store(spark, root)
    valid_chunks_df = before.chunks.join(get_valid_hashes(before.chunks), "chunk_hash")
    assert collect_sorted_rows(find_missing_or_corrupt_hashes(after)) == [
        (md5(b"lost for good"),)
    ]
    assert after.chunks.count() == before.chunks.count() + 1
    assert set(collect_sorted_rows(valid_chunks_df)) < set(
        collect_sorted_rows(after.chunks)
    )
    assert after.files.inputFiles() == before.files.inputFiles()


def test_rechunk_preserves_content_and_chunks_of_corrupt_files(spark, odd_dir, root):
    before = read_existing_store(spark, odd_dir)
    maintenance.rechunk(before, root, ChunkingConfig(8, 32, 100))

    after = load_store(spark, root)
    assert restored(exclude_corrupt_files(after)) == restored(
        exclude_corrupt_files(before)
    )
    assert collect_sorted_rows(
        find_missing_or_corrupt_hashes(after)
    ) == collect_sorted_rows(find_missing_or_corrupt_hashes(before))
    assert after.chunks.count() == report(after).first().unique_chunks


def test_single_file_delete_rewrites_few_chunks(spark, root):
    rng = Random(1)
    upload(
        batch(spark, {f"file {n}": rng.randbytes(20_000) for n in range(1000)}), root
    )
    files_before = read_files_by_path(Path(root, "chunks"))

    freed_chunks_df = removal.delete(make_delete_requests(spark, "file 7"), root)

    files_after = read_files_by_path(Path(root, "chunks"))
    rewritten_files = [
        files_after[name] for name in files_after.keys() - files_before.keys()
    ]
    assert (
        0 < sum(map(len, rewritten_files)) < 0.1 * sum(map(len, files_before.values()))
    )
    assert collect_sorted_rows(freed_chunks_df, "sum(chunk_size)") == [(20_000,)]
    assert collect_sorted_rows(
        load_store(spark, root).chunks, "sum(length(chunk_data))"
    ) == [(999 * 20_000,)]


def test_large_row_is_not_copied_per_chunk(spark, root):
    """Copying 30 MB for each of 60,000 chunks would take many minutes."""
    files_df = batch(spark, {"large": Random(3).randbytes(30_000_000)})
    start_time = monotonic()
    assert upload(files_df, root).report.first().unique_bytes == 30_000_000
    assert compare_dedup_methods(files_df, 512).first().fixed_block_bytes == 30_000_000
    assert monotonic() - start_time < 120


@pytest.mark.parametrize("job", ["upload", "column", "log", "stream"])
def test_content_passes_through_python_once(spark, root, tmp_path, job):
    files_df = batch(spark, CONTENTS)
    input_dir = f"{tmp_path}/inbox"
    files_df.write.parquet(input_dir)
    commands_df = make_df(
        spark, "store_commands", [(1, 1, "upload", "a", 2, 4, 4, b"abc", None, at(0))]
    )
    stream_df = stream_table(spark, input_dir, "source_files")
    jobs = {
        "upload": lambda: upload(files_df, root),
        "column": lambda: uploading.store_column(
            files_df, "file_path", "content", root
        ).collect(),
        "log": lambda: command_log.apply_log(commands_df, root),
        "stream": lambda: upload_files(stream_df, root).awaitTermination(),
    }
    with recorded_plans() as plans:
        jobs[job]()
    assert "".join(plans).count("MapInArrow") == 1


class TestLongRecipes:
    """Tests for a file with a long run of zeros, whose recipe is stored in multiple parts."""

    contents = {
        "disk": Random(2).randbytes(5000) + bytes(1 << 20) + b"end",
        "note": b"small",
    }

    @pytest.fixture(scope="class")
    @classmethod
    def saved_at(cls, spark, tmp_path_factory) -> str:
        base_dir = tmp_path_factory.mktemp("long")
        (base_dir / "in").mkdir()
        for path, content in cls.contents.items():
            (base_dir / "in" / path).write_bytes(content)
        uploading.upload_tree(
            spark, f"{base_dir}/in", f"{base_dir}/store", block_bytes=100_000
        )
        return f"{base_dir}/store"

    def test_part_size_is_bounded_and_files_are_committed_atomically(
        self, spark, saved_at
    ):
        store = load_store(spark, saved_at)
        assert collect_sorted_rows(store.parts, "count(*)", "max(size(recipe))") == [
            (6, 1 << 14)
        ]
        assert report(store).first().n_files == 2
        assert (
            '"files"' not in Path(saved_at, "_versions", "0000000001.json").read_text()
        )
        assert SavedStore(spark, saved_at).version == 2

    def test_download_batches_chunks_into_long_runs(self, spark, saved_at, tmp_path):
        requests_df = make_df(
            spark, "store_requests", [(1, "download", "disk", "copy", at(0))]
        )
        download(requests_df, saved_at, f"{tmp_path}/out")
        assert read_files_by_path(tmp_path / "out") == {"copy": self.contents["disk"]}
        assert restore_file_runs(load_store(spark, saved_at)).count() < 20

    def test_rechunk_matches_whole_file_chunking(self, spark, saved_at, root):
        chunking = ChunkingConfig(64, 512, 100)
        rechunked_df = maintenance.rechunk(load_store(spark, saved_at), root, chunking)
        expected_df = compute_recipes(batch(spark, self.contents), chunking)
        assert collect_sorted_rows(
            rechunked_df, "file_path", "recipe_md5"
        ) == collect_sorted_rows(
            expected_df, "file_path", "md5(array_join(recipe, ','))"
        )
        assert restored(load_store(spark, root)) == self.contents

    def test_export_merge_and_delete_include_all_parts(
        self, spark, saved_at, root, tmp_path
    ):
        replication.export_months(load_store(spark, saved_at), f"{tmp_path}/replica")
        assert (
            restored(replication.load_replica(spark, f"{tmp_path}/replica"))
            == self.contents
        )

        upload(batch(spark, {"note": b"newer"}), f"{tmp_path}/second")
        maintenance.merge(spark, saved_at, f"{tmp_path}/second", root)
        assert restored(load_store(spark, root)) == self.contents | {"note": b"newer"}

        removal.delete(make_delete_requests(spark, "disk"), root)
        assert collect_sorted_rows(load_store(spark, root).chunks, "chunk_data") == [
            (b"newer",)
        ]


def test_replaced_image_is_restored_and_block_mismatches_are_detected(
    spark, root, tmp_path
):
    old_df = make_df(spark, "image_blocks", [(1, 0, bytes(2000)), (1, 1, b"gone")])
    new_df = make_df(spark, "image_blocks", [(1, 0, bytes(1500)), (1, 7, b"\1" * 900)])
    images.upload_images(old_df, root, TINY_CHUNKING)
    assert find_orphan_chunks(
        images.upload_images(new_df, root, TINY_CHUNKING)
    ).isEmpty()

    restored_df = images.restore_images(spark, root, f"{tmp_path}/out")

    assert collect_sorted_rows(restored_df, *new_df.columns) == collect_sorted_rows(
        new_df
    )
    with pytest.raises(ValueError, match="2 block"):
        images.verify_images(old_df, restored_df)


def test_incremental_export_appends_new_months_and_rejects_changed_months(
    spark, tmp_path
):
    chunks_df = make_df(spark, "stored_chunks", [("x", 1, b"x"), ("y", 1, b"y")])
    march_file = ("a", 1, at(0), ["x"])
    extra_march_file = ("b", 1, at(1), ["y"])
    april_file = ("c", 1, at(900), ["x", "y"])
    replica_dir = f"{tmp_path}/replica"

    def export(*files: tuple) -> None:
        replication.export_months(
            Store(make_df(spark, "stored_files", files), chunks_df), replica_dir
        )

    export(march_file)
    with pytest.raises(ValueError, match="2024-03-01 has changed"):
        export(march_file, extra_march_file, april_file)
    export(april_file)

    replica = replication.load_replica(spark, replica_dir)
    assert restored(replica) == {"a": b"x", "c": b"xy"} and replica.chunks.count() == 2


def test_command_log_supports_point_in_time_restore(spark, root, tmp_path):
    steps = [
        ("upload", b"first"),
        ("download", None),
        ("upload", b"second"),
        ("delete", None),
    ]
    commands = [
        (n, 1, operation, "d/f", 2, 4, 4, data, "got", at(n))
        for n, (operation, data) in enumerate(steps)
    ]
    history.serve_downloads(
        make_df(spark, "store_commands", commands), root, f"{tmp_path}/out"
    )
    files_before = read_files_by_path(Path(root))

    for hour, expected in ((1, {"d/f": b"first"}), (2, {"d/f": b"second"}), (3, {})):
        history.restore_as_of(spark, at(hour), root, f"{tmp_path}/{hour}")
        assert read_files_by_path(tmp_path / str(hour)) == expected

    assert read_files_by_path(tmp_path / "out") == {"got": b"first"}
    assert read_files_by_path(Path(root)) == files_before


def test_resumed_export_does_not_rewrite_completed_months(spark, odd_dir, tmp_path):
    store = read_existing_store(spark, odd_dir)
    replica_dir = tmp_path / "replica"
    original_rename = filesystem.rename

    def fail_after_first_month(*args):
        if any(replica_dir.iterdir()):
            raise InterruptedError
        original_rename(*args)

    with patch.object(filesystem, "rename", fail_after_first_month), pytest.raises(
        InterruptedError
    ):
        replication.export_months(store, str(replica_dir))
    exported_files = read_files_by_path(replica_dir)

    replication.export_months(store, str(replica_dir), months_per_pass=2)

    assert (
        exported_files
        and exported_files.items() < read_files_by_path(replica_dir).items()
    )
    replica = replication.load_replica(spark, str(replica_dir))
    assert restored(exclude_corrupt_files(replica)) == restored(
        exclude_corrupt_files(store)
    )
    assert replica.chunks.count() == report(store).first().unique_chunks


def test_replay_downloads_file_version_as_of_each_command(spark, root, tmp_path):
    steps = [
        ("download", None, None, "too early"),
        ("upload", 2, b"first", None),
        ("download", None, None, "one"),
        ("upload", 3, b"odd parameter", None),
        ("upload", 2, b"second", None),
        ("download", None, None, "two"),
        ("delete", None, None, None),
        ("download", None, None, "too late"),
        ("fetch", None, None, "unknown verb"),
        ("upload", 4, b"third", None),
    ]
    commands = [
        (i, 1, operation, "f", min_size, 4, 4, content, local_name, at(0))
        for i, (operation, min_size, content, local_name) in enumerate(steps)
    ]

    command_log.replay(
        make_df(spark, "store_commands", commands[::-1] * 2), root, f"{tmp_path}/out"
    )

    saved_store = SavedStore(spark, root)
    assert read_files_by_path(tmp_path / "out") == {"one": b"first", "two": b"second"}
    assert restored(saved_store.contents()) == {"f": b"third"}
    assert find_orphan_chunks(saved_store.contents()).isEmpty()
    assert collect_sorted_rows(
        saved_store.read("refused_commands"), "command_id", "reason"
    ) == [
        (3, "odd_parameter"),
        (8, "unknown_verb"),
    ]
