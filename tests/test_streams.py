"""Tests for streaming jobs with late data, duplicate messages and failures around commits."""

from __future__ import annotations

import os
from datetime import date
from functools import partial
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ranksieve.operators.dedup.store import build_chunk_inventory
from ranksieve.sources.stores import SavedStore, load_store
from ranksieve.sources.versioned import VersionedTables
from ranksieve.streaming import edge_changes, edge_files, uploads
from ranksieve.streaming.feeds import stream_edge_lines, stream_table
from tests.helpers import make_arrow_table, at, md5, collect_sorted_rows


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/tables"


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Return a helper that writes rows to a new input file and runs a job on all pending input."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_job(job, table: str, *rows: tuple) -> None:
        if rows:
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{next(file_ids)}.parquet"
            )
        job(stream_table(spark, str(input_dir), table), root).awaitTermination()

    return run_job


def fail_at_commit(after_publishing: bool):
    original_commit = VersionedTables.commit

    def inject_failure(tables, **metadata):
        if after_publishing:
            original_commit(tables, **metadata)
        raise InterruptedError

    return patch.object(VersionedTables, "commit", inject_failure)


def command(
    command_id: int, operation: str, path: str, content: bytes | None, hours: float
) -> tuple:
    return command_id, 1, operation, path, 16, 512, 1024, content, None, at(hours)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_edge_states_recover_from_failure_before_or_after_commit(
    spark, deliver, root, after_publishing
):
    send = partial(deliver, edge_changes.track_edge_states, "edge_changes")
    removal = (2, "remove", 1, 2, 5, at(2))
    older_put = (3, "put", 1, 2, 7, at(1))
    with fail_at_commit(after_publishing), pytest.raises(StreamingQueryException):
        send(removal)

    send(removal, older_put)

    assert collect_sorted_rows(edge_changes.read_edge_states(spark, root)) == [
        (1, 2, 2, False, None, 2)
    ]


def test_replaying_committed_batch_does_not_double_count_degrees(spark, deliver, root):
    send = partial(deliver, edge_files.track_degrees, "edge_lines")
    with fail_at_commit(after_publishing=True), pytest.raises(StreamingQueryException):
        send(("a", 1, "1 2"), ("a", 2, "oops"))

    edge_files.compact_degrees(spark, root)
    send(("b", 1, "1 2"), ("b", 2, "2 2"))

    assert collect_sorted_rows(edge_files.read_degrees(spark, root)) == [
        (1, 2, 0, 0),
        (2, 0, 2, 1),
    ]
    quarantine_df = edge_files.open_tables(spark, root).read("quarantine")
    assert collect_sorted_rows(quarantine_df) == [("a", "oops", "one_field")]


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    late_file = tmp_path / "late.txt"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text("1 2\n")
    late_file.write_text("2 1\n")
    os.utime(late_file, (1, 1))

    query = edge_files.track_degrees(
        stream_edge_lines(spark, str(input_dir)), root, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        late_file.rename(input_dir / late_file.name)
        # The first call may return based on a directory listing taken before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(edge_files.read_degrees(spark, root)) == [
        (1, 1, 1, 0),
        (2, 1, 1, 0),
    ]


def test_readers_see_previous_ranks_until_refresh_commits(spark, deliver, root):
    send = partial(
        deliver, partial(edge_files.refresh_ranks, iterations=1), "edge_lines"
    )
    send(("a", 1, "1 1"))
    with fail_at_commit(after_publishing=False), pytest.raises(StreamingQueryException):
        send(("b", 1, "2 2"))
    assert collect_sorted_rows(edge_files.read_published_ranks(spark, root)) == [
        (1, 1.0)
    ]

    send()

    assert collect_sorted_rows(edge_files.read_published_ranks(spark, root)) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_burst_is_detected_across_batches(spark, deliver, root):
    send = partial(
        deliver, partial(edge_changes.track_bursts, min_sources=2), "edge_changes"
    )
    first_put = (1, "put", 1, 9, None, at(18))
    send(first_put)
    assert edge_changes.read_bursts(spark, root).isEmpty()

    edge_changes.compact_changes(spark, root)
    send(first_put, (2, "put", 1, 9, None, at(19)), (3, "put", 2, 9, None, at(0)))

    bursts_df = edge_changes.read_bursts(spark, root)
    assert collect_sorted_rows(
        bursts_df, "unix_seconds(period_start)", "n_puts", "n_sources"
    ) == [(at(0).timestamp(), 3, 2)]


def test_late_put_reads_only_weekly_partitions_overlapping_its_windows(
    spark, deliver, root
):
    send = partial(
        deliver, partial(edge_changes.track_bursts, min_sources=3), "edge_changes"
    )
    # Weekly partitions are aligned to the epoch, so a boundary falls at hour 72.
    hours = (71, 73, 1000, -1000)
    send(*((n, "put", n, 9, None, at(hour)) for n, hour in enumerate(hours)))
    original_read = VersionedTables.read_partitions
    scanned_sources = []

    def spy_read_partitions(*args):
        puts_df = original_read(*args)
        scanned_sources.extend(collect_sorted_rows(puts_df, "src"))
        return puts_df

    with patch.object(VersionedTables, "read_partitions", spy_read_partitions):
        send((4, "put", 4, 9, None, at(70)))

    assert scanned_sources == [(0,), (1,), (4,)]
    bursts_df = edge_changes.read_bursts(spark, root)
    assert collect_sorted_rows(
        bursts_df, "unix_seconds(period_start)", "n_sources"
    ) == [(at(hour).timestamp(), 3) for hour in (54, 60, 66)]


def test_file_redelivery_is_idempotent(spark, deliver, root):
    files = [("a", 1, None, b"same"), ("b", None, None, b"same")]
    deliver(uploads.upload_files, "source_files", *files)
    before = load_store(spark, root)

    deliver(uploads.upload_files, "source_files", *files)

    after = load_store(spark, root)
    assert collect_sorted_rows(after.files) == collect_sorted_rows(before.files)
    assert collect_sorted_rows(build_chunk_inventory(after)) == [
        (md5(b"same"), 4, 2, 2)
    ]


def test_out_of_order_version_does_not_overwrite_newer_version(spark, deliver, root):
    deliver(
        uploads.upload_files,
        "source_files",
        ("a", 1, at(2), b"new"),
        ("b", 1, at(1), b"old"),
    )
    deliver(
        uploads.upload_files,
        "source_files",
        ("a", 1, at(1), b"old"),
        ("b", 1, at(2), b"new"),
    )
    assert (
        collect_sorted_rows(load_store(spark, root).files, "recipe")
        == [([md5(b"new")],)] * 2
    )


def test_late_upload_does_not_override_newer_delete_or_upload(spark, deliver, root):
    send = partial(deliver, uploads.follow_commands, "store_commands")
    invalid_command = command(9, "upload", "x", None, 0)
    send(
        command(1, "delete", "deleted", None, 5),
        command(2, "upload", "current", b"current", 5),
        command(3, "upload", "replaced", b"outdated", 5),
        invalid_command,
    )

    send(
        command(4, "upload", "deleted", b"late", 1),
        command(5, "upload", "current", b"late", 1),
        command(6, "upload", "replaced", b"current", 6),
        invalid_command,
    )

    saved_store = SavedStore(spark, root)
    assert collect_sorted_rows(build_chunk_inventory(saved_store.contents())) == [
        (md5(b"current"), 7, 2, 2)
    ]
    assert collect_sorted_rows(saved_store.read("refused_commands"), "reason") == [
        ("no_content",)
    ]


def test_late_upload_reattributes_new_chunks_to_earlier_day(spark, deliver, root):
    send = partial(deliver, uploads.monitor_new_bytes, "store_commands")
    tuesday_upload = command(1, "upload", "a", b"bytes", 30)
    send(tuesday_upload)

    send(tuesday_upload, command(2, "upload", "b", b"bytes", 23))

    assert collect_sorted_rows(uploads.read_daily_new_bytes(spark, root)) == [
        (date(2024, 3, 4), 1, 5, 1, 5),
        (date(2024, 3, 5), 1, 5, 0, 0),
    ]
