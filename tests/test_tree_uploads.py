"""Tests that on-disk directory uploads match single-pass chunking and minimize shuffled content."""

from __future__ import annotations

import shutil
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.functions.rolling_hash import find_sync_point, chunk_ends
from ranksieve.jobs.upload import upload_tree
from ranksieve.operators.dedup import large_objects
from ranksieve.operators.dedup.chunking import DEFAULT_CHUNKING, ChunkingConfig
from ranksieve.operators.dedup.restore import restore
from ranksieve.operators.dedup.store import Store
from ranksieve.sources import file_trees
from ranksieve.sources.file_trees import read_file_segments
from tests.helpers import md5, collect_sorted_rows
from tests.plan_guard import Shuffle, recorded_shuffles
from tests.test_chunking import compute_anchor_flags

LARGE_FILES = {
    f"folder {n % 2}/file {n}": Random(n).randbytes(2_000_000) for n in range(6)
}
TOTAL_BYTES = sum(map(len, LARGE_FILES.values()))


def write_input_files(folder: Path, contents: dict[str, bytes]) -> str:
    for path, data in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(data)
    return str(folder)


def assert_matches_single_pass_chunking(
    store: Store, contents: dict[str, bytes], chunking: ChunkingConfig
):
    expected = []
    for path, data in sorted(contents.items()):
        size_limits = chunking.min_size, chunking.max_size
        end_offsets = chunk_ends(
            compute_anchor_flags(data, chunking), 0, len(data), *size_limits
        )
        expected += [
            (path, n, md5(data[start:end]))
            for n, (start, end) in enumerate(pairwise([0, *end_offsets]))
        ]
    entries_df = store.parts.selectExpr("file_path", "first_seq", "posexplode(recipe)")
    assert (
        collect_sorted_rows(entries_df, "file_path", "first_seq + pos", "col")
        == expected
    )
    assert dict(collect_sorted_rows(restore(store), "file_path", "content")) == contents


def moved(shuffles: list[Shuffle]) -> float:
    """Return the ratio of shuffled bytes, including hashes, to the total size of `LARGE_FILES`."""
    return sum(shuffle.n_bytes for shuffle in shuffles) / TOTAL_BYTES


@settings(deadline=None, database=None, max_examples=1000)
@given(st.sets(st.integers(0, 120), max_size=50), st.integers(1, 6), st.integers(0, 14))
def test_sync_point_is_chunk_boundary_for_every_entry_offset(
    anchors, min_size, size_delta
):
    flags = bytearray(offset in anchors for offset in range(121))
    size_limits = (min_size, min_size + size_delta)
    if (sync_point := find_sync_point(flags, 100, *size_limits)) is not None:
        assert sync_point < 100
        assert all(
            sync_point in chunk_ends(flags, start, 120, *size_limits)
            for start in range(size_limits[1])
        )


def test_random_data_has_early_sync_point_and_constant_data_has_none():
    def find_first_sync_point(data: bytes) -> int | None:
        return find_sync_point(
            compute_anchor_flags(data, DEFAULT_CHUNKING), len(data), 16, 1024
        )

    assert all(
        find_first_sync_point(Random(n).randbytes(20_000)) < 8_000 for n in range(50)
    )
    assert (
        find_first_sync_point(bytes(20_000))
        is find_first_sync_point(b"\xff" * 20_000)
        is find_first_sync_point(b"")
        is None
    )


@pytest.mark.parametrize("block_bytes", [1, 25, 1000])
def test_segments_overlap_and_cover_files_of_every_length(spark, tmp_path, block_bytes):
    contents = {f"{n:02}": Random(n).randbytes(n) for n in range(50)}
    segments_df = read_file_segments(
        spark, write_input_files(tmp_path, contents), 10, 4, block_bytes
    )
    assert collect_sorted_rows(segments_df) == [
        (path, start // 10, data[start : start + 14])
        for path, data in contents.items()
        for start in range(0, len(data) or 1, 10)
    ]


def test_read_segments_allows_growth_after_listing_but_rejects_truncated_overlap(
    tmp_path,
):
    def read_last_block_segment_sizes(file_size: int) -> list[int]:
        write_input_files(tmp_path, {"a": bytes(file_size)})
        listing_batch = pa.record_batch(
            {"file_path": ["a"], "n_blocks": [2], "block_no": [1]}
        )
        (segment_batch,) = file_trees._read_segments(
            f"file:{tmp_path}", 20, 10, 4, [listing_batch]
        )
        return list(map(len, segment_batch["data"].to_pylist()))

    assert read_last_block_segment_sizes(55) == [14, 14, 14, 5]
    with pytest.raises(OSError, match="shrank"):
        read_last_block_segment_sizes(23)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(4, 8, 24), ChunkingConfig(2, 6, 40), ChunkingConfig(8, 4, 8)],
)
def test_segmented_chunking_matches_single_pass(spark, tmp_path, monkeypatch, chunking):
    monkeypatch.setattr(large_objects, "CHUNKS_PER_SEGMENT", 4)
    monkeypatch.setattr(large_objects, "FAN_IN", 16)
    rng = Random(0)
    segment_length = 4 * chunking.max_size

    def generate_byte_run() -> bytes:
        n = rng.randrange(2 * segment_length)
        return rng.choice([rng.randbytes(n), rng.randbytes(n), bytes(n), b"\xff" * n])

    contents = {
        f"mixed/{n}": b"".join(generate_byte_run() for _ in range(n)) for n in range(30)
    }
    contents |= {
        f"sized/{n}": rng.randbytes(n)
        for n in range(segment_length - 2, 2 * segment_length + 3)
    }
    input_dir = write_input_files(tmp_path / "in", contents)

    store = upload_tree(
        spark, input_dir, f"{tmp_path}/store", chunking, block_bytes=3 * segment_length
    )

    assert_matches_single_pass_chunking(store, contents, chunking)


@pytest.fixture(scope="module")
def first_upload(spark, tmp_path_factory) -> tuple[str, list[Shuffle]]:
    base_dir = tmp_path_factory.mktemp("first")
    with recorded_shuffles() as shuffles:
        upload_tree(
            spark, write_input_files(base_dir / "in", LARGE_FILES), f"{base_dir}/store"
        )
    return f"{base_dir}/store", shuffles


def test_first_upload_shuffles_content_once(first_upload):
    assert 1 < moved(first_upload[1]) < 1.5


class TestWithBroadcasts:
    most_moved = 0.1

    def test_small_edit_to_large_file_shuffles_little_data(
        self, spark, first_upload, tmp_path
    ):
        root = shutil.copytree(first_upload[0], f"{tmp_path}/store")
        path, data = min(LARGE_FILES.items())
        edited_files = LARGE_FILES | {path: data[:300_000] + b"edit" + data[300_000:]}
        with recorded_shuffles() as shuffles:
            store = upload_tree(
                spark, write_input_files(tmp_path / "in", edited_files), root
            )
        assert_matches_single_pass_chunking(store, edited_files, DEFAULT_CHUNKING)
        assert moved(shuffles) < self.most_moved


@pytest.mark.usefixtures("as_if_large")
class TestWithoutBroadcasts(TestWithBroadcasts):
    """Without broadcast joins, chunk hashes are shuffled but file content still is not."""

    most_moved = 0.5
