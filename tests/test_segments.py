"""Tests that segments built from blocks match slices of the object and shuffle block data once."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from ranksieve.jobs import images
from ranksieve.operators.dedup import large_objects, segments
from ranksieve.operators.dedup.segments import (
    compute_block_layout,
    build_segments_from_blocks,
    compute_block_bucket_width,
)
from tests.helpers import make_arrow_table, make_df, collect_sorted_rows
from tests.odd_tables import HIGHEST, LOWEST
from tests.plan_guard import recorded_shuffles
from tests.test_moved_bytes import get_payload_shuffle_sizes

LENGTH, OVERLAP = 20, 6

DISK_BLOCKS = [(n % 2, 3 * n, Random(n).randbytes(2048)) for n in range(4000)]
DISK_BYTES = 2048 * len(DISK_BLOCKS)


def generate_edge_case_blocks() -> list[tuple]:
    """Generate empty, short and long blocks for objects of every length up to a few segments."""
    rng = Random(5)
    blocks = [
        (-1, LOWEST, b""),
        (-1, HIGHEST, b""),
        (-2, LOWEST, b"a"),
        (-2, HIGHEST, bytes(70)),
    ]
    for size in [*range(90), 1500]:
        content = rng.randbytes(size)
        offsets = [0, 0, *sorted(rng.choices(range(size + 1), k=size // 7)), size, size]
        block_numbers = sorted(
            rng.sample(range(-len(offsets), len(offsets)), len(offsets) - 1)
        )
        blocks += [
            (size, n, content[a:b])
            for n, (a, b) in zip(block_numbers, pairwise(offsets))
        ]
    return blocks


@pytest.mark.parametrize("per_stretch", [1, 8, 1000])
def test_segments_match_slices_of_full_object(spark, monkeypatch, per_stretch):
    monkeypatch.setattr(segments, "SEGMENTS_PER_STRETCH", per_stretch)
    blocks, objects = generate_edge_case_blocks(), {}
    for image_id, _, data in blocks:
        objects[image_id] = objects.get(image_id, b"") + data
    blocks_df = make_df(spark, "image_blocks", blocks[::-1] + blocks[::3])

    result = build_segments_from_blocks(
        blocks_df,
        compute_block_layout(blocks_df, "image_id"),
        "image_id",
        LENGTH,
        OVERLAP,
    )

    assert result.most == 1500 // LENGTH
    assert collect_sorted_rows(result.rows) == sorted(
        (image_id, start // LENGTH, content[start : start + LENGTH + OVERLAP])
        for image_id, content in objects.items()
        for start in range(0, len(content) or 1, LENGTH)
    )


def test_bucket_width_adapts_to_block_numbering_and_bounds_bucket_size(spark):
    sparse = [(1, 1000 * n, bytes(10)) for n in range(300)]
    dense = [(2, 7 * n, bytes(1 + n // 10)) for n in range(300)]

    def get_bucket_width(blocks: list[tuple]) -> int:
        layout = compute_block_layout(
            make_df(spark, "image_blocks", blocks), "image_id"
        )
        return compute_block_bucket_width(layout, "image_id", 200)

    assert get_bucket_width(sparse) == 20 * 1000
    width = get_bucket_width(sparse + dense)
    bytes_per_bucket = Counter()
    for image_id, block_no, data in sparse + dense:
        bytes_per_bucket[image_id, block_no // width] += len(data)
    assert 100 < max(bytes_per_bucket.values()) <= 2 * 200 + 30


@pytest.mark.usefixtures("as_if_large")
class TestWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @classmethod
    def uploaded(cls, spark, as_if_large, tmp_path_factory):
        """Return the image store path and the shuffles from a re-upload with one block changed."""
        base_dir = tmp_path_factory.mktemp("disks")
        old_blocks = [(0, 0, b"older"), *DISK_BLOCKS[1:]]
        for name, rows in (
            ("old", old_blocks),
            ("new", Random(0).sample(DISK_BLOCKS, len(DISK_BLOCKS))),
        ):
            pq.write_table(make_arrow_table("image_blocks", rows), base_dir / name)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(large_objects, "CHUNKS_PER_SEGMENT", 96)
            patch.setattr(segments, "SEGMENTS_PER_STRETCH", 16)
            images.upload_images(
                spark.read.parquet(f"{base_dir}/old"), f"{base_dir}/store"
            )
            with recorded_shuffles() as shuffles:
                images.upload_images(
                    spark.read.parquet(f"{base_dir}/new"), f"{base_dir}/store"
                )
        return f"{base_dir}/store", shuffles

    def test_upload_shuffles_blocks_once(self, uploaded):
        *others, largest = sorted(uploaded[1], key=lambda shuffle: shuffle.n_bytes)
        assert largest.n_bytes == pytest.approx(DISK_BYTES, rel=0.05)
        # Segments at bucket boundaries and the segment with the new chunk are shuffled again.
        reshuffle_sizes = [
            x.n_bytes
            for x in others
            if "binary" in x.schema and "recipe" not in x.schema
        ]
        assert sum(reshuffle_sizes) < 0.1 * DISK_BYTES
        # Segment heads are shuffled with the recipes; the remaining shuffles contain no block data.
        assert max(shuffle.n_bytes for shuffle in others) < 0.15 * DISK_BYTES

    def test_partial_restore_shuffles_only_chunks_of_requested_blocks(
        self, spark, uploaded, tmp_path
    ):
        request_rows = [
            *DISK_BLOCKS[50::100],
            DISK_BLOCKS[50],
            (0, 1),
            (0, None),
            (None, 0),
            (9, 0),
        ]
        requests = make_df(spark, "image_blocks", request_rows)
        with recorded_shuffles() as shuffles:
            restored = images.restore_images(
                spark, uploaded[0], f"{tmp_path}/out", requests
            )
        assert collect_sorted_rows(restored, *requests.columns) == DISK_BLOCKS[50::100]
        assert sum(get_payload_shuffle_sizes(shuffles)) < 0.04 * DISK_BYTES

    def test_restores_all_blocks_of_requested_image(self, spark, uploaded, tmp_path):
        requests = make_df(spark, "image_id BIGINT", [(1,)])
        restored = images.restore_images(
            spark, uploaded[0], f"{tmp_path}/out", requests
        )
        assert (
            collect_sorted_rows(restored, "image_id", "block_no", "block_data")
            == DISK_BLOCKS[1::2]
        )
