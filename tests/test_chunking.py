"""Test chunk boundaries against hand-computed cases and a byte-by-byte reference implementation."""

from __future__ import annotations

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.functions.rolling_hash import (
    anchor_flags,
    chunk_ends,
    boundary_crossings,
)
from ranksieve.operators.dedup.chunking import (
    PER_ROW_CHUNKING,
    ChunkingConfig,
    find_anchors,
    chunk,
    compute_recipes,
)
from ranksieve.operators.dedup.large_objects import chunk_blocks
from tests import brute_force
from tests.helpers import make_df, md5, collect_sorted_rows

HAND_COMPUTED_CASES = {
    "zeros give minimum sizes": ("00000000000000", (2, 4, 4), [2, 2, 2, 1]),
    "only forced cuts": ("010101010101010101", (2, 4, 4), [4, 4, 1]),
    "no empty last chunk": ("0101010101010101", (2, 4, 4), [4, 4]),
    "an anchor too close is passed over": (
        "010301010101010302",
        (2, 4, 4),
        [2, 4, 2, 1],
    ),
    "bytes are signed": ("FF0102FE0505", (2, 512, 8), [4, 2]),
    "as long as the window": ("0000", (2, 4, 4), [2]),
    "shorter than the window": ("07", (2, 4, 4), [1]),
    "empty": ("", (2, 4, 4), []),
    "remainder 2 passes modulus 6": ("010300010505", (2, 6, 8), [2, 4]),
    "the largest parameters": ("0000", (2**31 - 2,) * 3, [2]),
}

runs = st.builds(
    lambda byte, n: byte * n, st.sampled_from([b"\0", b"\xff"]), st.integers(0, 60)
)
contents = st.lists(st.binary(max_size=40) | runs, max_size=6).map(b"".join)
chunkings = st.builds(
    lambda half_min, modulus, half_range: ChunkingConfig(
        2 * half_min, modulus, 2 * (half_min + half_range)
    ),
    st.integers(1, 12),
    st.sampled_from([2, 4, 6, 16, 512, 600, 32766, 32770, 1 << 16, 1 << 17, 2**31 - 2]),
    st.integers(0, 20),
)


def compute_anchor_flags(content: bytes, config: ChunkingConfig) -> bytearray:
    return anchor_flags(
        np.frombuffer(content, np.int8), config.min_size, config.modulus
    )


@settings(deadline=None, database=None, max_examples=300)
@given(contents, chunkings)
def test_chunk_ends_match_brute_force(content, config):
    size_limits = config.min_size, config.max_size
    end_offsets = chunk_ends(
        compute_anchor_flags(content, config), 0, len(content), *size_limits
    )
    assert end_offsets == list(
        accumulate(map(len, brute_force.chunks(content, config)))
    )


def assert_crossings_match_chunk_ends(
    content: bytes, config: ChunkingConfig, border: int
) -> None:
    flags = compute_anchor_flags(content, config)
    size_limits = (config.min_size, config.max_size)
    for start, (overshoot, n_chunks) in enumerate(
        zip(*boundary_crossings(flags, border, *size_limits))
    ):
        offsets = [start, *chunk_ends(flags, start, len(content), *size_limits)]
        assert (
            offsets[n_chunks]
            == border + overshoot
            == min(offset for offset in offsets if offset >= border)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(contents.filter(len), chunkings, st.data())
def test_boundary_crossings_match_chunk_ends_for_each_start_offset(
    content, config, data
):
    assert_crossings_match_chunk_ends(
        content, config, data.draw(st.integers(1, len(content)))
    )


@pytest.mark.parametrize("opening", [b"", b"\0", b"\xff", b"\0\0\1"])
def test_boundary_crossings_with_and_without_early_resynchronisation(opening):
    content = opening * 900 + Random(2).randbytes(3000)
    assert_crossings_match_chunk_ends(content, ChunkingConfig(8, 32, 64), border=2900)


@pytest.mark.parametrize(
    "window, modulus", [(16, 64), (48, 600), (6, 1 << 17), (4, 40_000)]
)
def test_anchor_flags_match_convolution_on_large_input(window, modulus):
    data = np.random.default_rng(1).integers(-128, 128, 1_000_000, dtype=np.int8)
    weights = [pow(257, exponent, modulus) for exponent in range(window)]
    is_anchor = (
        np.convolve(data.astype(np.int64), weights, "valid") % modulus & (modulus - 1)
        == 0
    )
    assert is_anchor.any()
    assert anchor_flags(data, window, modulus) == bytes(window) + is_anchor.tobytes()


def test_per_row_chunking_matches_hand_computed_cases(spark):
    schema = "name STRING, content BINARY, min_size INT, modulus INT, max_size INT"
    cases = [
        (name, bytes.fromhex(data), *params)
        for name, (data, params, _) in HAND_COMPUTED_CASES.items()
    ]
    chunks_df = chunk(make_df(spark, schema, cases).coalesce(1), PER_ROW_CHUNKING)
    assert collect_sorted_rows(chunks_df, "name", "seq", "chunk_size") == sorted(
        (name, seq, size)
        for name, case in HAND_COMPUTED_CASES.items()
        for seq, size in enumerate(case[2])
    )


@pytest.mark.parametrize(
    "sizes",
    [(3, 4, 8), (2, 5, 8), (2, 4, 7), (0, 4, 8), (-2, 4, 8), (4, 4, 2), (2, None, 8)],
)
def test_invalid_chunking_config_is_rejected(sizes):
    with pytest.raises(ValueError):
        ChunkingConfig(*sizes)


def test_every_interior_position_of_long_zero_run_is_an_anchor(spark):
    rows = [(1, bytes(20)), (2, b""), (3, bytes(1_200_000))]
    files_df = make_df(spark, "id INT, content BINARY", rows)
    anchor_stats_df = (
        find_anchors(files_df.coalesce(1))
        .groupBy("id")
        .agg({"position": "max", "*": "count"})
    )
    assert collect_sorted_rows(
        anchor_stats_df, "id", "`max(position)`", "`count(1)`"
    ) == [
        (1, 19, 4),
        (3, 1_199_999, 1_200_000 - 16),
    ]


def test_compute_recipes_avoids_shuffle_and_prunes_columns(spark, odd_dir):
    files_df = spark.read.parquet(f"{odd_dir}/source_files.parquet").select(
        "file_path", "content"
    )
    plan = compute_recipes(files_df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ReadSchema: struct<file_path:string,content:binary>" in plan


@pytest.mark.parametrize("chunks_per_segment, fan_in", [(1, 4), (3, 256)])
def test_chunk_blocks_matches_whole_object_chunking(spark, chunks_per_segment, fan_in):
    """Long byte runs prevent boundary resynchronisation, so segments depend on all earlier ones."""
    rng, config = Random(3), ChunkingConfig(6, 16, 20)
    objects = {
        "runs": rng.randbytes(33) + bytes(300) + b"\xff" * 401 + rng.randbytes(200),
        "whole segments": b"\xff" * 60,
        "ends in the overlap": rng.randbytes(61),
        "tiny": b"x",
    }
    blocks = [("empty", 0, b"")]
    for name, content in objects.items():
        boundaries = [0, *sorted(rng.choices(range(len(content)), k=12)), len(content)]
        blocks += [
            (name, n**3 - 9, content[a:b])
            for n, (a, b) in enumerate(pairwise(boundaries))
        ]
    blocks_df = make_df(
        spark, "name STRING, block_no BIGINT, block_data BINARY", blocks + blocks[::3]
    )

    chunks_df = chunk_blocks(
        blocks_df, "name", config, chunks_per_segment=chunks_per_segment, fan_in=fan_in
    )

    expected_chunks = {
        name: brute_force.chunks(content, config) for name, content in objects.items()
    }
    assert collect_sorted_rows(
        chunks_df, "name", "seq", "byte_offset", "chunk_hash"
    ) == sorted(
        (name, seq, sum(map(len, chunks[:seq])), md5(chunk_data))
        for name, chunks in expected_chunks.items()
        for seq, chunk_data in enumerate(chunks)
    )
