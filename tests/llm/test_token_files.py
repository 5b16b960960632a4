"""Test that token files round-trip losslessly, ordered by document ID."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ranksieve.llm.token_files import (
    ShardLayout,
    ShardReader,
    from_planes,
    read_token_files,
    to_planes,
    write_token_files,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
    with_conflicting_columns,
)


def test_planes_group_bytes_or_bits_by_position():
    ids = np.array([0x0101, 0x0302, 0x0003], "<u2")
    assert to_planes(ids, 8).tolist() == [[1, 2, 3], [1, 3, 0]]
    assert to_planes(ids, 1).ravel().tolist() == [
        0b101,
        0b110,
        *[0] * 6,
        0b011,
        0b010,
        *[0] * 6,
    ]


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_planes_round_trip(ids, plane_bits):
    planes = to_planes(np.array(ids, "<u4"), plane_bits)
    assert from_planes(planes, plane_bits)[: len(ids)].tolist() == ids


@pytest.mark.parametrize(
    ("layout", "end_id"), [(ShardLayout(8, 64), 0), (ShardLayout(1, 1001), 70_000)]
)
def test_edge_case_rows_round_trip_in_order_across_chunks_and_shards(
    spark, tmp_path, layout, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        *(generate_prose(n, 30) for n in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "b"),
        (-5, "b"),
        *enumerate(texts),
        (2**63 - 1, "z"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows[::-1]), "start", "shard", "place", "ids"
    )
    output_dir = f"{tmp_path}/my tokens"

    manifest = write_token_files(
        docs, output_dir, end_id=end_id, layout=layout, shard_ids=500
    )

    expected_ids = [reference_token_ids(text, end_id) for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    actual_rows = collect_sorted_rows(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual_rows] == [
        (start, doc_id, len(token_ids), token_ids)
        for start, (doc_id, _), token_ids in zip(starts, rows, expected_ids)
    ]
    assert manifest.count() > 5


def test_range_read_skips_unneeded_chunks(spark, tmp_path):
    text = generate_prose(1, 2000)
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, [text]), str(output_dir), end_id=0, layout=ShardLayout(8, 1000)
    )
    (shard,) = (output_dir / "shards").iterdir()
    data = bytearray(shard.read_bytes())
    assert len(data) < 2 * len(reference_token_ids(text, 0))
    # Deliberately corrupt the first chunk.
    data[100] ^= 1
    shard.write_bytes(data)

    with pa.OSFile(str(shard)) as file:
        assert (
            ShardReader(file).ids(1500, 3200).tolist()
            == reference_token_ids(text, 0)[1500:3200]
        )
    with pytest.raises(PySparkException, match="ZstdError"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(data[:-1]))


def test_read_ignores_orphan_shards_and_write_rejects_existing_directory(
    spark, tmp_path
):
    output_dir = tmp_path / "tokens"
    assert write_token_files(documents(spark, []), str(output_dir), end_id=0).isEmpty()
    (output_dir / "shards" / "left-by-a-lost-task.planes").write_bytes(b"unfinished")

    assert read_token_files(spark, str(output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(output_dir), end_id=0)
