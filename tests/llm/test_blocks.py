"""Tests for splitting data into size-bounded blocks and batches without losing rows."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ranksieve.llm.blocks import split_into_blocks, rebatch_by_group
from tests.helpers import collect_sorted_rows


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_keeps_groups_intact_and_emits_them_eagerly(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))
    assert all(len(batch) - batch.count(batch[0]) <= batch_size for batch in rebatched)


def test_blocks_contain_each_row_once_and_respect_size_limit(spark):
    df = spark.range(30).selectExpr("id", "id % 7 + 1 AS size")
    blocks = [collect_sorted_rows(block) for block in split_into_blocks(df, ["id"], 40)]
    assert sum(blocks, []) == collect_sorted_rows(df)
    assert all(sum(size for _, size in block[:-1]) < 40 for block in blocks)
