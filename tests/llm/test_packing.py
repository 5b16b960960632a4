"""Tests that first-fit decreasing packing assigns every token to exactly one sequence."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ranksieve.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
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


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements


def assert_contiguous(chunks: list, capacity: int) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_matches_linear_scan(lengths):
    assert list(map(FirstFitPacker(20).place, lengths)) == first_fit(lengths, 20)


def test_single_group_is_packed_by_descending_length_then_id(spark):
    docs = documents(spark, [generate_prose(n, n % 13) for n in range(60)])
    chunks = pack_documents(docs, end_id=1, capacity=32).collect()
    chunks.sort(key=lambda chunk: (-chunk.length, chunk.doc_id, chunk.start))
    expected = first_fit([chunk.length for chunk in chunks], 32)
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == expected


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 60_000)]),
        (None, "no id"),
        *[(20, "twice")] * 2,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "ids", "group", "start", "length", "offset"
    )

    chunks = pack_documents(docs, end_id=1, capacity=100, docs_per_group=3).collect()

    expected = Counter(
        (doc_id, start, len(token_ids), *token_ids[start : start + 100])
        for doc_id, text in rows
        for token_ids in [reference_token_ids(text, 1)]
        for start in range(0, len(token_ids), 100)
    )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *unpack_token_ids(c.ids)) for c in chunks
        )
        == expected
    )
    assert_contiguous(chunks, 100)


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = Random(1)
    docs = documents(
        spark, [generate_prose(n, int(rng.lognormvariate(3, 1))) for n in range(1500)]
    )
    packed = [
        pack_documents(docs.repartition(n), end_id=1, capacity=256, docs_per_group=500)
        for n in (1, 5)
    ]
    sequence_lengths = assert_contiguous(packed[0].collect(), 256)
    assert sum(sequence_lengths.values()) > 0.99 * 256 * len(sequence_lengths)
    assert collect_sorted_rows(packed[0]) == collect_sorted_rows(packed[1])


def test_assemble_sequences_concatenates_chunks_and_appends_padding(spark):
    chunks = pack_documents(
        documents(spark, ["a b", "c d e", "f"]), end_id=1, capacity=6
    )
    a, c, f = (reference_token_ids(text, 1) for text in ("a b", "c d e", "f"))
    sequences = collect_sorted_rows(
        assemble_sequences(chunks, pad_id=300, capacity=6), "n_tokens", "ids"
    )
    assert [(n, unpack_token_ids(ids)) for n, ids in sequences] == [
        (3, [*a, 300, 300, 300]),
        (6, c + f),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), end_id=1).collect() == []


class TestHotIds:
    @pytest.mark.parametrize("doc_id", [7, None])
    def test_heavily_duplicated_row_is_distributed_across_groups(
        self, spark, as_if_large, doc_id
    ):
        docs = make_df(
            spark, DOCS_SCHEMA, [(doc_id, "one and the same")] * 400
        ).repartition(8)
        chunks = pack_documents(
            docs, end_id=1, capacity=32, docs_per_group=10
        ).collect()
        assert len(chunks) == 400
        assert_contiguous(chunks, 32)
        assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) <= 150
