"""Test SimHash fingerprints against a bitwise majority vote, and clusters against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ranksieve.llm import simhash
from ranksieve.llm.simhash import SimHashConfig, fingerprint_links, cluster_by_simhash
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def voted_fingerprint(text: str | None, width: int = 4) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        words[i : i + width] for i in range(max(len(words) + 1 - width, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_components(vertices: list, edges: list[tuple]) -> dict:
    labels = {vertex: vertex for vertex in vertices}
    while updates := [
        (b, labels[a])
        for edge in edges
        for a, b in (edge, edge[::-1])
        if labels[a] < labels[b]
    ]:
        labels.update(sorted(updates, reverse=True))
    return labels


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(fingerprints.items(), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return label_components(list(fingerprints), edges)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def flip_bits(fingerprint: int, bits) -> int:
    return to_signed_int64(fingerprint ^ sum(1 << bit for bit in bits))


def compute_linked_components(
    spark, fingerprints: set[int], *options
) -> dict[int, int]:
    df = make_df(spark, "fingerprint BIGINT", zip(fingerprints))
    return label_components(
        list(fingerprints), collect_sorted_rows(fingerprint_links(df, *options))
    )


@given(
    st.lists(st.sampled_from([*"aAÉb \t\x0b\x1c", "cd "])).map("".join),
    st.integers(1, 5),
)
def test_fingerprint_matches_majority_vote_of_shingle_hashes(text, width):
    assert SimHashConfig(width).fingerprint(text.encode()) == voted_fingerprint(
        text, width
    )


def test_shingles_span_chunk_boundaries_in_long_texts():
    for text in (
        generate_prose(1, 120_000),
        "x" * 600_000 + " y",
        f"a b{' ' * 600_000}c d",
    ):
        assert SimHashConfig().fingerprint(text.encode()) == voted_fingerprint(text)


def test_candidate_pairs_require_enough_matching_bytes(monkeypatch):
    monkeypatch.setattr(simhash, "_MEETINGS_PER_STEP", 50)
    fingerprint_bytes = np.random.default_rng(0).integers(253, 256, (80, 8), np.uint8)
    fingerprint_bytes[:, 0] = 7
    bucket = {"mask": 255, "shared": 7, "tile": 0, "position": 0}
    columns = {name: [value] * 80 for name, value in bucket.items()}
    tile = pa.table({"fingerprint": fingerprint_bytes.view("<i8").ravel(), **columns})

    candidates = [
        pair for batch in simhash._candidate_pairs(tile, 4) for pair in zip(*batch)
    ]

    pairs = combinations(range(80), 2)
    assert candidates == [
        (a, b)
        for a, b in pairs
        if (fingerprint_bytes[a] == fingerprint_bytes[b]).sum() >= 4
    ]


def test_links_hamming_distance_four_but_not_five_at_any_byte_positions(spark):
    rng, fingerprints = Random(1), set()
    for positions in [*combinations(range(8), 4), *combinations(range(8), 5)]:
        base = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {
            base,
            flip_bits(
                base, (8 * position + rng.randrange(8) for position in positions)
            ),
        }
    expected = brute_force_components(dict(zip(fingerprints, fingerprints)))
    assert len(set(expected.values())) == 70 + 2 * 56
    for bucket_size in (1, 1000):
        assert (
            compute_linked_components(spark, fingerprints, SimHashConfig(), bucket_size)
            == expected
        )


class TestCrowdedCells:
    @pytest.mark.parametrize("max_distance", [1, 4, 7])
    def test_splitting_buckets_preserves_components(
        self, spark, as_if_large, max_distance
    ):
        rng = Random(max_distance)
        variable_bits = range(58 - 7 * max_distance, 64)
        bit_flips = (rng.sample(variable_bits, max_distance + n % 3) for n in range(90))
        fingerprints = {flip_bits(-5, bits) for bits in bit_flips}
        expected = brute_force_components(
            dict(zip(fingerprints, fingerprints)), max_distance
        )
        assert 1 < len(set(expected.values())) < len(fingerprints)
        assert (
            compute_linked_components(
                spark, fingerprints, SimHashConfig(4, max_distance), 8
            )
            == expected
        )

    def test_dense_cluster_has_bounded_tile_size_and_edge_count(
        self, spark, as_if_large
    ):
        dense_df = spark.range(2048).toDF("fingerprint")
        tile_counts = (
            simhash._tiles(dense_df, SimHashConfig(), 500)
            .groupBy("mask", "shared", "tile")
            .count()
        )
        assert tile_counts.agg({"count": "max"}).first()[0] < 600
        assert fingerprint_links(dense_df, SimHashConfig(), 500).count() < 200 * 2048


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    words = generate_prose(2, 3000).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One Two",
        "one\ttwo",
        *(" ".join(words[n:]) for n in range(0, 300, 9)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "kept", "label", "_salt"
    )
    fingerprints = dict(enumerate(map(voted_fingerprint, texts)))
    components = brute_force_components(fingerprints)
    assert collect_sorted_rows(cluster_by_simhash(docs)) == [
        (n, to_signed_int64(fingerprints[n]), label, label == n)
        for n, label in components.items()
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (None, "b"), (5, "b"), (5, "b"), (5, "c"), (2, "c")]
    result_df = cluster_by_simhash(make_df(spark, DOCS_SCHEMA, rows))
    assert collect_sorted_rows(
        result_df, "nvl(doc_id, -1)", "nvl(component_id, -1)", "kept"
    ) == [
        *((-1, -1, True), (-1, 5, False), (2, 2, True)),
        *((5, 2, False), (5, 5, True), (5, 5, True)),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte():
    with pytest.raises(ValueError, match="max_distance"):
        SimHashConfig(max_distance=8)
