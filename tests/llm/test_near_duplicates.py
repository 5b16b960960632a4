"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm import near_duplicates, overlaps
from ranksieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from ranksieve.llm.signatures import SimilarityConfig, min_max_signatures, shingle_sets
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_sliced_array,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts: list[str | None], percent: int) -> list[tuple]:
    shingle_ids, components = {}, list(range(len(texts)))
    sets = [
        {shingle_ids.setdefault(x, len(shingle_ids)) for x in shingles(text)}
        for text in texts
    ]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and components[i] != components[j]
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            low, high = sorted([components[i], components[j]])
            components = [low if label == high else label for label in components]
    return [(i, len(sets[i]), label, label == i) for i, label in enumerate(components)]


def apply_word_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_template_pages(n_pages: int, n_slots: int) -> list[str]:
    """Generate pages from a 200-word template, filling each slot with one of four words."""
    rng = Random(n_slots)
    words = generate_prose(9, 200).split()
    pages = []
    for _ in range(n_pages):
        words[10 : 15 * n_slots : 15] = rng.choices(
            ["red", "green", "blue", "grey"], k=n_slots
        )
        pages.append(" ".join(words))
    return pages


def compute_components_and_tile_load(
    spark, texts: list[str], size: int = 5000
) -> tuple[list[int], list[int]]:
    """Return each text's component ID and the number of shingle sets sent to tiles per step."""
    n_compared = Counter()

    def patch_with_counter(name: str):
        compare = getattr(near_duplicates, name)

        def wrapper(*args):
            compared = compare(*args)
            n_compared[name] += compared.count()
            return compared

        n_compared[name] = 0
        return patch.object(near_duplicates, name, wrapper)

    with patch_with_counter("_compare_blocks"), patch_with_counter("_compare_across"):
        clusters = cluster_near_duplicates(documents(spark, texts), block_shingles=size)
    return [row[2] for row in collect_sorted_rows(clusters)], list(n_compared.values())


SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=40)


@settings(deadline=None)
@given(SETS, SETS, st.integers(1, 100), st.integers(1, 300))
def test_similar_pairs_match_brute_force(probes, targets, percent, n_cells):
    arrays = [
        pa.array(map(list, sets), pa.list_(pa.int64())) for sets in (probes, targets)
    ]
    with patch.multiple(overlaps, _MATRIX_CELLS=n_cells, _STRIP_CELLS=n_cells):
        actual = [
            pair
            for batch in overlaps.similar_pairs(*arrays, percent)
            for pair in zip(*batch)
        ]
    pairs = product(enumerate(probes), enumerate(targets))
    assert actual == [
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    words = generate_prose(0, 304).split()
    sets = shingle_sets(
        to_sliced_array([" ".join(words[:204]), " ".join(words[100:])]), 5
    )
    signatures = min_max_signatures(*sets, n_permutations=40_000, seed=0)
    match_rates = (signatures[..., 0] == signatures[..., 1]).mean(axis=0)
    np.testing.assert_allclose(match_rates, [1 / 3, 1 / 3], atol=0.01)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    chain_words = generate_prose(1, 400).split()
    long_text = generate_prose(2, 150_000)
    at_threshold, below_threshold = (
        generate_prose(seed, 104).split() for seed in (3, 4)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "One Two",
            "one\ttwo ",
            "one two three",
            "École a",
            "école a",
            "ab " * 9,
            "ab " * 5,
        ),
        *(" ".join(chain_words[start : start + 150]) for start in range(200, 0, -10)),
        *map(
            " ".join,
            (at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]),
        ),
        *(
            long_text,
            apply_word_edits(long_text, 500, Random(0)),
            long_text[: len(long_text) // 2],
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "digest", "bands", "kept", "found"
    )
    clusters = cluster_near_duplicates(docs, SimilarityConfig(percent=85))
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts, 85)


class TestCrowdedBuckets:
    def test_finds_all_matches_across_blocks(self, spark, as_if_large):
        rng, base = Random(5), generate_prose(6, 150)
        variants = [apply_word_edits(base, rng.randrange(7), rng) for _ in range(150)]
        texts = variants + [
            apply_word_edits(variant, 1, rng) for variant in variants[::2]
        ]
        rng.shuffle(texts)
        expected = brute_force_clusters(texts, 80)
        assert 20 < sum(row[3] for row in expected) < 120

        clusters = cluster_near_duplicates(documents(spark, texts), block_shingles=2000)

        assert collect_sorted_rows(clusters) == expected

    @pytest.mark.parametrize("n_edits", [1, 4])
    def test_comparisons_scale_linearly_with_cluster_size(
        self, spark, as_if_large, n_edits
    ):
        """With four edits, variants match the original (the last document) but not each other."""
        rng, base = Random(7), generate_prose(8, 200)
        texts = [
            *(
                apply_word_edits(base, n_edits if n % 2 else 9, rng)
                for n in range(1199)
            ),
            base,
        ]
        components, n_compared = compute_components_and_tile_load(spark, texts)
        assert set(components[1::2]) == {1}
        assert len(n_compared) == 2 and sum(n_compared) < 15 * len(texts)

    def test_pages_with_shared_boilerplate_match_only_their_duplicates(
        self, spark, as_if_large
    ):
        texts = [
            f"{generate_prose(-1, 200)} {generate_prose(n // 2, 80)} {n}"
            for n in range(1200)
        ]
        components, n_compared = compute_components_and_tile_load(spark, texts)
        assert components == [n - n % 2 for n in range(1200)]
        assert n_compared[1] <= len(texts)


def test_comparisons_scale_roughly_linearly_with_template_page_count(spark):
    pages = generate_template_pages(2400, n_slots=10)
    components, half_load = compute_components_and_tile_load(spark, pages[:1200])
    _, full_load = compute_components_and_tile_load(spark, pages)
    assert components == [row[2] for row in brute_force_clusters(pages[:1200], 80)]
    assert half_load[1] and full_load[1] < 2.5 * half_load[1]


def test_finds_sparse_template_page_matches_across_rounds(spark):
    pages = generate_template_pages(400, n_slots=12)
    expected = [row[2] for row in brute_force_clusters(pages, 80)]
    assert 100 < len(set(expected)) < 300
    assert compute_components_and_tile_load(spark, pages, size=1500)[0] == expected


def test_deduplication_keeps_first_document_per_cluster_and_preserves_columns(spark):
    a = generate_prose(1, 100)
    b = generate_prose(2, 100)
    rows = [
        (3, a),
        *[(2, f"{a} more")] * 2,
        (4, b),
        (4, a),
        (5, b),
        (None, a),
        (6, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (7, None)]), "kept", "marked_id", "n_rows"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated, "coalesce(doc_id, -1)", "kept['extra']"
    ) == [(n, 1) for n in (-1, 2, 6, 7)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
