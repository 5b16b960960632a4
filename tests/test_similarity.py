"""Tests that exact and near duplicates are all found without pairing files on frequent chunks."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from ranksieve.operators.dedup.similarity import (
    find_candidate_pairs,
    build_chunk_sets,
    find_duplicate_files,
    find_similar_files,
)
from ranksieve.operators.dedup.store import Store
from tests.helpers import at, make_df, collect_sorted_rows

RECIPE_PARTS_SCHEMA = (
    "file_path STRING, stored_at TIMESTAMP, first_seq BIGINT, recipe ARRAY<STRING>"
)


def build_store_from_recipes(
    spark, recipes: dict[str, list], part_lengths: tuple[int, ...] = (100,)
) -> Store:
    """Build a store with files timestamped in order, cycling through `part_lengths` per file."""
    rows = []
    for n, (path, recipe) in enumerate(recipes.items()):
        part_length = part_lengths[n % len(part_lengths)]
        rows += [
            (path, at(n), i, recipe[i : i + part_length])
            for i in range(0, len(recipe) or 1, part_length)
        ]
    return Store.from_parts(
        make_df(spark, RECIPE_PARTS_SCHEMA, rows), make_df(spark, "stored_chunks", [])
    )


def generate_recipes_and_expected_pairs(
    similarity: Fraction,
) -> tuple[dict[str, list], list[tuple]]:
    rng = Random(5)
    distinct_sets = {
        frozenset(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(150)
    }
    chunk_sets = {"".join(sorted(hashes)): hashes for hashes in distinct_sets}
    expected = [
        (a, b, len(chunk_sets[a] & chunk_sets[b]), len(chunk_sets[a] | chunk_sets[b]))
        for a, b in combinations(sorted(chunk_sets), 2)
        if len(chunk_sets[a] & chunk_sets[b])
        >= similarity * len(chunk_sets[a] | chunk_sets[b])
    ]
    assert any(Fraction(*pair[2:]) == similarity for pair in expected)
    return {path: [*path, None, path[0]] for path in sorted(chunk_sets)}, expected


@pytest.mark.parametrize("similarity", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_files_match_brute_force_comparison(spark, similarity):
    recipes, expected = generate_recipes_and_expected_pairs(similarity)
    assert (
        collect_sorted_rows(
            find_similar_files(build_store_from_recipes(spark, recipes), similarity)
        )
        == expected
    )


class TestLongRecipes:
    def test_similar_pairs_are_independent_of_part_and_slice_sizes(
        self, spark, as_if_large
    ):
        recipes, expected = generate_recipes_and_expected_pairs(Fraction(1, 3))
        recipes |= {f"~{path}": recipe[::-1] for path, recipe in recipes.items()}
        store = build_store_from_recipes(spark, recipes, part_lengths=(2, 5, 100))
        assert (
            collect_sorted_rows(
                find_similar_files(store, Fraction(1, 3), slice_hashes=2)
            )
            == expected
        )

    def test_duplicates_require_same_chunk_order_but_ignore_part_boundaries(
        self, spark, as_if_large
    ):
        recipe = ["a", "b", None, "a", "c"]
        recipes = {
            **dict.fromkeys(["original", "copy", "another"], recipe),
            "swapped": ["b", "a", None, "a", "c"],
            "moved gap": ["a", None, "b", "a", "c"],
            "longer": [*recipe, None, None],
            **dict.fromkeys(["empty", "empty too"], []),
        }
        duplicates_df = find_duplicate_files(
            build_store_from_recipes(spark, recipes, part_lengths=(2, 3, 100))
        )
        assert collect_sorted_rows(duplicates_df) == [
            (p, "original", 3) for p in ("another", "copy", "original")
        ]


def test_large_chunk_set_is_split_into_small_slices(spark):
    store = build_store_from_recipes(
        spark, {"disk": [f"hash {n % 5000}" for n in range(9000)]}
    )
    slices_df = build_chunk_sets(store, slice_hashes=100).slices
    [(n_hashes, max_slice_size)] = collect_sorted_rows(
        slices_df, "sum(size(hashes))", "max(size(hashes))"
    )
    assert n_hashes == 5000 and max_slice_size < 125


def test_shared_header_produces_no_candidate_pairs(spark):
    header = [f"header {i}" for i in range(10)]
    recipes = {f"file {n}": [*header, f"{n}a", f"{n}b", f"{n}c"] for n in range(2000)}
    assert find_candidate_pairs(
        build_chunk_sets(build_store_from_recipes(spark, recipes)), Fraction(7, 10)
    ).isEmpty()


def test_shared_chunk_pool_produces_few_candidate_pairs(spark):
    rng = Random(2)
    hash_pool = [f"hash {n}" for n in range(100)]
    store = build_store_from_recipes(
        spark, {f"file {n}": rng.sample(hash_pool, 20) for n in range(2000)}
    )
    assert find_candidate_pairs(build_chunk_sets(store), Fraction(7, 10)).count() < 100
