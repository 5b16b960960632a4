"""Tests that store reports handle multi-part recipes without concatenating the parts."""

from __future__ import annotations

import pytest

from ranksieve.operators.dedup.grouping import find_sharing_groups, plan_store_split
from ranksieve.operators.dedup.integrity import (
    find_missing_or_corrupt_hashes,
    find_integrity_errors,
    harmed_files,
    compute_recipe_checksums,
)
from ranksieve.operators.dedup.store import Store, build_chunk_index
from ranksieve.operators.dedup.transfer import with_listing_features
from tests.helpers import make_df, md5, collect_sorted_rows
from tests.plan_guard import recorded_plans

A, B, C, LOST = map(md5, (b"a", b"bb", b"cccc", b"lost"))
RECIPE_PARTS = [
    ("long", 0, [A, LOST, A]),
    ("long", 3, [A, LOST]),
    ("long", 5, [B]),
    ("short", 0, [B, B]),
    ("alone", 0, [C]),
    ("empty", 0, []),
]


@pytest.fixture
def store(spark):
    parts = make_df(
        spark, "file_path STRING, first_seq BIGINT, recipe ARRAY<STRING>", RECIPE_PARTS
    )
    chunks = [(md5(data), len(data), data) for data in (b"a", b"bb", b"cccc")]
    with recorded_plans() as plans:
        yield Store.from_parts(parts, make_df(spark, "stored_chunks", chunks))
    assert not any("flatten(" in plan for plan in plans)


def test_chunk_index_counts_each_file_once_across_parts(store):
    assert collect_sorted_rows(
        build_chunk_index(store), "chunk_hash", "ref_count", "n_files"
    ) == sorted([(A, 3, 1), (B, 3, 2), (C, 1, 1), (LOST, 2, 1)])


def test_chunk_missing_from_two_parts_is_reported_once(store):
    assert collect_sorted_rows(find_integrity_errors(store)) == [
        (LOST, "missing", 2, 1)
    ]
    assert collect_sorted_rows(
        harmed_files(store, find_missing_or_corrupt_hashes(store))
    ) == [("long", 1)]


def test_checksums_cover_all_parts_in_order(store):
    full_recipes = {
        "alone": [C],
        "empty": [],
        "long": [A, LOST, A, A, LOST, B],
        "short": [B, B],
    }
    assert collect_sorted_rows(compute_recipe_checksums(store)) == [
        (path, len(recipe), md5(",".join(recipe).encode()))
        for path, recipe in full_recipes.items()
    ]


def test_shared_chunk_in_last_part_groups_files(store):
    assert collect_sorted_rows(find_sharing_groups(store)) == [
        ("alone", "alone", 1, 4),
        ("empty", "empty", 1, 0),
        ("long", "long", 2, 3),
        ("short", "long", 2, 3),
    ]


def test_split_plan_counts_each_file_and_chunk_once(store):
    assert (
        collect_sorted_rows(plan_store_split(store, 1), "store_files", "store_bytes")
        == [(4, 7)] * 4
    )


def test_listing_features_have_one_row_per_file(spark, store):
    listing = make_df(
        spark, "file_path STRING, n_bytes BIGINT", [("long", 9), ("new", 9)]
    )
    features = with_listing_features(listing, store.parts)
    assert collect_sorted_rows(features, "file_path") == [("long",), ("new",)]
