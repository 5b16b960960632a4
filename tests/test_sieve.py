"""Tests that the key prefilter has no false negatives and few false positives."""

from __future__ import annotations

import pytest

from ranksieve.operators import sieve
from ranksieve.operators.sieve import prefilter_by_keys
from tests.helpers import collect_sorted_rows
from tests.plan_guard import recorded_shuffles

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    ("keys_per_word", "most_others"), [(4, 0.01), (16, 0.2), (1000, 1)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, keys_per_word, most_others
):
    monkeypatch.setattr(sieve, "N_WORDS", 2000 // keys_per_word)
    df = spark.range(50_000).selectExpr(
        "string(id) AS word", "id AS hash", "X'00' AS row"
    )
    keys_df = df.filter("hash < 2000")

    with recorded_shuffles() as shuffles:
        candidates = collect_sorted_rows(
            prefilter_by_keys(df, keys_df.union(keys_df), "word")
        )

    assert [row for row in candidates if row[1] < 2000] == collect_sorted_rows(keys_df)
    assert len(candidates) - 2000 <= most_others * 48_000
    assert not any("binary" in shuffle.schema for shuffle in shuffles)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_prefilter_runs_before_join_shuffle(spark, how):
    df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS load")
    keys_df = spark.range(10)
    with recorded_shuffles() as shuffles:
        assert (
            len(prefilter_by_keys(df, keys_df, "id").join(keys_df, "id", how).collect())
            == 10
        )
    assert sum(shuffle.n_bytes for shuffle in shuffles) < 20_000


def test_prefilter_with_no_keys_returns_no_rows(spark):
    assert prefilter_by_keys(spark.range(99), spark.range(0), "id").isEmpty()


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        prefilter_by_keys(
            spark.range(9), spark.range(9).selectExpr("int(id) AS id"), "id"
        )
