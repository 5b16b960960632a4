"""Validate approximate queries, models and store split plans against exact results."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ranksieve.jobs import membership, models
from ranksieve.operators.dedup.grouping import plan_store_split
from ranksieve.operators.dedup.store import Store
from ranksieve.operators.graph.estimates import estimate_heavy_hitters
from ranksieve.operators.graph.rank_reports import estimate_rank_quantiles
from ranksieve.plans import estimates, usage
from ranksieve.plans.inputs import graph_edges, read_graph_pages
from ranksieve.plans.shared_sql import (
    EDGES_CTE,
    LINES_CTE,
    REFERENCES_CTE,
    SOURCE_CHUNKS_CTE,
    utc_trunc_sql,
)
from ranksieve.plans.store_sql import STORE_FIRST_UPLOAD
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import at, read_files_by_path, make_df, md5, collect_sorted_rows


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def run_reference_sql(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def load_edge_list(data_dir: str) -> list[tuple]:
    return run_reference_sql(f"WITH {EDGES_CTE} SELECT src, dst FROM edges", data_dir)


def test_quantile_rank_error_is_within_tolerance(spark):
    n = 200_000
    ranks_df = spark.range(n).selectExpr(f"pow(id * 7919 % {n}, 2) AS rank")
    quantiles = collect_sorted_rows(
        estimate_rank_quantiles(ranks_df, estimates.PERMILLES)
    )
    assert [permille for permille, _ in quantiles] == list(estimates.PERMILLES)
    assert all(
        abs(math.sqrt(rank) / n - permille / 1000) < 0.001
        for permille, rank in quantiles
    )


def test_quantiles_are_exact_for_small_graph(spark, odd_dir):
    ranks = sorted(brute_force.pagerank(load_edge_list(odd_dir)).values())
    expected = {
        p: ranks[math.ceil(p * len(ranks) / 1000) - 1] for p in estimates.PERMILLES
    }
    actual_df = estimates.approx_rank_quantiles(spark, odd_dir)
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_heavy_hitter_counts_are_exact_for_small_input(spark, odd_dir):
    query = f"WITH {LINES_CTE} SELECT dst, count(*) FROM edges WHERE src != dst GROUP BY 1 ORDER BY 1"
    assert collect_sorted_rows(
        estimates.approx_heavy_targets(spark, odd_dir)
    ) == run_reference_sql(query, odd_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {-1: 150_000, -2: 500, -3: 249}
    dst_expr = "if(n < 150000, -1, if(n < 150500, -2, if(n < 150749, -3, n)))"
    permuted_df = spark.range(500_000).selectExpr("id * 7919 % 500000 AS n")
    edges_df = permuted_df.selectExpr("-9L AS src", f"{dst_expr} AS dst")
    self_loops_df = spark.range(9000).selectExpr("-4L", "-4L")

    actual = dict(
        estimate_heavy_hitters(edges_df.union(self_loops_df), 0.001).collect()
    )

    assert actual.keys() == {-1, -2}
    assert all(
        abs(estimate - exact_counts[dst]) <= 250 for dst, estimate in actual.items()
    )


def test_supporter_estimates_are_close_to_exact_counts(spark, data_dir):
    expected = brute_force.find_reachable_vertices(
        [(dst, src) for src, dst in load_edge_list(data_dir)], steps=3
    )
    actual = dict(estimates.approx_supporters(spark, data_dir).collect())

    assert actual.keys() == expected.keys()
    ratios = np.array([actual[vertex] / len(expected[vertex]) for vertex in expected])
    assert np.mean(abs(ratios - 1) <= 0.25) >= 0.95
    assert 1 / 4 <= ratios.min() and ratios.max() <= 4


def test_related_page_scores_approximate_personalised_pagerank(spark, data_dir):
    seeds = {
        v
        for (v,) in run_reference_sql(
            "SELECT vertex_id FROM graph_nodes WHERE is_trusted", data_dir
        )
    }
    expected = brute_force.personalised_pagerank(load_edge_list(data_dir), seeds)
    actual = {
        row[:2]: row[2]
        for row in estimates.approx_related_pages(spark, data_dir).collect()
    }

    assert min(actual.values()) >= 0.02
    assert (
        np.mean([pair in actual for pair, score in expected.items() if score >= 0.03])
        >= 0.99
    )
    assert (
        np.mean([abs(score - expected[pair]) <= 0.01 for pair, score in actual.items()])
        >= 0.99
    )


def test_deduplicated_size_estimate_is_within_five_percent(spark, data_dir):
    ((_, n_chunks, unique_chunks, n_bytes, unique_bytes, _),) = run_reference_sql(
        STORE_FIRST_UPLOAD, data_dir
    )
    actual = estimates.approx_dedup_ratio(spark, data_dir).first()

    assert actual[:2] == (n_chunks, n_bytes)
    assert actual[2:4] == pytest.approx((unique_chunks, unique_bytes), rel=0.05)
    assert actual.ratio_estimate == n_bytes / actual.unique_bytes_estimate


def test_tenant_growth_estimate_is_within_five_percent(spark, data_dir):
    monthly_rows = run_reference_sql(
        f"""SELECT tenant_id, {utc_trunc_sql("month", "stored_at")}, flatten(list(recipe)) FROM stored_files
            WHERE tenant_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
        data_dir,
    )
    actual = collect_sorted_rows(estimates.approx_tenant_chunk_growth(spark, data_dir))

    cumulative_hashes = defaultdict(set)
    for row, (tenant, month, entries) in zip(actual, monthly_rows, strict=True):
        hashes = [entry for entry in entries if entry is not None]
        cumulative_hashes[tenant].update(hashes)
        assert row[:3] == (tenant, month, len(hashes))
        assert row[3:] == pytest.approx(
            (len(set(hashes)), len(cumulative_hashes[tenant])), rel=0.05
        )


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    ids_df = spark.range(100_000)
    hashes_df = ids_df.selectExpr(
        "md5(string(id)) AS chunk_hash", "id < 50000 AS stored"
    )
    membership.publish_bloom_filter(hashes_df.where("stored"), str(tmp_path))

    probed_df = membership.probe_bloom_filter(hashes_df, str(tmp_path))

    positive_rates = dict(
        probed_df.groupBy("stored").agg(expr("avg(int(maybe_stored))")).collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01
    assert sum(map(len, read_files_by_path(tmp_path).values())) < 50_000 * 2


def test_membership_covers_every_incoming_chunk(spark, data_dir):
    expected = run_reference_sql(
        f"""WITH RECURSIVE {SOURCE_CHUNKS_CTE}
            SELECT DISTINCT chunk_hash, p.chunk_size, s.chunk_size IS NOT NULL
            FROM pieces p LEFT JOIN stored_chunks s USING (chunk_hash) ORDER BY 1""",
        data_dir,
    )
    actual = collect_sorted_rows(estimates.approx_chunk_membership(spark, data_dir))

    mismatches = [
        row
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        all(maybe_stored for *_, maybe_stored in mismatches) and len(mismatches) <= 10
    )


def test_spam_model_detects_unlabelled_link_farm(spark, tmp_path):
    rng = Random(4)
    edges = [(page, rng.randrange(200)) for page in range(200) for _ in range(3)]
    edges += [
        (page, page // 10 * 10 + n) for page in range(200, 260) for n in range(10)
    ]
    edges += [(None, 1), (999, 999)]
    pages = [(page, None, None, page < 5, page >= 200) for page in range(250)]

    scores_df = models.score_spam(
        make_df(spark, "graph_edges", edges),
        make_df(spark, "graph_nodes", pages).withColumnRenamed("vertex_id", "id"),
        "id % 5 = 0",
        f"{tmp_path}/model",
    )

    rows_by_id = {row.id: row for row in scores_df.collect()}
    assert {page for page in range(260) if rows_by_id[page].spam_score > 0.5} == set(
        range(200, 260)
    )
    assert [rows_by_id[page].role for page in (5, 6, 255, 999)] == [
        "held_out",
        "train",
        "unlabelled",
        "unlabelled",
    ]


@pytest.mark.parametrize("is_spam", [False, True])
def test_spam_model_handles_single_class_labels(spark, tmp_path, is_spam):
    pages_df = make_df(spark, "graph_nodes", [(1, None, None, None, is_spam)])
    scores_df = models.score_spam(
        make_df(spark, "graph_edges", [(1, 2)]),
        pages_df.withColumnRenamed("vertex_id", "id"),
        "false",
        f"{tmp_path}/model",
    )
    assert collect_sorted_rows(scores_df, "spam_score") == [(float(is_spam),)] * 2


def test_spam_model_meets_auc_threshold_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    holdout_condition = "id % 5 = 0"
    edges_df = graph_edges(spark, data_dir)
    pages_df = read_graph_pages(spark, data_dir)
    flipped_labels_df = pages_df.withColumn(
        "is_spam", expr(f"is_spam != ({holdout_condition})")
    )

    scores_df = models.score_spam(
        edges_df, pages_df, holdout_condition, f"{tmp_path}/true"
    )
    rescored_df = models.score_spam(
        edges_df, flipped_labels_df, holdout_condition, f"{tmp_path}/flipped"
    )

    holdout_pdf = scores_df.where("role = 'held_out'").join(pages_df, "id").toPandas()
    spam_scores, non_spam_scores = (
        holdout_pdf.spam_score[holdout_pdf.is_spam == label].values
        for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(spam_scores, non_spam_scores)) + 1) / 2
    metrics = json.loads((tmp_path / "true/quality.json").read_text())
    assert auc > 0.85
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert dict(collect_sorted_rows(rescored_df, "id", "spam_score")) == pytest.approx(
        dict(collect_sorted_rows(scores_df, "id", "spam_score"))
    )


def test_known_share_matches_reference_sql(spark, odd_dir):
    expected = run_reference_sql(
        f"""WITH RECURSIVE {SOURCE_CHUNKS_CTE}
            SELECT k, sum(if(chunk_hash IN (SELECT chunk_hash FROM stored_chunks), chunk_size, 0))
                      / sum(chunk_size)
            FROM pieces GROUP BY k""",
        odd_dir,
    )
    actual = collect_sorted_rows(
        estimates.upload_savings_model(spark, odd_dir), "file_path", "known_share"
    )
    assert dict(actual) == pytest.approx(dict(expected))


@pytest.mark.parametrize("chunks, share", [([], 0.0), ([(md5(b"x"), 1, b"x")], 1.0)])
def test_savings_model_handles_single_training_file(spark, tmp_path, chunks, share):
    files_df = make_df(
        spark, "source_files", [("a", 1, None, b"x"), ("b", None, None, b"y")]
    )
    store = Store(
        make_df(spark, "stored_files", []), make_df(spark, "stored_chunks", chunks)
    )
    predictions_df = models.predict_savings(
        files_df, store, "file_path = 'b'", f"{tmp_path}/model"
    )
    assert collect_sorted_rows(predictions_df) == [
        ("a", False, share, share),
        ("b", True, 0.0, share),
    ]


def test_savings_model_outperforms_mean_baseline(spark, data_root):
    predictions_pdf = estimates.upload_savings_model(
        spark, f"{data_root}/sf0.1"
    ).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    train_mean = predictions_pdf.known_share[~predictions_pdf.held_out].mean()

    assert (
        len(holdout_pdf) >= 500 and predictions_pdf.predicted_share.between(0, 1).all()
    )
    mse = ((holdout_pdf.known_share - holdout_pdf.predicted_share) ** 2).mean()
    assert mse <= 0.85 * ((holdout_pdf.known_share - train_mean) ** 2).mean()


def test_store_split_colocates_similar_files_despite_common_header(spark):
    rng = Random(9)
    recipes = {
        f"{group_id}/{file_no}": [
            "header",
            *(f"{group_id}:{n}" for n in rng.sample(range(12), 8)),
        ]
        for group_id in range(120)
        for file_no in range(5)
    }
    recipes |= {"empty": [], "damaged": [None, "missing"]}
    hashes = {h for recipe in recipes.values() for h in recipe} - {None, "missing"}
    store = Store(
        make_df(
            spark, "stored_files", [(path, 1, at(0), recipes[path]) for path in recipes]
        ),
        make_df(spark, "stored_chunks", [(chunk_hash, 100) for chunk_hash in hashes]),
    )

    plan = plan_store_split(store, n_stores=4).collect()

    hashes_by_store = defaultdict(set)
    n_files = Counter(row.store_no for row in plan)
    for row in plan:
        hashes_by_store[row.store_no] |= hashes.intersection(recipes[row.file_path])
    assert sorted(row.file_path for row in plan) == sorted(recipes)
    assert {row[1:] for row in plan} == {
        (n, n_files[n], 100 * len(hashes_by_store[n])) for n in range(4)
    }
    assert max(map(len, hashes_by_store.values())) < 1.08 * len(hashes) / 4


def test_store_split_is_balanced_with_low_duplication_on_generated_data(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    ((unsplit_bytes, random_split_bytes),) = run_reference_sql(
        f"""WITH {REFERENCES_CTE}
            SELECT sum(chunk_size)::BIGINT AS a, sum(chunk_size * n)::BIGINT AS b FROM (
                SELECT chunk_hash, chunk_size, count(DISTINCT hash(file_path) % 8) AS n
                FROM refs GROUP BY ALL)""",
        data_dir,
    )
    store_sizes = dict(
        collect_sorted_rows(
            usage.store_split_plan(spark, data_dir), "store_no", "store_bytes"
        )
    )

    assert len(store_sizes) == 8
    assert max(store_sizes.values()) < 1.1 * sum(store_sizes.values()) / 8
    assert (
        sum(store_sizes.values()) - unsplit_bytes
        < (random_split_bytes - unsplit_bytes) / 4
    )
