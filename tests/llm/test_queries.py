"""Test corpus queries on generated tables against SQL, reference code or held-out labels."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from ranksieve.llm import queries, queries_sql
from tests.comparison import assert_same_table, run_sql
from tests.helpers import make_arrow_table, collect_sorted_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    reference_token_ids,
    generate_prose,
    sha256,
    words_of,
)
from tests.llm.test_decontamination import folded
from tests.llm.test_license_scan import phrase_places
from tests.llm.test_periodic_runs import remove_looped_words
from tests.llm.test_repetition import BASE_METRICS, base_measures
from tests.llm.test_secret_scan import reference_spans, generate_fake_secret
from tests.llm.test_simhash import brute_force_components, voted_fingerprint
from tests.plan_guard import forbid_slow_operators, recorded_plans

QUERIES = (
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.secret_spans,
    queries.quality_scores,
    queries.repetition_rules,
    queries.license_labels,
    queries.languages,
    queries.token_file_roundtrip,
    queries.simhash_duplicates,
    queries.periodic_runs,
    queries.ranked_search,
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    with forbid_slow_operators(), ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).toArrow(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def beside_docs(results, docs):
    """Return a function that joins a query's results to the documents on doc_id."""

    def join_with_docs(query) -> list[dict]:
        result_rows = results[query].sort_by("doc_id").to_pylist()
        assert [row["doc_id"] for row in result_rows] == [doc["doc_id"] for doc in docs]
        return list(map(dict.__or__, docs, result_rows))

    return join_with_docs


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assign_fold(row: dict, n_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


def test_url_verdicts_use_only_native_operators(spark, data_dir):
    with forbid_slow_operators(), recorded_plans() as plans:
        rows = queries.url_verdicts(spark, data_dir).collect()
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
        if keyword in "".join(plans)
    ]
    assert len(rows) == pq.read_table(f"{data_dir}/pages.parquet").num_rows
    verdicts = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdicts.get(row.rule, model_verdict)


def test_benchmark_leaks_flag_documents_containing_an_item(beside_docs, data_dir):
    items = (
        pq.read_table(f"{data_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    for row in beside_docs(queries.benchmark_leaks):
        text = folded(row["text"])
        matched_ids = [
            str(item["item_id"]) for item in items if folded(item["text"]) in text
        ]
        assert (row["item_ids"], row["contaminated"]) == (
            ",".join(matched_ids),
            bool(matched_ids),
        )


def test_near_duplicates_match_sql(results, data_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATES, data_dir)
    assert_same_table(results[queries.near_duplicates], expected)


def test_packing_preserves_all_tokens_with_little_padding(results, docs):
    segments = results[queries.packed_sequences].to_pylist()
    ids = {doc["doc_id"]: reference_token_ids(doc["text"], 1) for doc in docs}
    for segment in segments:
        segment_tokens = ids[segment["doc_id"]][segment["start"] :][: segment["length"]]
        assert segment["ids_crc32"] == checksum(segment_tokens)
    n_tokens = sum(segment["length"] for segment in segments)
    assert n_tokens == sum(map(len, ids.values()))
    assert n_tokens > 0.99 * 2048 * len(
        {segment["sequence_id"] for segment in segments}
    )


def test_secret_spans_and_digests_match_reference(beside_docs):
    for row in beside_docs(queries.secret_spans):
        spans = reference_spans(row["text"])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row["base_sha256"] == sha256(serialized)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert row["spans"] == serialized


def write_documents(folder, texts: list[str]) -> str:
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, enumerate(texts)), folder / "documents.parquet"
    )
    return str(folder)


def test_bare_credential_is_detected_only_by_learned_format(spark, tmp_path):
    """All credentials in this test are synthetic."""
    texts = [
        f"use {generate_fake_secret(99)}",
        *(
            f"{generate_prose(n, 30)} token={generate_fake_secret(n)}"
            for n in range(30)
        ),
    ]
    result_df = queries.secret_spans(spark, write_documents(tmp_path, texts)).where(
        "doc_id = 0"
    )
    assert collect_sorted_rows(result_df, "base_sha256", "spans") == [
        (sha256(""), "like_assign:4:29")
    ]


def test_repetition_within_word_is_rejected_only_by_suffix_array(spark, tmp_path):
    texts = [generate_prose(1, 20), f"{generate_prose(1, 20)} {'buy-now-' * 50}"]
    result_df = queries.repetition_rules(spark, write_documents(tmp_path, texts))
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_quality_accuracy_on_held_out_labels(beside_docs, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    label_by_doc = dict(zip(labels["doc_id"], labels["quality"]))
    rows = beside_docs(queries.quality_scores)
    assert all(row["held_out"] == (assign_fold(row, 5) == 0) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and label_by_doc.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) > 0.9


def test_repetition_metrics_match_reference(beside_docs):
    for row in beside_docs(queries.repetition_rules):
        assert tuple(map(row.get, BASE_METRICS)) == base_measures(row["text"])


def test_license_labels_include_phrase_matches_and_named_licenses(beside_docs):
    for row in beside_docs(queries.license_labels):
        n_words, matches = phrase_places(row["text"])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"]) == (n_words, len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(labels) and {*labels} <= {
            *row["labels"].split(",")
        }
        assert ("mit" in row["labels"]) == ("the mit license" in folded(row["text"]))


def test_language_accuracy_on_held_out_documents(beside_docs):
    rows = beside_docs(queries.languages)
    assert all(row["held_out"] == (assign_fold(row, 3) == 1) for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_token_files_contain_all_documents_in_order(beside_docs):
    rows = beside_docs(queries.token_file_roundtrip)
    ids = [reference_token_ids(row["text"], 0) for row in rows]
    expected = zip(
        accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert [(row["start"], row["n_tokens"], row["ids_crc32"]) for row in rows] == list(
        expected
    )


def test_simhash_clusters_match_brute_force(beside_docs):
    rows = beside_docs(queries.simhash_duplicates)
    fingerprints = {row["doc_id"]: voted_fingerprint(row["text"]) for row in rows}
    assert [row["fingerprint"] for row in rows] == [
        f"{x:016x}" for x in fingerprints.values()
    ]
    assert {x["doc_id"]: x["component_id"] for x in rows} == brute_force_components(
        fingerprints
    )


def test_collapsed_texts_match_brute_force(beside_docs):
    for row in beside_docs(queries.periodic_runs):
        assert row["collapsed_sha256"] == sha256(
            " ".join(remove_looped_words(words_of(row["text"])))
        )


def test_ranked_search_matches_sql(results, data_dir):
    assert_same_table(
        results[queries.ranked_search], run_sql(queries_sql.RANKED_SEARCH, data_dir)
    )
