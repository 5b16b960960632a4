"""Tests comparing stratified index search with brute-force BM25 scoring."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest

from ranksieve.llm import lexical_index, lexical_search
from ranksieve.llm.lexical_index import BM25Params, build_index, load_index
from ranksieve.llm.lexical_search import search_index
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_sliced_array,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def terms(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def reference_bm25_ranking(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(tfs.total() for _, tfs in doc_term_counts)
    doc_freqs = Counter(term for _, tfs in doc_term_counts for term in tfs)

    def compute_score(query_terms: set[str], tfs: Counter) -> int:
        length_norm = 100 - b + b * tfs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tfs[term] // (1000 * tfs[term] + k1 * length_norm))
            for term in query_terms & tfs.keys()
        )

    rows = []
    for item_id, text in items:
        top_k = sorted(
            (-compute_score(set(terms(text)), tfs), doc_id)
            for doc_id, tfs in doc_term_counts
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/index"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return variable-length texts with a small vocabulary, so frequencies vary and scores tie."""
    texts = [generate_prose(n % 400, 1 + n % 400 // 2, "abcÉ") for n in range(600)]
    return list(zip(Random(0).sample(range(-300, 300), 600), texts))


class TestManyShardsAndBlocks:
    @pytest.mark.parametrize(
        ("k", "k1", "b"), [(1, 20, 50), (7, 12, 100), (1000, 0, 0)]
    )
    def test_ranking_matches_brute_force(
        self, spark, as_if_large, folder, corpus, k, k1, b
    ):
        items = [(n, generate_prose(-n, 1 + 3 * n, "ABcÉ")) for n in range(12)]
        build_index(
            make_df(spark, DOCS_SCHEMA, corpus),
            folder,
            BM25Params(k1, b),
            shard_bytes=20_000,
        )

        index = load_index(spark, folder)
        queries = make_df(spark, ITEMS_SCHEMA, items)

        result = search_index(index, queries, k, block_entries=5 * k + 50)
        assert collect_sorted_rows(result) == reference_bm25_ranking(
            corpus, items, k, k1, b
        )


def build_single_shard(texts: list[str]) -> pa.Table:
    n_terms = sum(len(terms(text)) for text in texts)
    normaliser = partial(BM25Params().normaliser, n_docs=len(texts), n_terms=n_terms)
    ids = pa.array(range(len(texts)))
    return pa.Table.from_batches(
        lexical_index._build_shard(0, ids, to_sliced_array(texts), normaliser)
    )


def test_postings_are_sorted_by_stratum_then_descending_term_frequency(corpus):
    texts = [text for _, text in corpus]
    directory, *rows = build_single_shard(texts).to_pylist()
    assert directory["normalisers"] == sorted(directory["normalisers"])
    indexed_counts = Counter()
    for row in rows:
        sort_keys = [
            (directory["normalisers"][doc], -tf)
            for doc, tf in zip(row["docs"], row["tfs"])
        ]
        assert sort_keys == sorted(sort_keys) and row["df"] == len(sort_keys)
        for doc, tf in zip(row["docs"], row["tfs"]):
            indexed_counts[directory["doc_ids"][doc], row["term"]] += tf
    assert indexed_counts == Counter(
        (n, term) for n, text in enumerate(texts) for term in terms(text)
    )


def test_prunes_strata_that_cannot_reach_top_k():
    shard = build_single_shard(["needle" + " hay" * n for n in range(300)])
    query_block = pa.Table.from_pylist(
        [{"query_id": 1, "terms": [{"term": "needle", "weight": 9}]}]
    )
    original_score = lexical_search._Shard._score
    with patch.object(
        lexical_search._Shard, "_score", autospec=True, side_effect=original_score
    ) as score_spy:
        search = partial(
            lexical_search._search_shards,
            SimpleNamespace(value=query_block),
            BM25Params(),
            5,
        )
        (result,) = search(shard.to_batches())
    assert result["doc_id"].to_pylist() == [0, 1, 2, 3, 4]
    n_strata = len(set(shard["normalisers"][0].as_py()))
    assert sum(len(call.args[3]) for call in score_spy.call_args_list) < n_strata / 5


def test_handles_edge_case_documents_and_queries(spark, folder):
    long_text = f"{generate_prose(1, 200_000)} needle"
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "X_needle-x"]),
        *[(50, "x two")] * 2,
    ]
    items = [*enumerate([*EDGE_CASE_TEXTS, long_text, "unknown words"])]
    conflicting_columns = (
        "term",
        "length",
        "score",
        "rank",
        "shard",
        "col",
        "query_id",
    )
    index = build_index(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [*docs, (None, "x")]), *conflicting_columns
        ),
        folder,
    )
    queries = make_df(
        spark, ITEMS_SCHEMA, [*items, *items, (None, "x"), (None, "needle")]
    )

    result = search_index(
        index, with_conflicting_columns(queries, *conflicting_columns)
    )

    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert collect_sorted_rows(result.fillna(99)) == reference_bm25_ranking(
        docs, [*items, (99, "x needle")], 50
    )


def test_zero_weight_term_returns_no_results(spark, folder):
    index = build_index(documents(spark, ["the"] * 600), folder)
    assert search_index(index, make_df(spark, ITEMS_SCHEMA, [(1, "the")])).isEmpty()


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_results(spark, folder, texts, items):
    index = build_index(documents(spark, texts), folder)
    assert (
        search_index(index, make_df(spark, ITEMS_SCHEMA, enumerate(items))).collect()
        == []
    )


def test_build_rejects_existing_path_and_load_rejects_incomplete_index(spark, tmp_path):
    with pytest.raises(FileExistsError):
        build_index(documents(spark, ["a"]), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(tmp_path))
