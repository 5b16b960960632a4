"""Pipeline tests from raw documents to packed sequences. All texts and credentials are fake."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ranksieve.workspace import materialize
from tests.helpers import make_arrow_table, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.plan_guard import forbid_slow_operators

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

BENCHMARK_ITEM = generate_prose("item", 30)
CLEAN_DOCS = {n: generate_prose(n, 60 + n % 100) for n in range(600)}
JUNK_DOCS = {
    1000 + n: generate_prose(-n, 80).upper().replace(" ", "!! ") for n in range(120)
}
INJECTED_DOCS = {
    2000: CLEAN_DOCS[7],
    2001: f"{CLEAN_DOCS[8]} and a few more words",
    2002: f"{generate_prose('a', 50)} {BENCHMARK_ITEM} {generate_prose('b', 50)}",
    2003: f"{generate_prose('c', 140)} password=correct-horse",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (n, text, "en", "web", len(text))
        for n, text in (CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS).items()
    ]
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, docs),
        (
            "labels",
            "doc_id BIGINT, quality INT",
            [*((n, 1) for n in range(0, 600, 2)), (1, None)],
        ),
        ("benchmark", "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)]),
    ):
        pq.write_table(make_arrow_table(schema, rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_packs_only_clean_deduplicated_and_redacted_text(spark, data_dir):
    with forbid_slow_operators():
        chunks = corpus_pipeline.run(spark, data_dir).collect()
    expected = CLEAN_DOCS | {
        2003: INJECTED_DOCS[2003].replace("correct-horse", "[SECRET]")
    }
    assert {chunk.doc_id: unpack_token_ids(chunk.ids) for chunk in chunks} == {
        doc_id: reference_token_ids(text, 1) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
class TestEachStage:
    def test_handles_edge_case_rows_and_conflicting_columns(
        self, spark, data_dir, name, stage
    ):
        texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "token=abcdefghijk"]
        rows = [
            *enumerate(texts, 101),
            (None, CLEAN_DOCS[1]),
            *[(1, CLEAN_DOCS[2])] * 2,
        ]
        conflicting_columns = ("score", "kept", "original", "row", "contaminated", "id")
        docs = with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
        )

        result = materialize(stage(spark, docs, data_dir))

        expected = Counter(doc_id for doc_id, _ in rows)
        expected -= Counter(
            {"quality_classifier": [101, 102, 103], "near_dedup": [1]}.get(name)
        )
        if name == "packing":
            result = result.filter("start = 0")
        else:
            assert result.dtypes == docs.dtypes
        assert (
            Counter(doc_id for (doc_id,) in result.select("doc_id").collect())
            == expected
        )
        if name == "secret_scan":
            redacted = result.filter("n_chars IS NOT NULL").select("text", "n_chars")
            assert redacted.collect() == [("token=[SECRET]", 14)]

    def test_empty_input_returns_no_rows(self, spark, data_dir, name, stage):
        assert materialize(
            stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), data_dir)
        ).isEmpty(), name
