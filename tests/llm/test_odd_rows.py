"""Tests for the row and column guarantees shared by all per-document operators."""

from __future__ import annotations

from collections import Counter

import pytest

from ranksieve.llm.decontamination import mark_leaks
from ranksieve.llm.language_id import fit_language_model, predict_languages
from ranksieve.llm.license_scan import scan_licenses
from ranksieve.llm.periodic_runs import find_runs
from ranksieve.llm.quality import fit_quality, score_quality
from ranksieve.llm.repetition import check_repetition
from ranksieve.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from ranksieve.llm.simhash import with_fingerprints
from ranksieve.llm.texts import slices
from tests.helpers import make_df
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_sliced_array,
    with_conflicting_columns,
)

OPERATORS = {
    "fingerprints": with_fingerprints,
    "leaks": lambda docs: mark_leaks(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "language": lambda docs: predict_languages(docs, fit_language_model(docs)),
    "licenses": scan_licenses,
    "quality": lambda docs: score_quality(
        docs, fit_quality(docs, docs.filter("doc_id > 4"))
    ),
    "redaction": lambda docs: redact_secrets(docs, SecretScanner({})),
    "repetition": check_repetition,
    "runs": find_runs,
    "secrets": lambda docs: scan_secrets(docs, SecretScanner({})),
}
INTERNAL_COLUMN_NAMES = (
    "found",
    "FOUND_",
    "redacted",
    "features",
    "bits",
    "id",
    "a.b",
    "_salt",
)
OUTPUT_COLUMN_NAMES = (
    "score",
    "kept",
    "labels",
    "leaks",
    "secrets",
    "n_words",
    "lang_pred",
    "runs",
)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_rows_and_columns(spark, name):
    rows = [
        (n or None, text, [None, "a", "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = make_df(spark, f"{DOCS_SCHEMA}, lang STRING", rows)

    result = OPERATORS[name](
        with_conflicting_columns(docs, *INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES)
    )

    result_rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row[:3] for row in result_rows) == Counter(rows)
    assert set(Counter(map(repr, result_rows)).values()) == {2}
    assert all(
        row[column] == {"extra": 1}
        for row in result_rows
        for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name](make_df(spark, f"{DOCS_SCHEMA}, lang STRING", [])).collect()
        == []
    )


def test_slices_preserve_row_boundaries_and_have_bounded_size():
    texts = ["", "x" * 5000, *["y" * 100] * 50, *[""] * 200]
    chunks = [chunk.to_pylist() for _, chunk in slices(to_sliced_array(texts), 1000)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 1000 and len(chunk) < 20 for chunk in chunks)
