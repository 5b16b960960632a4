"""Tests comparing periodic run detection with brute force. The repetitive texts are synthetic."""

from __future__ import annotations

from itertools import groupby, product
from time import monotonic

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm import periodic_runs
from ranksieve.llm.periodic_runs import RunThresholds, find_runs, maximal_runs
from ranksieve.llm.queries import summarize_runs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_sliced_array,
    documents,
    collect_ordered,
    generate_prose,
    sha256,
    words_of,
)

REPEATED_PIECES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9))
)


def brute_force_runs(
    words: list, rule: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    min_period_by_span = {}
    for period in range(1, len(words) // rule.min_periods + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(rule.min_words, rule.min_periods * period):
                min_period_by_span.setdefault((start, length), period)
            start += length - period
    return sorted(
        ((*span, q) for span, q in min_period_by_span.items()), key=lambda run: run[::2]
    )


def remove_looped_words(words: list[str]) -> list[str]:
    repeated_indices = {
        i
        for start, length, period in brute_force_runs(words)
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in repeated_indices]


def find_sorted_runs(
    symbols: list[int], rule: RunThresholds
) -> list[tuple[int, int, int]]:
    return sorted(
        maximal_runs(np.array(symbols, np.int64), rule), key=lambda run: run[::2]
    )


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for symbols in (
        list(bits) for n in range(11) for bits in product((0, 1), repeat=n)
    ):
        assert find_sorted_runs(symbols, RunThresholds(2, 2)) == brute_force_runs(
            symbols, RunThresholds(2, 2)
        )


@settings(max_examples=300, deadline=None)
@given(REPEATED_PIECES, st.integers(1, 5), st.integers(2, 9), st.integers(2, 5))
def test_nested_and_overlapping_runs(segments, n_repeats, min_words, min_periods):
    symbols = list("".join(pattern * n for pattern, n in segments).encode()) * n_repeats
    rule = RunThresholds(min_words, min_periods)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_BLOCK_POSITIONS", 3)
        assert find_sorted_runs(symbols, rule) == brute_force_runs(symbols, rule)


@settings(deadline=None)
@given(st.lists(REPEATED_PIECES, min_size=1, max_size=4))
def test_texts_in_a_slice_are_collapsed_independently(texts):
    texts = [
        "\n ".join("".join(pattern * n for pattern, n in segments)).replace("c", "é")
        for segments in texts
    ]
    result = periodic_runs._analyze_runs(to_sliced_array(texts), RunThresholds())
    for text, runs, collapsed in zip(
        texts, result["runs"].to_pylist(), result["collapsed"]
    ):
        assert [tuple(run.values()) for run in runs] == brute_force_runs(words_of(text))
        assert (collapsed.as_py() or text) == "\n ".join(
            remove_looped_words(words_of(text))
        )


def test_collapsing_preserves_text_outside_runs(spark):
    expected_by_input = {
        " Go\tha ha ha\nha ha ha  now\n": " Go\tha  now\n",
        "ha ha ha ha ha": "ha ha ha ha ha",
        "Ha ha ha ha ha ha": "Ha ha ha ha ha ha",
        "a b a b a b a b a a a a a a": "a b",
    }
    rows = collect_ordered(
        find_runs(documents(spark, [*expected_by_input, *EDGE_CASE_TEXTS]))
    )
    assert [row.collapsed for row in rows] == [
        *expected_by_input.values(),
        *EDGE_CASE_TEXTS,
    ]
    assert [row.n_looped_words for row in rows[:5]] == [5, 0, 0, 12, 0]


def test_very_long_runs_avoid_quadratic_runtime(spark):
    texts = [
        "ha " * 300_000 + "stop " + "ha " * 300_000,
        f"{generate_prose(1, 40_000)} " * 5,
    ]
    start_time = monotonic()
    rows = collect_ordered(find_runs(documents(spark, texts)))
    assert [list(map(tuple, row.runs)) for row in rows] == [
        [(0, 300_000, 1), (300_001, 300_000, 1)],
        [(0, 200_000, 40_000)],
    ]
    assert rows[0].collapsed == "ha stop ha " and monotonic() - start_time < 60


def test_summary_reports_first_run_with_most_repetitions(spark):
    texts = ["x y " * 4 + "a b " * 6 + "c " * 6, "a b c " * 4 + "a", *EDGE_CASE_TEXTS]
    rows = collect_ordered(summarize_runs(find_runs(documents(spark, texts))))
    assert [row[1:6] for row in rows[:3]] == [
        (3, 8, 12, 2, 6000),
        (1, 0, 13, 3, 4333),
        (0, None, None, None, None),
    ]
    for row, words in zip(rows, map(words_of, texts)):
        assert row.runs_sha256 == sha256(
            "".join("%d,%d,%d\n" % run for run in brute_force_runs(words))
        )
        assert row.collapsed_sha256 == sha256(" ".join(remove_looped_words(words)))


def test_rejects_min_periods_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        RunThresholds(min_periods=1)
