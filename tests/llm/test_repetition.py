"""Test suffix arrays and repetition metrics against brute-force implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm.repetition import (
    RepetitionLimits,
    _compute_metrics,
    check_repetition,
)
from ranksieve.llm.suffixes import suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_sliced_array,
    documents,
    collect_ordered,
    generate_prose,
    words_of,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "a\n", "é| ", "\t", "\n", "a", "語"]


def base_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def repeats(text: str, min_chars: int) -> tuple[list, int, float]:
    spans = [match.span() for match in re.finditer(r"[ \t\n]+|.", text)]
    chars, covered, longest = re.sub(r"[ \t\n]+", " ", text), set(), 0
    for i, j in permutations(range(len(chars)), 2):
        if (n := len(commonprefix([chars[i:], chars[j:]]))) >= min_chars:
            covered, longest = covered | set(range(i, i + n)), max(longest, n)
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(chars)), covered.__contains__)
        if is_covered
    ]
    repeated_ratio = sum(chars[i] != " " for i in covered) / max(
        len(chars.replace(" ", "")), 1
    )
    return (
        [{"start": spans[run[0]][0], "end": spans[run[-1]][1]} for run in runs],
        longest,
        repeated_ratio,
    )


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_matches_sorted_suffixes(symbols):
    order, lcp = suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in order] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30), min_size=1),
    st.integers(1, 9),
)
def test_metrics_match_brute_force_per_text(fragments, min_chars):
    texts = list(map("".join, fragments))
    metrics = _compute_metrics(
        to_sliced_array(texts), RepetitionLimits(min_repeat_chars=min_chars)
    )
    assert list(zip(*map(metrics.get, BASE_METRICS))) == list(map(base_measures, texts))
    repeat_metrics = zip(
        metrics["repeats"].to_pylist(),
        metrics["longest_repeat"],
        metrics["repeated_share"],
    )
    assert list(repeat_metrics) == [repeats(text, min_chars) for text in texts]


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ha " * 200_000, generate_prose(1, 200_000, "ab")]
    rows = collect_ordered(
        check_repetition(documents(spark, texts)).select("doc_id", *BASE_METRICS)
    )
    assert [row[1:] for row in rows] == list(map(base_measures, texts))


def test_each_rule_rejects_independently(spark):
    slogan = "absolutely unbeatable extraordinary"
    passage = generate_prose(2, 250)
    cases = {
        generate_prose(1, 10): (False, True),
        generate_prose(1, 9): (True, False),
        f"a b c d e {generate_prose(1, 40)} a b c d e": (False, True),
        f"a b c d e {generate_prose(1, 39)} a b c d e": (True, False),
        " ".join(f"{slogan} {generate_prose(n, 5)}" for n in range(9)): (False, False),
        f"{passage} {generate_prose(3, 9000)} {passage}": (False, False),
        f"{generate_prose(1, 10)} {'今天天气很好我们去公园。' * 2000}": (False, False),
        f"{generate_prose(1, 10)} {'buy-now-' * 5000}": (False, False),
        f"{generate_prose(1, 10)}{' ' * 5000}end": (False, True),
    }
    rows = collect_ordered(check_repetition(documents(spark, cases)))
    assert [(row.base_failed, row.kept) for row in rows] == list(cases.values())
