"""Tests for the suffix automaton (against brute force) and common license notice variants."""

from __future__ import annotations

import re
import textwrap
from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st

from ranksieve.llm.license_scan import (
    PHRASES,
    Match,
    SuffixAutomaton,
    chain_matches,
    scan_licenses,
)
from ranksieve.llm.license_texts import TEMPLATES
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    lower_ascii,
    generate_prose,
)

SEQUENCES = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=4)
SYMBOLS = st.lists(st.integers(0, 3), max_size=25)

NOTICES = {label: text for label, text in TEMPLATES if len(text) > 100}


def phrase_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    return len(words), sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    )


def reference_matches(sequences: list[list[int]], symbols: list[int]) -> list[tuple]:
    return [
        (
            sequence_id,
            Match(
                text_end,
                template_end,
                len(
                    commonprefix(
                        [symbols[:text_end][::-1], sequence[:template_end][::-1]]
                    )
                ),
            ),
        )
        for sequence_id, sequence in enumerate(sequences)
        for text_end in range(1, len(symbols) + 1)
        for template_end in range(1, len(sequence) + 1)
    ]


@given(SEQUENCES, SYMBOLS)
def test_matching_statistics_equal_brute_force(sequences, symbols):
    matches = reference_matches(sequences, symbols)
    assert [
        length for length, _ in SuffixAutomaton(sequences).matching_statistics(symbols)
    ] == [
        max((match.length for _, match in matches if match.text_end == end), default=0)
        for end in range(1, len(symbols) + 1)
    ]


@given(SEQUENCES, SYMBOLS, st.integers(1, 3))
def test_maximal_matches_equal_brute_force(sequences, symbols, min_length):
    assert sorted(SuffixAutomaton(sequences).maximal_matches(symbols, min_length)) == [
        (sequence_id, match)
        for sequence_id, match in reference_matches(sequences, symbols)
        if match.length >= min_length
        and not commonprefix(
            [symbols[match.text_end :], sequences[sequence_id][match.template_end :]]
        )
    ]


def test_chains_preserve_order_count_overlaps_once_and_respect_max_gap():
    matches = [Match(10, 10, 10), Match(20, 16, 8), Match(26, 5, 5), Match(60, 30, 6)]
    assert list(chain_matches(matches, max_gap=5)) == [
        (10, 0, 10),
        (16, 0, 20),
        (5, 21, 26),
        (6, 54, 60),
    ]


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"{generate_prose(1, 30)}\n{textwrap.indent(text.upper(), ' * ')}"
        for _, text in TEMPLATES
    ]
    rows = collect_ordered(scan_licenses(documents(spark, texts)))
    assert [[(s.start, s.label, s.coverage) for s in row.licenses] for row in rows] == [
        [(30, label, 1.0)] for label, _ in TEMPLATES
    ]


def test_handles_reworded_partial_and_widely_separated_notices(spark):
    # The company is fictional, and the notices are intentionally modified.
    reworded = NOTICES["bsd-3-clause"].replace(
        "the copyright holder", "Example Widgets, Inc."
    )
    texts = [
        re.sub(r"\d\.", "*", reworded),
        NOTICES["mit"][:200],
        "GNU General Public License, version 1",
        f"{NOTICES['isc']} {generate_prose(2, 200_000)} {NOTICES['mit']} All rights reserved.",
    ]
    rows = collect_ordered(scan_licenses(documents(spark, texts)))
    expected = [["bsd-3-clause"], [], ["gpl"], ["isc", "mit", "reserved"]]
    assert [row.labels for row in rows] == expected
    assert 0.85 < rows[0].score < 1 and 0.2 < rows[1].score < 0.5


def test_phrases_match_at_every_position_but_not_across_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC_BY, cc-by cc",
        "by all rights",
        "reserved",
        "cc byé",
        "cc\xa0by",
    ]
    rows = collect_ordered(scan_licenses(documents(spark, texts)))
    assert [(r.n_words, list(map(tuple, r.phrases))) for r in rows] == [
        *map(phrase_places, texts)
    ]
    assert [row.score for row in rows] == [float(bool(row.phrases)) for row in rows]
