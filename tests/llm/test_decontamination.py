"""Tests comparing the q-gram filter and banded alignment with a full alignment of every passage.

All benchmark items and their perturbed quotations are synthetic.
"""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from ranksieve.llm import decontamination
from ranksieve.llm.decontamination import MatchConfig, mark_leaks
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_prose,
    with_conflicting_columns,
)
from tests.plan_guard import recorded_plans

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
SHORT_MATCHING = MatchConfig(
    passage_chars=(30,), edits_per_hundred=10, min_chars=12, q=4
)


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(pattern: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (text_char != pattern_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def reference_leaks(text: str, items: list[str]) -> list[tuple]:
    leaks = []
    for item_id, item in enumerate(map(folded, items)):
        length = min(len(item), *SHORT_MATCHING.passage_chars)
        starts = range(len(item) - length + 1)
        distances = [
            min_edit_distance(item[start : start + length], f" {folded(text)} ")
            for start in starts
        ]
        match_distances = [d for d in distances if d <= SHORT_MATCHING.edits(length)]
        if length < SHORT_MATCHING.min_chars:
            match_distances = [0] * (f" {item} " in f" {folded(text)} ")
        if match_distances:
            leaks.append(
                (item_id, min(match_distances), len(match_distances) / len(starts))
            )
    return leaks


def apply_char_edits(text: str, n_edits: int, rng: Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"{text[pos]}y"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_per_step", [7, 1 << 19])
def test_filter_has_no_false_negatives_or_false_positives(
    spark, monkeypatch, hits_per_step
):
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", hits_per_step)
    rng = Random(hits_per_step)
    items = [generate_prose(n, 2 + n, "abcé") for n in range(8)]
    quotes = [
        apply_char_edits(rng.choice(items), rng.randrange(7), rng) for _ in range(120)
    ]
    texts = [
        generate_prose(n, n % 3, "abcé") + quote + generate_prose(-n, n % 2)
        for n, quote in enumerate(quotes)
    ]

    marked = mark_leaks(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, enumerate(items)),
        SHORT_MATCHING,
    )

    expected = [reference_leaks(text, items) for text in texts]
    assert 30 < sum(map(bool, expected)) < 110
    assert [
        [(x.item_id, x.edits, x.share) for x in r.leaks]
        for r in collect_ordered(marked)
    ] == expected


def test_detects_quotes_regardless_of_formatting_or_offset(spark):
    item = generate_prose(1, 60, "abcdéfgh").strip(".")
    filler = generate_prose(2, 200_000)
    texts = [
        f"\N{GRINNING FACE} -- {item}",
        "!! ".join(item.upper().split()),
        f"{filler} {item[100:205]}",
        *(filler, item[:40], item[40:79]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_df(
        spark, ITEMS_SCHEMA, [(5, item), (5, item), (6, None), (7, ""), (8, "?!")]
    )

    rows = collect_ordered(mark_leaks(documents(spark, texts), benchmark))

    assert [row.contaminated for row in rows] == [True] * 3 + [False] * (len(texts) - 3)
    assert list(map(tuple, rows[0].leaks)) == [
        (5, 5, 5 + len(item), 0, 1.0, len(folded(item)))
    ]


def test_detects_short_items_by_exact_match(spark):
    question = "What is the capital of Burundi?"
    cjk_question = "请问布隆迪共和国现在的首都究竟是哪一座著名的城市"
    expected_by_text = {
        "Quiz: WHAT is the capital of  Burundi": [(1, 6, 37, 30), (4, 6, 37, 30)],
        f"题目{cjk_question}答案": [(2, 2, 26, 24)],
        "cat": [(3, 0, 3, 3)],
        "a cat, and a cat": [(3, 2, 16, 3)],
        "concatenate cats": [],
        "What is the capital of Brunei?": [],
    }
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, question), (2, cjk_question), (3, "Cat"), (4, question)],
    )

    rows = collect_ordered(mark_leaks(documents(spark, expected_by_text), benchmark))

    assert [[(*x[:3], x.item_chars) for x in row.leaks] for row in rows] == list(
        expected_by_text.values()
    )
    assert [row.contaminated for row in rows] == list(
        map(bool, expected_by_text.values())
    )


def test_ten_megabyte_benchmark_uses_single_scan(spark):
    char_codes = np.random.default_rng(0).integers(97, 123, (40_000, 250), np.uint8)
    items = [item.tobytes().decode() for item in char_codes]
    docs = documents(
        spark, [f"a {items[0]}", items[-1][100:160], generate_prose(1, 50)]
    ).coalesce(1)
    with recorded_plans() as plans:
        rows = collect_ordered(
            mark_leaks(docs, make_df(spark, ITEMS_SCHEMA, enumerate(items)))
        )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [[0], [39_999], []]
    assert "".join(plans).count("ArrowEvalPython") == 1


def find_leaked_item_ids(spark, item: str, quotes: list[str]) -> list[list[int]]:
    texts = [
        f"{generate_prose(n, 5)} {quote} {generate_prose(-n, 5)}"
        for n, quote in enumerate(quotes)
    ]
    marked = mark_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    return [[leak.item_id for leak in row.leaks] for row in collect_ordered(marked)]


@pytest.mark.parametrize(
    ("length", "typos"),
    [
        (50, ()),
        (50, (8, 17, 26, 35)),
        (63, range(29, 34)),
        (80, range(37, 43)),
        (87, (20, 45, 70)),
    ],
)
def test_detects_partial_quotes_at_every_offset(spark, length, typos):
    item = folded(generate_prose("item", 50))
    quotes = [
        "".join("0" if n in typos else item[start + n] for n in range(length))
        for start in range(len(item) - length + 1)
    ]
    assert find_leaked_item_ids(spark, item, quotes) == [[1]] * len(quotes)


def test_detects_quotes_with_deleted_replaced_or_inserted_word_at_every_offset(spark):
    words = [
        word
        for word in folded(generate_prose("item", 200)).split()
        if len(word) in (4, 5)
    ]
    quotes = [
        " ".join([*words[pos - 7 : pos], *replacement, *words[pos + 1 : pos + 8]])
        for pos in range(7, len(words) - 7)
        for replacement in ([], ["0000"], ["0000", words[pos]])
    ]
    assert find_leaked_item_ids(spark, " ".join(words), quotes) == [[1]] * len(quotes)


def test_default_passage_lengths_match_full_alignment(spark):
    config, rng = MatchConfig(), Random(0)
    items = [folded(generate_prose(size, 30)[:size]) for size in (40, 60, 90)]
    texts = [apply_char_edits(items[n % 3], n // 3, rng) for n in range(45)]
    expected = []
    for n, text in enumerate(texts):
        item = items[n % 3]
        passages = [
            item[start : start + length]
            for length in config.passage_chars
            for start in range(len(item) - length + 1)
        ] or [item]
        distances = [
            min_edit_distance(passage, f" {folded(text)} ") for passage in passages
        ]
        match_distances = [
            d
            for d, passage in zip(distances, passages)
            if d <= config.edits(len(passage))
        ]
        expected.append(
            [(n % 3, min(match_distances), len(match_distances) / len(passages))]
            if match_distances
            else []
        )

    marked = mark_leaks(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, enumerate(items))
    )

    assert 10 < sum(map(bool, expected)) < 40
    assert [
        [(x.item_id, x.edits, x.share) for x in r.leaks]
        for r in collect_ordered(marked)
    ] == expected


def test_splitting_benchmark_into_blocks_gives_same_leaks(spark):
    items = [(n or None, generate_prose(n, 20)) for n in range(8)]
    texts = [" ".join(text for _, text in items[n::3]) for n in range(4)] * 2
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "leaks", "digest", "more_leaks", "col"
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, items)

    single_block_rows = collect_ordered(mark_leaks(docs, benchmark))

    assert [leak.item_id for leak in single_block_rows[0].leaks] == [None, 3, 6]
    assert (
        collect_ordered(mark_leaks(docs, benchmark, block_chars=300))
        == single_block_rows
    )


def test_handles_highly_repetitive_document_and_item(spark):
    marked = mark_leaks(
        documents(spark, ["a" * 20_000]), make_df(spark, ITEMS_SCHEMA, [(1, "a" * 100)])
    )
    assert marked.first().contaminated


def test_empty_benchmark_produces_no_leaks(spark):
    assert (
        not mark_leaks(documents(spark, ["a"]), make_df(spark, ITEMS_SCHEMA, []))
        .first()
        .contaminated
    )


def test_rejects_edit_budget_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="lower q"):
        MatchConfig(edits_per_hundred=15)
