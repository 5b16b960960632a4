"""Test URL rules on handwritten cases, and language-model log ratios against a reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from ranksieve.llm.queries import URL_RULES
from ranksieve.llm.url_filter import UrlRule, apply_rules, classify_urls
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.samples import collect_ordered, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING"

# All hosts and URLs in this file are synthetic.
RULES = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
TOPICS = {
    "good": ["garden", "history", "library"],
    "bad": ["casino-777", "xxx-win", "jackpot$"],
}


def generate_url(kind: str, domain: str, rng: Random) -> str:
    site, page = rng.choices(TOPICS[kind], k=2)
    return f"https://{site}.{domain}/{page}/é\N{GRINNING FACE}{rng.randrange(1000)}"


def log_likelihood(
    url_text: str, examples: list[str], order: int, min_context: int
) -> float:
    def iter_contexts(text: str):
        padded = "\x02" * order + text + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - depth : i] for depth in range(order + 1)], padded[i]

    next_char_counts = defaultdict(Counter)
    for contexts, character in (
        pair for example in examples for pair in iter_contexts(example)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    total = 0.0
    for contexts, character in iter_contexts(url_text):
        p = 1 / 128
        for counts in map(next_char_counts.__getitem__, contexts):
            if counts.total() >= min_context:
                p = (counts[character] + len(counts) * p) / (
                    counts.total() + len(counts)
                )
        total += math.log(p)
    return total / (len(url_text) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "http://example.org": ("example.org", "", None),
        "http://org/": ("org", "/", "org/"),
        "http://borg/": ("borg", "/", None),
        "HTTP://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
        "http://example.org/en/12#x": ("example.org", "/en/12", "example.org/en/1"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None),
        "http://a.com?u=http://b.org/": ("a.com", "", None),
        "x\n://a.com/de/\ny": ("a.com", "/de/\ny", "com/de/"),
    }
    rows = collect_ordered(
        apply_rules(make_df(spark, PAGES_SCHEMA, enumerate(cases)), URL_RULES)
    )
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())


class TestModel:
    @pytest.fixture(scope="class")
    @classmethod
    def judged(cls, spark, as_if_large):
        rng = Random(1)
        urls = [generate_url(kind, f"{kind}.test", rng) for kind in [*TOPICS] * 150]
        urls += [generate_url(kind, "other.example", rng) for kind in [*TOPICS] * 10]
        pages = make_df(spark, PAGES_SCHEMA, enumerate(urls + urls[:1] * 200))
        return classify_urls(pages, RULES, order=3, min_context=4).cache()

    def test_log_ratios_match_reference(self, judged):
        urls_df = judged.selectExpr(
            "substring(url, 9) AS spelling", "rule", "verdict", "log_ratio"
        )
        training_rows = collect_sorted_rows(
            urls_df.filter("rule != '' AND pmod(xxhash64(spelling), 5) > 0").distinct()
        )
        allowed, blocked = (
            [row[0] for row in training_rows if row[2] == v] for v in ("allow", "block")
        )
        for url_text, log_ratio in collect_sorted_rows(
            urls_df.distinct(), "spelling", "log_ratio"
        )[::10]:
            log_likelihoods = [
                log_likelihood(url_text, examples, 3, 4)
                for examples in (blocked, allowed)
            ]
            assert log_ratio == pytest.approx(
                log_likelihoods[0] - log_likelihoods[1], abs=1e-8
            )

    def test_model_classifies_urls_without_matching_rule(self, judged):
        rows = collect_ordered(judged.filter("rule IS NULL"))
        assert [row.verdict for row in rows] == ["allow", "block"] * 10
        assert all(0 <= row.block_probability <= 1 for row in rows)
        assert judged.count() == 520


def test_labelled_urls_train_models_without_overriding_rules(spark):
    rng = Random(2)
    verdicts = {"good": "allow", "bad": "block"}
    labelled_rows = [
        (generate_url(kind, "list.test", rng), verdicts[kind])
        for kind in [*TOPICS] * 100
    ]
    urls = [generate_url(kind, "other.example", rng) for kind in [*TOPICS] * 10]
    urls.append(generate_url("bad", "good.test", rng))
    labelled_rows += [
        (urls[-1], "block"),
        (None, "block"),
        (urls[0], "unsure"),
        (urls[1], None),
    ]

    examples = make_df(spark, "url STRING, verdict STRING", labelled_rows)
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, enumerate(urls)), RULES, examples
    )

    assert [row.verdict for row in collect_ordered(classified_df)] == [
        "allow",
        "block",
    ] * 10 + ["allow"]


def test_edge_case_rows_default_to_allow_without_training_data(spark):
    rows = [(1, None), (2, ""), (None, "://"), *[(3, "http://a/" + "x" * 100_000)] * 2]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "host", "verdict", "spelling", "log_ratio"
    )
    classified_df = classify_urls(pages, RULES)
    actual_rows = collect_sorted_rows(
        classified_df, "verdict", "block_probability", "spelling['extra']"
    )
    assert actual_rows == [("allow", 0.5, 1)] * 5


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), []).collect() == []
