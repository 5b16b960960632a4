"""Test base patterns against reference regexes, and learned formats on unseen tokens.

All credentials in this file are synthetic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm import secret_scan
from ranksieve.llm.formats import ALPHABET, FormatAutomaton
from ranksieve.llm.secret_scan import (
    SecretScanner,
    extract_labelled_tokens,
    fit_secret_scanner,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_prose,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
FRAGMENTS = [
    *"Token api_key ſecret AKIA AB12CD 0123456789abcdef abcd".split(),
    *"=: \"'é/",
]


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_secret(
    seed: int, prefix="acme_", alphabet=ascii_uppercase + digits, n=20
) -> str:
    return prefix + "".join(Random(seed).choices(alphabet, k=n))


def long_word(seed: int) -> str:
    return "".join(
        Random(seed).choices(["inter", "nation", "ally", "dead", "_beef", "ing"], k=6)
    )


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [
        f"{generate_prose(n, 9)} secret = '{generate_fake_secret(n)}' {long_word(n)}"
        for n in range(200)
    ]
    return fit_secret_scanner(
        extract_labelled_tokens(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [secret[:3] for secret in SecretScanner({}).scan(text)] == reference_spans(
        text
    )


def test_automaton_learns_prefix_as_chain_and_random_body_as_loop():
    automaton = FormatAutomaton([generate_fake_secret(n) for n in range(300)])
    assert len("acme_") < automaton.n_states <= len("acme_") + 3
    unseen_score = automaton.log_likelihood(generate_fake_secret(1000))
    assert (
        unseen_score
        > automaton.log_likelihood(generate_fake_secret(1000, "emca_")) + 20
    )
    assert (
        unseen_score > automaton.log_likelihood(generate_fake_secret(1000).lower()) + 20
    )


def test_detects_unseen_credentials_without_context(spark, scanner):
    tokens = [generate_fake_secret(n) for n in range(1000, 1050)]
    tokens += [
        generate_fake_secret(n, "ghp_", ascii_letters + digits, 36) for n in range(50)
    ]
    docs = documents(spark, [f"é https://host/{token}/x" for token in tokens])
    spans_per_doc = [
        row.secrets for row in collect_ordered(scan_secrets(docs, scanner))
    ]
    assert [spans[-1][:3] for spans in spans_per_doc] == (
        [("like_assign", 15, 40)] * 50 + [("like_github", 15, 55)] * 50
    )


SECRET_GENERATORS = {
    "short": lambda n: generate_fake_secret(n, "k_", n=6 + n % 8),
    "dotted": lambda n: f"{generate_fake_secret(n, 'eyJ', n=9)}.{generate_fake_secret(-n, 'eyJ', n=9)}.{generate_fake_secret(7 * n, '')}",
    "padded": lambda n: generate_fake_secret(n, "", f"{ascii_letters}{digits}+", 22)
    + "==",
}


@pytest.mark.parametrize("shape", SECRET_GENERATORS.values(), ids=SECRET_GENERATORS)
def test_short_dotted_and_padded_formats_are_learned_and_fully_redacted(spark, shape):
    texts = [
        f"{generate_prose(n, 30)} secret = '{shape(n)}' {long_word(n)}"
        for n in range(200)
    ]
    scanner = fit_secret_scanner(extract_labelled_tokens(documents(spark, texts)))
    templates = ["use {} here", "it is {}.", "x?id={}&y", "my_token={}"] * 10
    secret_texts = [
        template.format(shape(n)) for n, template in enumerate(templates, 1000)
    ]
    clean_text = (
        f"{generate_prose(-1, 5000)} www.example.org/a.html size=large 3.14159265358979"
    )

    *redacted_rows, clean_row = collect_ordered(
        redact_secrets(documents(spark, [*secret_texts, clean_text]), scanner)
    )

    assert [row.text for row in redacted_rows] == [
        template.format("[SECRET]") for template in templates
    ]
    assert clean_row.text == clean_text


def test_dots_and_equals_signs_delimit_credentials(scanner):
    for text in map(
        str.format, ["id={}", "ab.{}.txt", "...{}=1"], [generate_fake_secret(3000)] * 3
    ):
        assert ("like_assign", 3, 28, 3) in scanner.scan(text)


def test_no_false_positives_on_words_numbers_or_edge_cases(spark, scanner):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(map(long_word, range(500, 900))),
        "1234567890" * 3,
    ]
    assert not any(
        row.secrets for row in scan_secrets(documents(spark, texts), scanner).collect()
    )


def test_redaction_masks_only_secret_values(spark, scanner):
    filler = generate_prose(0, 200_000)
    cases = {
        f'token = "{"0f" * 20}" and {generate_fake_secret(2000)}.': 'token = "[SECRET]" and [SECRET].',
        f"{filler} AKIA{'X7' * 8}": f"{filler} [SECRET]",
        "password=short": "password=short",
    }
    redacted_rows = collect_ordered(
        redact_secrets(documents(spark, [*cases, *EDGE_CASE_TEXTS]), scanner)
    )
    assert [row.text for row in redacted_rows] == [*cases.values(), *EDGE_CASE_TEXTS]


def test_fit_ignores_invalid_examples(spark):
    rows = [
        (None, "abc"),
        ("a", None),
        ("a", ""),
        ("a", "é" * 20),
        *[("b", generate_fake_secret(1))] * 50,
    ]
    scanner = fit_secret_scanner(
        make_df(spark, "kind STRING, token STRING", rows), published={}
    )
    assert list(scanner.formats) == ["b"]


@pytest.mark.parametrize(
    ("n_examples", "n_chars"), [(1, 20), (10, 20), (30, 800), (2, 50_000)]
)
def test_learns_from_few_or_very_long_examples(spark, n_examples, n_chars):
    texts = [f"token={generate_fake_secret(n, n=n_chars)}" for n in range(n_examples)]
    texts += [f"{generate_prose(n, 30)} {long_word(n)}" for n in range(200)]
    scanner = fit_secret_scanner(extract_labelled_tokens(documents(spark, texts)))
    assert all(
        scanner.scan(generate_fake_secret(n, n=n_chars)) for n in range(1000, 1020)
    )
    assert not scanner.scan(
        " ".join([generate_prose(-1, 5000), *map(long_word, range(500, 900))])
    )


def test_per_task_limit_on_non_secret_tokens_preserves_sample(spark):
    docs = documents(spark, [generate_prose(n, 3000) for n in range(100)]).repartition(
        2
    )
    limited_df, full_df = (
        extract_labelled_tokens(docs, examples_per_kind=n) for n in (50, 10**6)
    )
    assert limited_df.count() < 300 < full_df.count() / 100
    assert secret_scan._sample_tokens(limited_df, 50) == secret_scan._sample_tokens(
        full_df, 50
    )


def reference_state_merge(examples: list[str]) -> tuple[list[str], dict, dict]:
    """Merge states of a full trie keyed by prefix; return retained states and all counts and edges."""
    prefixes = {x[:n] for x in examples for n in range(len(x) + 1)}
    counts = {
        p: Counter(f"{x}$"[len(p)] for x in examples if x.startswith(p))
        for p in prefixes
    }
    edges = {p: {s: p + s for s in sorted(counts[p]) if s != "$"} for p in prefixes}

    def are_compatible(a: str, b: str) -> bool:
        n, m = counts[a].total(), counts[b].total()
        bound = math.sqrt(math.log(2 / 0.05) / 2) * (n**-0.5 + m**-0.5)
        events = [*ALPHABET, "$", digits, ascii_uppercase, ascii_lowercase]
        differences = (
            abs(sum(counts[a][s] / n - counts[b][s] / m for s in event))
            for event in events
        )
        children_compatible = (
            are_compatible(edges[a][s], child)
            for s, child in edges[b].items()
            if s in edges[a]
        )
        return bound >= 1 or max(differences) <= bound and all(children_compatible)

    def merge_states(a: str, b: str) -> None:
        counts[a] += counts[b]
        for symbol, child in edges[b].items():
            if edges[a].setdefault(symbol, child) != child:
                merge_states(edges[a][symbol], child)

    retained = [""]
    while frontier := [
        (a, s, child)
        for a in retained
        for s, child in edges[a].items()
        if child not in retained
    ]:
        parent, symbol, state = max(
            frontier, key=lambda edge: (counts[edge[2]].total(), edge[1])
        )
        edges[parent][symbol] = next(
            (a for a in (parent, *retained) if are_compatible(a, state)), state
        )
        if edges[parent][symbol] == state:
            retained.append(state)
        else:
            merge_states(edges[parent][symbol], state)
    return retained, counts, edges


def reference_symbol_probability(counts: Counter, symbol: str) -> float:
    def weight(s: str) -> float:
        char_class = next(
            (x for x in (digits, ascii_uppercase, ascii_lowercase) if s in x), ""
        )
        return (
            counts[s]
            + 0.1
            + sum(2 / len(char_class) for char in char_class if counts[char])
        )

    return weight(symbol) / sum(map(weight, f"{ALPHABET}$"))


@pytest.mark.parametrize("n_examples", [3, 40, 300])
@pytest.mark.parametrize("prefixes", [[""], ["key_"], ["ab-", "XY."]])
def test_state_merging_and_likelihoods_match_reference(prefixes, n_examples):
    tokens = [
        generate_fake_secret(n, prefixes[n % len(prefixes)], "012", n % 7 + 2)
        for n in range(310)
    ]
    retained, counts, edges = reference_state_merge(tokens[:n_examples])

    automaton = FormatAutomaton(tokens[:n_examples])

    assert automaton.counts == [counts[state] for state in retained]
    for token in [*tokens[300:], "Unlike+any"]:
        state, probability = "", 1.0
        for symbol in f"{token}$":
            probability *= reference_symbol_probability(counts[state], symbol)
            state = edges[state].get(symbol, state)
        assert automaton.log_likelihood(token) == pytest.approx(math.log(probability))
