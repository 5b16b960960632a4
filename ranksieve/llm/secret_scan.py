"""Credential detection using fixed regexes and formats inferred from labelled examples.

Three base patterns match assignments to names like ``password``, access key ids and long hex
strings. Their matches in a corpus also serve as labelled credentials, and the remaining tokens as
negative (ordinary) examples. An automaton is fitted for each label. Every token at least as long
as the shortest labelled credential is then scored against the automata, which detects credentials
that appear without any identifying context.
"""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ranksieve.llm.formats import ALPHABET, FormatAutomaton
from ranksieve.llm.texts import annotate, unique_column_name

BASE_KINDS = ("assign", "access", "hex")

ORDINARY = "ordinary"

# Short words are modelled separately so they do not displace long tokens from the sample.
ORDINARY_SHORT = "ordinary_short"
_MIN_LONG_TOKEN_CHARS = 16

# Token formats published by their issuers, as (prefix, body alphabet, body length).
PUBLISHED_FORMATS = {
    "github": ("ghp_", ascii_letters + digits, 36),
    "gitlab": ("glpat-", f"{ascii_letters}{digits}_-", 20),
    "google": ("AIza", f"{ascii_letters}{digits}_-", 35),
    "npm": ("npm_", ascii_letters + digits, 36),
    "stripe": ("sk_live_", ascii_letters + digits, 24),
}

# These limits cap the number of labelled rows collected to the driver for fitting.
EXAMPLES_PER_KIND = 300
MAX_KINDS = 100

# How far a token may score below a format's worst-fitting example, in nats per character.
_FIT_TOLERANCE = 0.1

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 8
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# Slashes, dots and equals signs can be token characters or delimiters, so each run is tokenized
# with every combination. One variant splits on an assignment's equals sign but not on padding.
_CANDIDATE_PATTERNS = [
    re.compile(f"(?:[^={slash}{dot}]{equals})+")
    for slash, dot, equals in product(("", "/"), ("", "."), ("|=", "|=(?![^./=])", ""))
]

_RUN_CACHE_SIZE = 1 << 18

_SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value_start: BIGINT>>"


class SecretSpan(NamedTuple):
    """A secret's location in code points. For assignments, the name precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def _compile_token_pattern(min_chars: int) -> re.Pattern:
    return re.compile(f"[{ALPHABET}]{{{min_chars},}}")


def _find_base_spans(text: str) -> list[SecretSpan]:
    """Return the spans matched by the base patterns, grouped by kind."""
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
    )
    spans = [
        SecretSpan("assign", *match.span(), match.start(2))
        for match in assignments
        if len(match[2]) >= _MIN_ASSIGNED_CHARS
    ]
    for kind, pattern in _KEY_PATTERNS.items():
        spans += [
            SecretSpan(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        ]
    return spans


def _candidates(run: str, min_chars: int) -> list[tuple[int, int]]:
    """Return candidate token spans in a run, treating leading and trailing dots as punctuation."""
    spans = {}
    for pattern in (
        _CANDIDATE_PATTERNS[:1] if run.strip(".").isalnum() else _CANDIDATE_PATTERNS
    ):
        for match in pattern.finditer(run):
            token = match[0].strip(".")
            if len(token) >= min_chars and not token.replace(".", "", 1).isdigit():
                start = match.start() + match[0].index(token)
                spans[start, start + len(token)] = None
    return list(spans)


def _filter_additional_spans(
    base_spans: Sequence[SecretSpan], format_spans: Sequence[SecretSpan], n_chars: int
) -> Iterator[SecretSpan]:
    """Yield format spans not fully covered by ``base_spans``.

    Spans that cross the boundary between an assignment's name and its value are skipped.
    """
    is_covered = bytearray(n_chars)
    is_value_start = bytearray(n_chars)
    for _, start, end, value_start in base_spans:
        is_covered[start:end] = b"\x01" * (end - start)
        is_value_start[value_start] |= value_start > start
    for span in format_spans:
        is_new = is_covered.find(0, span.start, span.end) >= 0
        if is_new and is_value_start.find(1, span.start + 1, span.end) < 0:
            yield span


def _sampling_hash(token: str) -> int:
    """Return a hash that sorts tokens in the same order as Spark's signed ``xxhash64``."""
    return xxh64_intdigest(token.encode(), 42) ^ 1 << 63


def extract_labelled_tokens(
    docs: DataFrame, text_col: str = "text", examples_per_kind: int = EXAMPLES_PER_KIND
) -> DataFrame:
    """Extract ``kind`` and ``token`` rows for base pattern matches and ordinary tokens.

    Every credential is emitted, deduplicated within each batch. Other candidates are labelled
    ordinary, and each task emits only those that could be among the ``examples_per_kind`` sampled
    by ``fit_secret_scanner``.
    """
    sampled_hashes = defaultdict(list)

    def update_sample(kind: str, tokens: set[str]) -> list[tuple[str, str]]:
        token_by_hash = dict(zip(map(_sampling_hash, tokens), tokens))
        bottom_k = heapq.nsmallest(
            examples_per_kind, {*token_by_hash, *sampled_hashes[kind]}
        )
        new_hashes, sampled_hashes[kind] = (
            set(bottom_k).difference(sampled_hashes[kind]),
            bottom_k,
        )
        return [(kind, token_by_hash[token_hash]) for token_hash in new_hashes]

    pattern = _compile_token_pattern(_MIN_ASSIGNED_CHARS)

    def label_batch(texts: pa.Array) -> dict:
        labelled, runs = set(), set()
        for text in texts.to_pylist():
            cursor = 0
            for kind, start, end, value_start in sorted(
                _find_base_spans(text), key=lambda s: s.start
            ):
                labelled.add((kind, text[value_start:end]))
                runs.update(pattern.findall(text, cursor, start))
                cursor = max(cursor, end)
            runs.update(pattern.findall(text, cursor))
        ordinary = set()
        for run in runs:
            if (word := run.strip(".")).isalpha():
                ordinary.add(word)
            else:
                ordinary.update(
                    run[a:b] for a, b in _candidates(run, _MIN_ASSIGNED_CHARS)
                )
        long_tokens = {
            token for token in ordinary if len(token) >= _MIN_LONG_TOKEN_CHARS
        }
        tokens = [*labelled, *update_sample(ORDINARY, long_tokens)]
        tokens += update_sample(ORDINARY_SHORT, ordinary - long_tokens)
        return {"tokens": [tokens[i :: len(texts)] for i in range(len(texts))]}

    schema = "tokens ARRAY<STRUCT<kind: STRING, token: STRING>>"
    return annotate(docs, text_col, label_batch, schema).select(inline("tokens"))


class SecretScanner:
    """Detect secrets using credential and ordinary-token formats fitted on labelled examples.

    A candidate is a credential if it meets a format's minimum length, fits the format about as
    well as its examples, and has a log-likelihood ratio of at least ``min_evidence`` nats against
    the ordinary-token format.
    """

    def __init__(
        self, examples: Mapping[str, Sequence[str]], min_evidence: float = 10.0
    ):
        self.formats = {
            kind: FormatAutomaton(tokens)
            for kind, tokens in sorted(examples.items())
            if tokens
        }
        self._ordinary = self.formats.pop(ORDINARY, None) or FormatAutomaton([])
        self._ordinary_short = self.formats.pop(ORDINARY_SHORT, self._ordinary)
        self._min_evidence = min_evidence
        self._min_chars = min(
            (model.min_length for model in self.formats.values()), default=1
        )
        self._runs = _compile_token_pattern(self._min_chars)
        self._harmless: set[str] = set()

    def kind_of(self, token: str) -> str | None:
        """Return the most likely matching kind, or None. Ties go to the name that sorts last."""
        matches = [
            (score, kind)
            for kind, model in self.formats.items()
            if len(token) >= model.min_length
            and (score := model.log_likelihood(token))
            >= (model.worst_fit - _FIT_TOLERANCE) * len(token)
        ]
        if not matches:
            return None
        score, kind = max(matches)
        baseline = (
            self._ordinary
            if len(token) >= _MIN_LONG_TOKEN_CHARS
            else self._ordinary_short
        )
        return (
            kind
            if score >= baseline.log_likelihood(token) + self._min_evidence
            else None
        )

    def _accepted(self, run: str) -> list[tuple[str, int, int]]:
        """Return the kind and span of each credential in a run. Cache short runs with no match."""
        spans = [
            (f"like_{kind}", start, end)
            for start, end in _candidates(run, self._min_chars)
            if (kind := self.kind_of(run[start:end]))
        ]
        if not spans and len(run) < 2 * _MIN_LONG_TOKEN_CHARS:
            if len(self._harmless) >= _RUN_CACHE_SIZE:
                self._harmless.clear()
            self._harmless.add(run)
        return spans

    def scan(self, text: str) -> list[SecretSpan]:
        """Return all spans sorted by start. Ties list base kinds first, in ``BASE_KINDS`` order."""
        secrets = _find_base_spans(text)
        runs = set(self._runs.findall(text)) - self._harmless if self.formats else ()
        if spans_by_run := {
            run: spans for run in runs if (spans := self._accepted(run))
        }:
            format_spans = [
                SecretSpan(
                    kind, run.start() + start, run.start() + end, run.start() + start
                )
                for run in self._runs.finditer(text)
                for kind, start, end in spans_by_run.get(run[0], ())
            ]
            secrets = [
                *secrets,
                *_filter_additional_spans(secrets, format_spans, len(text)),
            ]
        return sorted(secrets, key=lambda secret: secret.start)


def _sample_tokens(
    tokens: DataFrame, examples_per_kind: int
) -> defaultdict[str, list[str]]:
    """Collect the ``examples_per_kind`` distinct tokens with the lowest hashes for each kind.

    Spark applies the limit in every task before the shuffle, so no task receives all tokens of a
    kind.
    """
    is_valid = col("token").rlike(rf"\A[{ALPHABET}]+\z") & col("kind").isNotNull()
    sample_window = Window.partitionBy("kind").orderBy(xxhash64("token"))
    sampled = (
        tokens.select("kind", btrim("token", lit(".")).alias("token"))
        .filter(is_valid)
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= examples_per_kind)
    )
    examples = defaultdict(list)
    for kind, token, _ in sampled.take(MAX_KINDS * examples_per_kind + 1):
        examples[kind].append(token)
    if len(examples) > MAX_KINDS:
        raise ValueError(f"more than {MAX_KINDS} kinds of token")
    return examples


def fit_secret_scanner(
    tokens: DataFrame,
    *,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    published: Mapping[str, tuple[str, str, int]] = PUBLISHED_FORMATS,
) -> SecretScanner:
    """Fit a scanner on ``kind`` and ``token`` rows and on the ``published`` formats.

    Each of at most ``MAX_KINDS`` kinds is fitted on a sample of up to ``examples_per_kind``
    distinct tokens, with no minimum sample size or maximum token length. Nulls, empty tokens and
    tokens with characters outside the alphabet are ignored, as they could never be candidates.
    """
    examples = _sample_tokens(tokens, examples_per_kind)
    for kind, (prefix, alphabet, length) in published.items():
        sample_chars = random.Random(kind).choices
        bodies = (
            "".join(sample_chars(alphabet, k=length)) for _ in range(examples_per_kind)
        )
        examples[kind] += [prefix + body for body in bodies]
    return SecretScanner(examples)


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each span's ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are in code points, and ends are exclusive. A base span is a pattern's full match.
    Matches are leftmost and do not overlap within a kind, but may overlap across kinds. Spans
    detected by a fitted format have their kind prefixed with ``like_``. A plain number is never a
    candidate.

    A null or empty text has no spans, and texts are never truncated.
    """

    def scan_batch(texts: pa.Array) -> dict:
        return {"secrets": list(map(scanner.scan, texts.to_pylist()))}

    return annotate(docs, text_col, scan_batch, _SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each credential in the text with ``mask``, using one mask for overlapping spans.

    Assignment names are preserved. All other text, null texts and other columns are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in scanner.scan(text)
        ):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:] if parts else None

    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> dict:
        return {redacted_col: list(map(redact, texts.to_pylist()))}

    annotated = annotate(docs, text_col, redact_batch, f"{redacted_col} STRING")
    return annotated.withColumn(text_col, coalesce(redacted_col, text_col)).drop(
        redacted_col
    )
