"""Licence detection using a generalised suffix automaton over tokenised licence templates.

The automaton accepts every contiguous word sequence in any template. Running a document through
it gives the matching statistics: the longest match ending at each word. Sufficiently long maximal
matches are then chained, in order and across small gaps, into spans that cover a template, so a
notice is detected despite comment markers, substituted names and small changes of wording.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, sort_array

from ranksieve.llm.license_texts import TEMPLATES
from ranksieve.llm.texts import annotate, split_words

# Phrase-to-label mapping. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Shorter templates must match in full: they only name a licence, and dropping a single word could
# give the name of a different one.
MIN_INEXACT_WORDS = 20

# Limit on the total template size, because the automaton is serialised to every task.
MAX_TEMPLATE_WORDS = 200_000

_SEPARATORS = bytes(byte for byte in range(128) if not re.match("[0-9a-z]", chr(byte)))

_UNKNOWN_WORD_ID = -1

_FINDINGS_SCHEMA = (
    "n_words BIGINT, phrases ARRAY<STRUCT<start: BIGINT, label: STRING>>, "
    "licenses ARRAY<STRUCT<start: BIGINT, end: BIGINT, label: STRING, coverage: DOUBLE>>, "
    "score DOUBLE"
)


class Match(NamedTuple):
    """A word sequence shared by a text and a template. End positions are exclusive."""

    text_end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """A generalised suffix automaton that accepts all substrings of the given sequences."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [0], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, (symbol, next_symbol) in enumerate(
                zip(sequence, [*sequence[1:], None]), 1
            ):
                state = self._extend(state, symbol)
                prefixes.append((state, (sequence_id, end, next_symbol)))

        # Occurrences of each state, as (sequence id, end position, next symbol).
        self._places: list[list[tuple]] = [[] for _ in self._next]
        for state, occurrence in prefixes:
            while state:
                self._places[state].append(occurrence)
                state = self._link[state]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._next[state][symbol]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], {**self._next[target]}
        )
        self._link[target] = clone
        while self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._next[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self._length[state] + 1, 0, {})
        while symbol not in self._next[state]:
            self._next[state][symbol] = new_state
            state = self._link[state]
        if self._next[state][symbol] != new_state:
            self._link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def matching_statistics(self, symbols: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest match ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if symbol in self._next[state]:
                state = self._next[state][symbol]
                length = length + 1
            yield length, state

    def maximal_matches(
        self, symbols: Sequence[int], min_length: int, offset: int = 0
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(sequence_id, match)`` for each maximal match of at least ``min_length``.

        A match is maximal if it cannot be extended at either end.
        """
        steps = zip(self.matching_statistics(symbols), [*symbols[1:], _UNKNOWN_WORD_ID])
        for end, ((length, state), next_text_symbol) in enumerate(steps, offset + 1):
            longer_occurrences: Sequence[tuple] = ()
            while length >= min_length:
                for occurrence in self._places[state]:
                    sequence_id, template_end, next_symbol = occurrence
                    if (
                        next_symbol != next_text_symbol
                        and occurrence not in longer_occurrences
                    ):
                        yield sequence_id, Match(end, template_end, length)
                longer_occurrences = self._places[state]
                state = self._link[state]
                length = self._length[state]


def chain_matches(
    matches: Sequence[Match], max_gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the best chain ending at each match, as (template words covered, start, end).

    The matches must belong to one template and be sorted by ``text_end``.
    """
    best_chains: list[tuple[int, int]] = []
    for i, match in enumerate(matches):
        start = match.text_end - match.length
        candidates = [(match.length, start)]
        for j in range(i - 1, -1, -1):
            previous, (covered, chain_start) = matches[j], best_chains[j]
            if previous.text_end < start - max_gap:
                break
            advance = min(
                match.text_end - previous.text_end,
                match.template_end - previous.template_end,
            )
            if advance > 0:
                candidates.append((covered + min(advance, match.length), chain_start))
        best_chains.append(max(candidates))
        yield *best_chains[-1], match.text_end


def _words(text: str) -> list[bytes]:
    words = split_words(
        pc.ascii_lower(pa.array([text], pa.large_string())), _SEPARATORS
    )
    return words.vocabulary.take(words.ids).to_pylist()


class LicenseScanner:
    """A precompiled matcher for licence templates and phrases.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. A
    chain must cover ``min_coverage`` of its template, or all of it if the template is shorter than
    ``MIN_INEXACT_WORDS``.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        *,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.75,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            return [
                word_to_id.setdefault(word, len(word_to_id)) for word in _words(text)
            ]

        sequences = [encode_words(text) for _, text in templates]
        self._phrases = [(encode_words(text), label) for text, label in phrases.items()]
        if any(len(words) < min_match for words in sequences) or min_match < 1:
            raise ValueError(
                "min_match must be positive, and no template shorter than that"
            )
        if not all(words for words, _ in self._phrases):
            raise ValueError("every phrase needs a word")
        if sum(map(len, sequences)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"over {MAX_TEMPLATE_WORDS} template words: use several scanners"
            )
        self._templates = [
            (label, len(words)) for (label, _), words in zip(templates, sequences)
        ]
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._automaton = SuffixAutomaton(sequences)

    def _phrase_places(self, symbols: np.ndarray) -> list[tuple[int, str]]:
        occurrences = []
        for (first, *rest), label in self._phrases:
            starts = np.flatnonzero(symbols == first)
            for shift, word in enumerate(rest, 1):
                starts = starts[symbols[starts + shift] == word]
            occurrences += [(start, label) for start in starts.tolist()]
        return sorted(occurrences)

    def _licenses(
        self, matches: dict[int, list[Match]], n_words: int
    ) -> tuple[list, float]:
        """Return a text's licence spans and best coverage, resolving overlaps best span first."""
        candidates, score = [], 0.0
        for template_id, template_matches in matches.items():
            label, size = self._templates[template_id]
            for covered, start, end in chain_matches(template_matches, self._max_gap):
                if covered == size or size >= MIN_INEXACT_WORDS:
                    score = max(score, covered / size)
                    if covered >= self._min_coverage * size:
                        candidates.append(
                            (size - 2 * covered, start, end, label, covered / size)
                        )
        spans, span_mask = [], bytearray(n_words)
        for _, start, end, label, coverage in sorted(candidates):
            if 2 * span_mask.count(1, start, end) < end - start:
                span_mask[start:end] = b"\x01" * (end - start)
                spans.append((start, end, label, coverage))
        return sorted(spans), score

    def describe(self, texts: pa.Array) -> dict:
        """Scan a batch of texts and return the findings as a dict of columns."""
        words = split_words(pc.ascii_lower(texts), _SEPARATORS)
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )
        symbols = np.insert(word_ids[words.ids], words.borders[1:], _UNKNOWN_WORD_ID)
        n_words = np.diff(words.borders)
        offsets = words.borders + np.arange(len(words.borders))

        # An out-of-vocabulary word resets the automaton, so only scan long runs of known words.
        runs = np.flatnonzero(
            np.diff(symbols != _UNKNOWN_WORD_ID, prepend=False)
        ).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self._min_match]
        run_docs = np.searchsorted(offsets, runs[:, 0], "right") - 1
        matches = defaultdict(lambda: defaultdict(list))
        for doc, base, start, end in np.column_stack(
            [run_docs, offsets[run_docs], runs]
        ).tolist():
            run = symbols[start:end].tolist()
            run_matches = self._automaton.maximal_matches(
                run, self._min_match, offset=start - base
            )
            for template_id, match in run_matches:
                matches[doc][template_id].append(match)

        phrases, licenses = ([[] for _ in n_words] for _ in range(2))
        scores = np.zeros(len(texts))
        for doc, by_template in matches.items():
            licenses[doc], scores[doc] = self._licenses(by_template, int(n_words[doc]))
        for start, label in self._phrase_places(symbols):
            doc = offsets.searchsorted(start, "right") - 1
            phrases[doc].append((start - offsets[doc], label))
            scores[doc] = 1
        return {
            "n_words": n_words,
            "phrases": phrases,
            "licenses": licenses,
            "score": scores,
        }


def scan_licenses(
    docs: DataFrame, scanner: LicenseScanner | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``n_words``, ``phrases``, ``licenses``, ``score`` and ``labels``.

    Words are runs of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters.
    Positions are 0-based word offsets. ``phrases`` lists every phrase occurrence, and ``licenses``
    every span that covers a template. Overlapping spans are prioritised by covered minus missing
    words, then by earliest start. ``labels`` holds the sorted, distinct labels from both columns.
    ``score`` is the highest coverage of any template, even below the minimum, or 1 if a phrase
    matches.

    A null or empty text has no words, no findings and score 0. Texts are never truncated, and scan
    time is linear in their length.
    """
    annotated = annotate(
        docs, text_col, (scanner or LicenseScanner()).describe, _FINDINGS_SCHEMA
    )
    labels = sort_array(array_union("phrases.label", "licenses.label"))
    return annotated.withColumn("labels", labels)
