"""Detect and collapse periodic runs: spans of words that repeat with a fixed period.

Adjacent suffix array entries are connected by edges weighted by their longest common prefix (LCP).
As in Kruskal's algorithm, edges are processed by descending weight, and each merges two sets of
suffixes. Each set keeps its positions sorted. When two positions become adjacent in a set at LCP
``l`` and are ``q <= l`` apart, the ``q + l`` words from the first have period ``q`` and cannot be
extended to the right. The period is minimal, since otherwise a third position would lie between
them. Every run is detected this way from its first word and the word one period later.

The smaller set is always merged into the larger, so ``n`` words take ``O(n log n)`` insertions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ranksieve.llm.suffixes import suffix_array
from ranksieve.llm.texts import (
    TokenizedTexts,
    annotate,
    as_binary,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    split_words,
    unique_column_name,
    utf8_buffers,
)

_FINDINGS = (
    "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, "
    "n_looped_words BIGINT, collapsed STRING"
)

# Sorted sets are stored as lists of sorted blocks of at most this size to keep insertions cheap.
_BLOCK_POSITIONS = 512

_Positions = list[list[int]]

_last = itemgetter(-1)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if min(self.min_words, self.min_periods) < 2:
            raise ValueError("min_words and min_periods must be at least 2")

    @property
    def min_overlap(self) -> int:
        """Minimum run length after the first period. Edges with a lower LCP cannot yield a run."""
        periods = range(1, self.min_words + 1)
        return min(max(self.min_words, self.min_periods * q) - q for q in periods)


def _merge_positions(target: _Positions, source: _Positions) -> list[tuple[int, int]]:
    """Merge ``source`` into ``target`` and return adjacent pairs with one position from each."""
    adjacent_pairs, prev_position = [], None
    for position, next_position in pairwise(chain(*source, [inf])):
        block_idx = bisect_left(target, position, hi=len(target) - 1, key=_last)
        block = target[block_idx]
        insert_idx = bisect_left(block, position)
        if insert_idx or block_idx:
            predecessor = (
                block[insert_idx - 1] if insert_idx else target[block_idx - 1][-1]
            )
            if predecessor != prev_position:
                adjacent_pairs.append((predecessor, position))
        if insert_idx < len(block) and block[insert_idx] < next_position:
            adjacent_pairs.append((position, block[insert_idx]))
        block.insert(insert_idx, position)
        if len(block) > _BLOCK_POSITIONS:
            target[block_idx : block_idx + 1] = (
                block[: len(block) // 2],
                block[len(block) // 2 :],
            )
        prev_position = position
    return adjacent_pairs


def maximal_runs(
    symbols: np.ndarray, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and smallest period of each maximal run exactly once."""
    suffixes, lcp = suffix_array(symbols)
    edges = np.flatnonzero(lcp >= rule.min_overlap)
    edges = edges[np.argsort(-lcp[edges])]
    parent = memoryview(np.arange(len(symbols)))
    size = memoryview(np.ones(len(symbols), np.int64))
    members: dict[int, _Positions] = {}
    text = memoryview(symbols)
    min_extra_periods = rule.min_periods - 1

    for a, b, overlap in zip(
        *map(memoryview, (suffixes[edges - 1], suffixes[edges], lcp[edges]))
    ):
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if size[a] < size[b]:
            a, b = b, a
        parent[b] = a
        size[a] += size[b]
        for start, next_start in _merge_positions(
            members.setdefault(a, [[a]]), members.pop(b, None) or [[b]]
        ):
            period = next_start - start
            if min_extra_periods * period <= overlap and (
                not start or text[start - 1] != text[next_start - 1]
            ):
                if period + overlap >= rule.min_words:
                    yield start, period + overlap, period


def _range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any range."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def _drop_words(
    texts: pa.Array, words: TokenizedTexts, drop_mask: np.ndarray
) -> pa.Array:
    """Remove masked words and their leading whitespace. A text's first word must not be masked."""
    data, offsets = utf8_buffers(texts)
    starts, ends = (
        np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    keep_mask = ~_range_mask(words.ends[starts - 1], words.ends[ends - 1], len(data))
    return as_binary(
        data[keep_mask], lengths_to_offsets(reduce_segments(np.add, keep_mask, offsets))
    ).view(texts.type)


def _analyze_runs(texts: pa.Array, rule: RunThresholds) -> dict:
    words = split_words(texts)
    doc_idx = segment_ids(words.borders)
    # Give each text a disjoint symbol range so all share one suffix array and no run spans texts.
    raw_runs = maximal_runs(doc_idx * len(words.vocabulary) + words.ids, rule)
    starts, lengths, periods = np.fromiter(
        sorted(raw_runs, key=itemgetter(0, 2)), (np.int64, 3)
    ).T
    runs = pa.StructArray.from_arrays(
        [starts - words.borders[doc_idx[starts]], lengths, periods],
        ["start", "length", "period"],
    )
    is_looped = _range_mask(starts + periods, starts + lengths, len(doc_idx))
    n_looped = reduce_segments(np.add, is_looped, words.borders)
    return {
        "runs": pa.LargeListArray.from_arrays(starts.searchsorted(words.borders), runs),
        "n_looped_words": n_looped,
        "collapsed": pc.if_else(
            n_looped > 0, _drop_words(texts, words, is_looped), None
        ),
    }


def find_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), *, text_col: str = "text"
) -> DataFrame:
    """Add ``runs``, ``n_looped_words`` and ``collapsed`` columns without a shuffle.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. ``runs`` lists the
    ``start``, ``length`` and smallest ``period`` of each maximal run that satisfies ``rule``,
    sorted by start and then period. Runs may overlap or nest. A word counts as looped if it occurs
    in a run after that run's first period. ``collapsed`` is the original text with only these
    words and their leading whitespace removed.

    Null or empty text has no runs and is returned unchanged. Texts are never truncated, and the
    search uses under 300 bytes of memory per word. Duplicate rows are each annotated, and empty
    input produces empty output.
    """
    # The Python worker returns only modified texts; the rest fall back to the original column.
    original_col = unique_column_name(docs, "original")
    docs = docs.withColumn(original_col, col(text_col).cast("string"))
    annotated = annotate(
        docs, original_col, partial(_analyze_runs, rule=rule), _FINDINGS
    )
    return annotated.withColumn("collapsed", coalesce("collapsed", original_col)).drop(
        original_col
    )
