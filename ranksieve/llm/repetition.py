"""Quality filters for within-document repetition, based on a character-level suffix array.

In a suffix array, suffixes that start with the same repeat form an interval in which the longest
common prefix (LCP) of every adjacent pair is at least as long as the repeat. The innermost LCP
interval containing a suffix therefore gives the longest repeat starting at that position. Each
occurrence of a maximal repeat lies within one of these, so their union covers all repeated text.

Only repeats of a minimum length count. A suffix whose prefix of that length is unique lies in no
such interval, so the array is built only over the candidate spans around the remaining suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ranksieve.llm.suffixes import suffix_array
from ranksieve.llm.texts import (
    WHITE_SPACE,
    annotate,
    lengths_to_offsets,
    code_points,
    is_any_of,
    segment_ids,
    concat_ranges,
    reduce_segments,
    split_words,
    utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, repeated_share DOUBLE, longest_repeat BIGINT, "
    "repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the base rules (word count, word n-grams) and the maximal-repeat rules."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_word_percent: int = 20
    min_repeat_chars: int = 30
    max_repeated_share: float = 0.25
    max_repeat_chars: int = 1000


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    order, lcp = suffix_array(symbols)
    longest = np.zeros_like(lcp)
    longest[order] = np.maximum(lcp, np.roll(lcp, -1))
    return longest


def _span_coverage(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of covered positions, given the length of the span starting at each one."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _compute_base_metrics(texts: pa.Array, window_words: int) -> dict:
    data, byte_offsets = utf8_buffers(texts)
    words = split_words(texts)
    # Disjoint symbol ranges let all texts share one suffix array without matching across texts.
    n_repeated = longest_repeats(
        segment_ids(words.borders) * len(words.vocabulary) + words.ids
    )
    in_repeated_window = _span_coverage(n_repeated * (n_repeated >= window_words))
    is_word_char_start = (data >> 6 != 0b10) & ~is_any_of(data, WHITE_SPACE)
    return {
        "n_words": np.diff(words.borders),
        "word_chars": reduce_segments(np.add, is_word_char_start, byte_offsets),
        "n_symbols": reduce_segments(np.add, is_any_of(data, SYMBOLS), byte_offsets),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": reduce_segments(np.add, in_repeated_window, words.borders),
    }


def _duplicate_window_starts(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions of windows that occur more than once in the same text.

    Hash collisions can cause false positives, but never false negatives.
    """
    hashes = np.arange(len(offsets) - 1, dtype=np.uint64).repeat(np.diff(offsets))
    hashes <<= np.uint64(32)
    hashes |= codes
    for n_hashed in (1 << level for level in range((width - 1).bit_length())):
        step = min(n_hashed, width - n_hashed)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
    # Pack each position into the low bits of its hash so it survives the in-place sort.
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    hashes *= _HASH_MULTIPLIER
    hashes &= ~position_mask
    hashes |= np.arange(len(hashes), dtype=np.uint32)
    hashes.sort()
    is_dup = np.zeros(len(hashes), bool)
    dup_idx = np.flatnonzero(hashes[1:] ^ hashes[:-1] <= position_mask)
    is_dup[hashes[dup_idx] & position_mask] = is_dup[
        hashes[dup_idx + 1] & position_mask
    ] = True
    starts = np.flatnonzero(is_dup)
    return starts[starts + width <= offsets[offsets.searchsorted(starts, "right")]]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    is_boundary[starts.searchsorted(offsets)] = True
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _find_repeats(
    codes: np.ndarray, offsets: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and longest lengths of repeats of at least ``min_chars``."""
    window_starts = _duplicate_window_starts(codes, offsets, min_chars)
    starts, ends = _merge_spans(window_starts, window_starts + min_chars, offsets)
    positions = concat_ranges(starts, ends + 1 - starts)
    symbols = offsets.searchsorted(positions, "right") << 32 | codes.take(
        positions, mode="clip"
    )
    # End each span with a unique sentinel so no common prefix extends into the next span.
    symbols[lengths_to_offsets(ends + 1 - starts)[1:] - 1] = np.arange(len(starts))
    lengths = longest_repeats(symbols)
    return positions[lengths >= min_chars], lengths[lengths >= min_chars]


def _compute_metrics(texts: pa.Array, limits: RepetitionLimits) -> dict:
    base = _compute_base_metrics(texts, limits.window_words)
    codes, raw_offsets = code_points(texts)
    is_space = (codes == ord(" ")) | (codes - np.uint32(ord("\t")) < 5)
    is_extra_space = np.append(False, is_space) & np.append(is_space, False)
    is_extra_space[raw_offsets] = False
    codes = np.where(is_space, np.uint32(ord(" ")), codes)[~is_extra_space[:-1]]
    removed = np.flatnonzero(is_extra_space)
    offsets = raw_offsets - removed.searchsorted(raw_offsets)
    gaps = removed - np.arange(len(removed))

    positions, lengths = _find_repeats(codes, offsets, limits.min_repeat_chars)
    starts, ends = _merge_spans(positions, positions + lengths, offsets)
    span_offsets = starts.searchsorted(offsets)
    spaces = np.flatnonzero(codes == ord(" "))
    n_covered = (
        ends - starts - (spaces.searchsorted(ends) - spaces.searchsorted(starts))
    )
    text_starts = raw_offsets[segment_ids(span_offsets)]
    spans = [
        pos + gaps.searchsorted(pos, "right") - text_starts for pos in (starts, ends)
    ]
    return base | {
        "repeated_share": reduce_segments(np.add, n_covered, span_offsets)
        / base["word_chars"].clip(1),
        "longest_repeat": reduce_segments(
            np.maximum, lengths, positions.searchsorted(offsets)
        ),
        "repeats": pa.LargeListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    }


def check_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document.

    Words are delimited by ASCII whitespace, and lengths are in code points. The base metrics are
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in an n-gram that occurs more than once).

    ``repeats`` is the union of all occurrences, including the first, of the maximal repeated
    substrings of at least ``min_repeat_chars``. Occurrences may overlap, and may begin or end
    inside a word; consecutive whitespace counts as one space. ``repeated_share`` is the fraction
    of word characters covered by the union, and ``longest_repeat`` is the length of the longest
    repeat. A document is kept if it passes the base rules and both metrics are within their limits.

    A null or empty text has all-zero metrics and fails the minimum word count. Texts are never
    truncated. Memory use is under 35 bytes per character, and under 250 bytes per character
    inside a repeat.
    """
    too_repetitive = expr(
        f"100 * n_repeat_words > {limits.max_repeat_word_percent} * n_words"
    )
    within_limits = (col("repeated_share") <= limits.max_repeated_share) & (
        col("longest_repeat") <= limits.max_repeat_chars
    )
    return (
        annotate(
            docs, text_col, partial(_compute_metrics, limits=limits), _METRICS_SCHEMA
        )
        .withColumn("base_failed", (col("n_words") < limits.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & within_limits)
    )
