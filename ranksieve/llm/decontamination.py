"""Detect benchmark contamination in documents using a q-gram filter and banded alignment.

Texts are normalised before comparison: they are lowercased, and each run of non-alphanumeric
characters is collapsed to one space. A *passage* is a substring of a benchmark item starting at any
offset. A document leaks the item if it contains a passage within the edit budget.

By the q-gram lemma, a passage of ``m`` characters and a copy with ``k`` edits share at least
``m + 1 - (k + 1) q`` q-grams, on at most ``k + 1`` adjacent diagonals. Shared q-grams are therefore
counted in bands that overlap by that many diagonals, using a sliding window along each band. Only
passages that reach the threshold are aligned (Rasmussen, Stoye and Myers, 2006). The filter has no
false negatives. Items too short to allow any edits are matched exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    sha2,
    sort_array,
)

from ranksieve.llm.blocks import split_into_blocks
from ranksieve.llm.texts import (
    annotate,
    lengths_to_offsets,
    normalize_texts,
    hashable_columns,
    concat_ranges,
    slices_by_weight,
    slices,
    to_valid_text,
    unique_column_name,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize, scratch

LEAKS = """leaks ARRAY<STRUCT<
    item_id: BIGINT, start: BIGINT, end: BIGINT, edits: INT, share: DOUBLE, item_chars: BIGINT>>"""

# A block's index uses about 15 bytes per character on each worker, and twice that while building.
BLOCK_CHARS = 12_000_000

# Repetitive text can produce any number of q-gram hits, so process them in batches of this size.
_HITS_PER_STEP = 1 << 17

_ALIGNMENTS_PER_STEP = 1 << 12

# A *spot* is a (band, benchmark position) pair packed into one integer, position in the low bits.
_PLACE_BITS = 32
_PLACE_MASK = (1 << _PLACE_BITS) - 1

# Two common words can reach the threshold for long q-grams, but rarely the one for this size.
_SHORT_Q = 3

# Start of the Thai Unicode block, the first script written without spaces between words.
_FIRST_UNSPACED = 0x0E00


@dataclass(frozen=True)
class MatchConfig:
    """Leak criteria: a matching passage of any length in ``passage_chars``, at any offset.

    The default lengths are the shortest that allow 4, 5 and 6 edits, so every quotation of 50 to 87
    characters within its own edit budget is detected, even if the edits cluster in the middle.
    Items shorter than every passage length must match in full. Those under ``min_chars`` must also
    match exactly, and on word boundaries in scripts that separate words with spaces.
    """

    passage_chars: tuple[int, ...] = (50, 63, 75)
    edits_per_hundred: int = 8
    min_chars: int = 32
    q: int = 9

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= min(self.passage_chars, default=0):
            raise ValueError("need 0 < q <= min_chars <= passage_chars")
        if self.edits_per_hundred < 0:
            raise ValueError("need edits_per_hundred >= 0")
        lengths = np.arange(self.min_chars, max(self.passage_chars) + 1)
        if self.shared_grams(lengths, self.q).min() < 1:
            raise ValueError(
                "so many edits could destroy every q-gram of a passage: lower q"
            )

    def edits(self, length):
        """Return the edit budget for a passage of the given length."""
        return length * self.edits_per_hundred // 100

    def shared_grams(self, length, q: int):
        """Return the minimum number of q-grams a passage shares with any copy within its budget."""
        return length + 1 - (self.edits(length) + 1) * q


class _Matches(NamedTuple):
    """Parallel arrays of match keys, approximate start and end text offsets, and edit distances."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


def _merge_matches(*parts: _Matches) -> _Matches:
    """Merge matches by key, in key order, keeping the overall span and minimum edit distance."""
    keys, *columns = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    reducers = np.minimum, np.maximum, np.minimum
    reduced = (
        reducer.reduceat(x[order], group_starts)
        for reducer, x in zip(reducers, columns)
    )
    return _Matches(keys[order[group_starts]], *reduced)


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so no match is lost."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _short_grams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the short q-gram at each position to a bit index in a 64-bit mask."""
    return (_qgram_hashes(codes, q) >> np.uint32(26)).astype(np.uint8)


def _splits_word(codes: np.ndarray, pos: int) -> bool:
    return all(
        ord(" ") < code < _FIRST_UNSPACED for code in codes[pos - 1 : pos + 1].tolist()
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def banded_edit_distance(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance within its window, and the diagonal it ends on.

    Only diagonals on which a full row of ``patterns`` fits inside the window are evaluated.
    """
    # Put alignments on the last axis so that every operation runs over contiguous memory.
    patterns = patterns.T.copy()
    windows = windows.T.copy()
    n_diagonals = len(windows) - len(patterns) + 1
    min_length = lengths.min()
    cost = np.zeros((n_diagonals, len(lengths)), np.min_scalar_type(len(windows) + 1))
    for row, pattern_chars in enumerate(patterns):
        new_cost = cost + (windows[row : row + n_diagonals] != pattern_chars)
        np.minimum(new_cost[:-1], cost[1:] + 1, out=new_cost[:-1])
        for bit in range((n_diagonals - 1).bit_length()):
            gap = 1 << bit
            np.minimum(new_cost[gap:], new_cost[:-gap] + gap, out=new_cost[gap:])
        cost = new_cost if row < min_length else np.where(row < lengths, new_cost, cost)
    return cost.min(axis=0), cost.argmin(axis=0)


class _BenchmarkIndex:
    """An index of benchmark passages, backed by a hash table from q-grams to their positions."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._longest = max(config.passage_chars)
        self._cell_width = config.edits(self._longest) + 1
        self._short_q = min(_SHORT_Q, config.q)
        self._item_ids = items["item_id"].combine_chunks()
        sizes = self._fold_items(items["text"].combine_chunks())
        self._short_grams = _short_grams(self._codes, self._short_q)
        self._index_verbatim((sizes > 0) & (sizes < config.min_chars))

        # One row per passage length, one column per item.
        shortest, *longer = sorted(set(config.passage_chars))
        self._lengths = np.array(
            np.broadcast_arrays(np.minimum(sizes, shortest), *longer)
        )
        self._n_passages = np.maximum(sizes + 1 - self._lengths, 0).sum(axis=0)
        is_indexed = sizes >= config.min_chars
        thresholds = config.shared_grams(self._lengths[:, is_indexed], config.q)
        self._least_bounds = thresholds.min(axis=1, initial=self._longest)
        self._index_grams(
            self._item_starts[is_indexed], sizes[is_indexed] - config.q + 1
        )

    def _fold_items(self, texts: pa.Array) -> np.ndarray:
        """Normalise and concatenate the items, pad the end by one window, and return item sizes."""
        parts = [
            normalize_texts(chunk, np.strings.isalnum)[:2] for _, chunk in slices(texts)
        ]
        padding = np.zeros(2 * self._longest + self._short_q, np.uint32)
        self._codes = np.concatenate([*(codes for codes, _ in parts), padding])
        spans = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)]
        )
        self._item_starts, self._item_ends = (
            lengths_to_offsets(spans)[:-1] + 1,
            spans.cumsum() - 1,
        )
        return self._item_ends - self._item_starts

    def _index_verbatim(self, is_short: np.ndarray) -> None:
        """Build an Aho-Corasick automaton mapping each short text to its length and positions."""
        starts_by_text = defaultdict(list)
        for start, end in zip(self._item_starts[is_short], self._item_ends[is_short]):
            starts_by_text[_decode_code_points(self._codes[start:end])].append(start)
        self._verbatim = ahocorasick.Automaton()
        for text, starts in starts_by_text.items():
            self._verbatim.add_word(text, (len(text), starts))
        self._verbatim.make_automaton()

    def _index_grams(self, starts: np.ndarray, n_grams: np.ndarray) -> None:
        """Build the hash table by sorting q-gram positions by hash slot."""
        slot_bits = min(int(n_grams.sum()).bit_length() + 5, 24)
        self._shift = np.uint32(32 - slot_bits)
        entries = concat_ranges(starts, n_grams)
        bench_pos, slots = entries.view("<i4").reshape(-1, 2).T
        slots[:] = (_qgram_hashes(self._codes, self._matching.q) >> self._shift)[
            entries
        ]
        entries.sort()
        self._places, self._slots = bench_pos.copy(), np.zeros(
            (1 << slot_bits) + 1, np.int32
        )
        np.add.at(self._slots[1:], slots, np.int32(1))
        self._is_filled = self._slots[1:] > 0
        np.cumsum(self._slots, out=self._slots)

    def _item_at(self, bench_pos: np.ndarray) -> np.ndarray:
        return self._item_starts.searchsorted(bench_pos, "right") - 1

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and benchmark positions of hash hits. Batches overlap by one match length."""
        slots = _qgram_hashes(codes, self._matching.q) >> self._shift
        text_pos = np.flatnonzero(self._is_filled.take(slots))
        slot_starts = self._slots.take(slots[text_pos])
        counts = self._slots.take(slots[text_pos] + 1) - slot_starts
        for batch in slices_by_weight(counts, _HITS_PER_STEP):
            batch = slice(batch.start, batch.stop + self._longest + self._cell_width)
            bench_pos = self._places.take(
                concat_ranges(slot_starts[batch], counts[batch])
            )
            yield text_pos[batch].repeat(counts[batch]), bench_pos

    def _spots(self, text_pos: np.ndarray, bench_pos: np.ndarray) -> np.ndarray:
        """Convert hits to sorted, deduplicated spots. A band is two adjacent cells of diagonals.

        Most hits fall in bands too sparse to match any passage and are dropped before the sort.
        """
        cells = (text_pos - bench_pos + len(self._codes)) // self._cell_width
        bins = cells - text_pos[0] // self._cell_width
        counts = np.bincount(bins, minlength=2).astype(np.int32)
        has_enough_hits = np.pad(
            counts[1:] + counts[:-1] >= self._least_bounds.min(), 1
        )
        selected = np.flatnonzero(
            (has_enough_hits[1:] | has_enough_hits[:-1]).take(bins)
        )
        cells = cells[selected]
        bench_pos = bench_pos[selected]
        spots = np.sort(
            np.array([cells, cells + 1]) << _PLACE_BITS | bench_pos, axis=None
        )
        return spots[np.diff(spots, prepend=-1) > 0]

    def _origins(self, spots: np.ndarray) -> np.ndarray:
        """Return each spot's origin: its text position on the first diagonal of its band."""
        diagonals = ((spots >> _PLACE_BITS) - 1) * self._cell_width - len(self._codes)
        return diagonals + (spots & _PLACE_MASK)

    def _full_windows(
        self, spots: np.ndarray, length_idx: int
    ) -> tuple[np.ndarray, ...]:
        """Find disjoint, inclusive ranges of start spots whose passages reach the hit threshold.

        Returns the first spot, last spot and passage length of each range.
        """
        q = self._matching.q
        lookahead = self._least_bounds[length_idx] - 1
        shifted = spots[lookahead:]
        first = np.flatnonzero(shifted - spots[: len(shifted)] <= self._longest - q)
        bench_pos = spots[first] & _PLACE_MASK
        items = self._item_at(bench_pos)
        bands = spots[first] - bench_pos
        length = self._lengths[length_idx, items]
        last = first + self._matching.shared_grams(length, q) - 1
        lows = spots.take(last, mode="clip") + q - length
        lows = np.maximum(lows, bands + self._item_starts[items])
        lows = np.maximum(lows, np.append(0, spots)[first] + 1)
        highs = np.minimum(spots[first], bands + self._item_ends[items] - length)
        is_valid = (lows <= highs) & (last < len(spots))
        return lows[is_valid], highs[is_valid], length[is_valid]

    def _band_words(self, codes: np.ndarray) -> np.ndarray:
        """Return, for each origin, a window of bitmasks of all the short q-grams across a band.

        Origins before the start of the text are negative and wrap around to the end of the result.
        """
        margin = 3 * self._longest + 2 * self._cell_width
        wrapped = np.concatenate(
            [codes, np.zeros(margin, np.uint32), np.resize(codes, margin)]
        )
        masks = np.uint64(1) << _short_grams(wrapped, self._short_q)
        width = 2 * self._cell_width
        for n_merged in (1 << level for level in range((width - 1).bit_length())):
            step = min(n_merged, width - n_merged)
            masks = masks[:-step] | masks[step:]
        return sliding_window_view(masks, 2 * self._longest)[: len(codes) + margin]

    def _candidates(
        self, spots: np.ndarray, length_idx: int, band_masks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start spots of passages that pass both the long and short q-gram filters."""
        windows = self._full_windows(spots, length_idx)
        for first in range(0, len(windows[0]), _ALIGNMENTS_PER_STEP):
            lows, highs, lengths = (
                x[first : first + _ALIGNMENTS_PER_STEP] for x in windows
            )
            width = (highs - lows + lengths).max()
            gram_bits = sliding_window_view(self._short_grams, width)[
                lows & _PLACE_MASK
            ]
            is_shared = (band_masks[self._origins(lows), :width] >> gram_bits).astype(
                np.uint8
            ) & 1
            thresholds = self._matching.shared_grams(lengths, self._short_q)
            eligible = np.flatnonzero(
                is_shared.sum(axis=1, dtype=np.int32) >= thresholds
            )

            cum_hits = np.pad(
                is_shared[eligible].cumsum(axis=1, dtype=np.int32), [(0, 0), (1, 0)]
            )
            rows, offsets = np.nonzero(
                np.arange(width) <= (highs - lows)[eligible, None]
            )
            ends = offsets + lengths[eligible[rows]] + 1 - self._short_q
            passes = (
                cum_hits[rows, ends] - cum_hits[rows, offsets]
                >= thresholds[eligible[rows]]
            )
            starts = (lows[eligible[rows]] + offsets)[passes]
            for batch_start in range(0, len(starts), _ALIGNMENTS_PER_STEP):
                yield starts[batch_start : batch_start + _ALIGNMENTS_PER_STEP]

    def _verified(
        self, codes: np.ndarray, offsets: np.ndarray, spots: np.ndarray, length_idx: int
    ) -> _Matches:
        """Return candidates within budget, keyed by text, benchmark position and length index."""
        bench_pos = spots & _PLACE_MASK
        origins = self._origins(spots)
        lengths = self._lengths[length_idx, self._item_at(bench_pos)]
        pattern_idx = np.arange(lengths.max())
        window_idx = np.arange(len(pattern_idx) + 2 * self._cell_width - 1)
        edits, diagonal = banded_edit_distance(
            self._codes.take(bench_pos[:, None] + pattern_idx, mode="clip"),
            lengths,
            codes.take(origins[:, None] + window_idx, mode="clip"),
        )
        starts = origins + diagonal
        docs = offsets.searchsorted(starts + lengths // 2, "right") - 1
        keys = (docs << _PLACE_BITS | bench_pos) * len(self._lengths) + length_idx
        alignments = np.array([keys, starts, starts + lengths, edits])
        return _Matches(*alignments[:, edits <= self._matching.edits(lengths)])

    def _verbatim_matches(self, codes: np.ndarray, offsets: np.ndarray) -> _Matches:
        """Find exact matches of short items in each text, keyed as in ``_verified``."""
        occurrences = (
            self._verbatim.iter(_decode_code_points(codes))
            if len(self._verbatim)
            else ()
        )
        matches = [
            (pos, last + 1 - length, last + 1)
            for last, (length, bench_pos) in occurrences
            if not (
                _splits_word(codes, last + 1 - length) or _splits_word(codes, last + 1)
            )
            for pos in bench_pos
        ]
        bench_pos, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
        docs = offsets.searchsorted(starts, "right") - 1
        return _Matches(
            (docs << _PLACE_BITS | bench_pos) * len(self._lengths),
            starts,
            ends,
            0 * ends,
        )

    def _matches(self, codes: np.ndarray, offsets: np.ndarray) -> _Matches:
        """Find all matching passages in each text."""
        band_masks = self._band_words(codes)
        matches = [_merge_matches(self._verbatim_matches(codes, offsets))]
        for hits in self._hits(codes):
            spots = self._spots(*hits)
            for length_idx in range(len(self._lengths)):
                for starts in self._candidates(spots, length_idx, band_masks):
                    matches.append(
                        _merge_matches(
                            self._verified(codes, offsets, starts, length_idx)
                        )
                    )
            matches = [_merge_matches(*matches)]
        return matches[0]

    def describe(self, texts: pa.Array) -> dict[str, list]:
        """Return the leaks found in each text."""
        gap = self._cell_width
        codes, offsets, source_pos = normalize_texts(
            texts, np.strings.isalnum, margin=gap + 1
        )
        # An alignment that crosses a text boundary must exceed the edit budget.
        codes = np.append(codes, np.uint32(0))
        codes[offsets[:-1, None] + np.arange(gap)] = 0

        passages = self._matches(codes, offsets)
        docs, bench_pos = np.divmod(
            passages.keys // len(self._lengths), 1 << _PLACE_BITS
        )
        pairs = docs << _PLACE_BITS | self._item_at(bench_pos)
        stats = (
            *_merge_matches(passages._replace(keys=pairs)),
            np.unique(pairs, return_counts=True)[1],
        )

        leaks = [[] for _ in range(len(texts))]
        for pair, start, end, edits, n_matching in np.column_stack(stats).tolist():
            doc, item = divmod(pair, 1 << _PLACE_BITS)
            clipped = np.clip(
                [start, end - 1], offsets[doc] + gap + 1, offsets[doc + 1] - 2
            )
            first, last = (
                source_pos[clipped] - source_pos[offsets[doc]] - gap - 1
            ).tolist()
            share = n_matching / self._n_passages[item]
            size = self._item_ends[item] - self._item_starts[item]
            leaks[doc].append(
                (self._item_ids[item].as_py(), first, last + 1, edits, share, size)
            )
        return {"leaks": leaks}


def _find_block_leaks(
    block: Broadcast, config: MatchConfig, texts: pa.Array
) -> dict[str, list]:
    # Workers reuse a broadcast value across tasks, so cache the index inside it.
    cache = block.value
    if "index" not in cache:
        cache["index"] = _BenchmarkIndex(cache["items"], config)
    return cache["index"].describe(texts)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_chars: int = BLOCK_CHARS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``leaks`` and ``contaminated``, given a ``benchmark`` with ``item_id`` and ``text``.

    ``leaks`` lists the matched items, sorted by id. Each entry has the code point span from the
    first to the last matching passage, the ``edits`` of the best match, the ``share`` of the item's
    passages that match, and the item's length as ``item_chars``. Any leak marks a document as
    ``contaminated``, however short the item; filter on ``item_chars`` to ignore trivial ones.

    The benchmark's size is computed and it is broadcast in blocks of about ``block_chars``
    characters. Each block requires one scan of the documents, which are shuffled only if there is
    more than one block.

    Null texts and texts with no letter or digit match nothing on either side. Texts are searched in
    full, using under 60 bytes of memory per character. Items are deduplicated, an item with a null
    id is reported with a null ``item_id``, and an empty benchmark produces no leaks.
    """
    items = benchmark.select(
        col("item_id").cast("long"), to_valid_text("text").alias("text")
    )
    items = items.distinct().withColumn("size", F.length("text") + 2)
    join_key = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "more_leaks")
    digest = sha2(to_valid_text(text_col), 256).alias(join_key)

    def search_block(block: DataFrame) -> tuple[DataFrame, Broadcast]:
        block_bc = docs.sparkSession.sparkContext.broadcast({"items": block.toArrow()})
        return (
            annotate(
                docs, text_col, partial(_find_block_leaks, block_bc, config), LEAKS
            ),
            block_bc,
        )

    def materialize_leaks(block: DataFrame) -> DataFrame:
        annotated, block_bc = search_block(block)
        leaks = materialize(annotated.select(digest, explode("leaks")))
        block_bc.destroy()
        return leaks

    with scratch(docs.sparkSession) as persist:
        first_block, *other_blocks = split_into_blocks(
            items, ["item_id", "text"], block_chars
        )
        marked, _ = search_block(first_block)
        if other_blocks:
            leaks = reduce(DataFrame.union, map(materialize_leaks, other_blocks))
            by_digest = persist(
                leaks.groupBy(join_key).agg(collect_set("col").alias(extra_col))
            )
            skew_options = {
                "spread": hashable_columns(marked),
                "like": docs.select(digest),
            }
            marked = (
                lookup_join(
                    marked.select("*", digest),
                    by_digest,
                    join_key,
                    "left",
                    **skew_options,
                )
                .withColumn("leaks", concat("leaks", coalesce(extra_col, array())))
                .drop(join_key, extra_col)
            )
    return marked.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )
