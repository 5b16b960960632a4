"""Shingle sets and banded min-max hash signatures for locality-sensitive hashing (LSH).

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the smallest and the largest element
of a set under each permutation. Each matches between two sets with a probability equal to their
Jaccard similarity, so a signature needs half as many permutations as with MinHash. The two values
are sampled without replacement, which slightly lowers the variance of the estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ranksieve.llm.texts import (
    annotate,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings for matching texts with a shingle Jaccard similarity of at least ``percent``.

    The number of bands is chosen so that a pair exactly at the threshold has a false negative rate
    of about ``miss_probability``. More permutations per band mean more bands but fewer false
    positives.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations_per_band: int = 3
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError("need 0 < percent <= 100 and 0 < miss_probability < 1")
        if min(self.shingle_words, self.permutations_per_band) < 1:
            raise ValueError("shingle_words and permutations_per_band must be positive")

    @property
    def n_bands(self) -> int:
        """The number of bands in a signature."""
        p_band_miss = 1 - (self.percent / 100) ** (2 * self.permutations_per_band)
        return (
            math.ceil(math.log(self.miss_probability, p_band_miss))
            if p_band_miss
            else 1
        )


def _update_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    """Mix one more value into each 64-bit hash, in place."""
    hashes ^= values
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    # Zero-pad each text so one with fewer than `width` words still produces a single shingle.
    padded = np.insert(word_hashes, words.borders[1:].repeat(width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        _update_hashes(hashes, padded[shift : shift + len(hashes)])

    n_words = np.diff(words.borders)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[
        concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], n_windows)
    ]
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(
        reduce_segments(np.add, is_first[:-1], offsets)
    )


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's min and max per permutation, with shape ``(n_permutations, 2, n_sets)``."""
    elements = (shingles >> np.uint64(32)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((n_permutations, 2, len(offsets) - 1), np.uint32)
    for i, (min_hashes, max_hashes) in enumerate(signatures):
        # The elements are already hashes, so an odd multiplier acts as a random permutation.
        permuted = elements * np.uint32(xxhash.xxh32_intdigest(i.to_bytes(4), seed) | 1)
        min_hashes[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        max_hashes[non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
    return signatures


def _shingle_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]


def with_lsh_bands(
    docs: DataFrame, similarity: SimilarityConfig, text_col: str = "text"
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit shingle set ``digest``, and one key per band in ``bands``."""

    def compute_bands(texts: pa.Array) -> dict:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        n_bands = similarity.n_bands
        per_band = similarity.permutations_per_band
        signatures = min_max_signatures(
            shingles, offsets, n_bands * per_band, similarity.seed
        )
        keys = np.arange(n_bands, dtype=np.uint64)[:, None].repeat(
            len(texts), 1
        ) << np.uint64(32)
        for values in signatures.reshape(n_bands, 2 * per_band, -1).swapaxes(0, 1):
            _update_hashes(keys, values)
        return {
            "n_shingles": np.diff(offsets),
            "digest": _shingle_set_digests(shingles, offsets),
            "bands": pa.FixedSizeListArray.from_arrays(
                keys.T.ravel().view(np.int64), n_bands
            ),
        }

    schema = "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>"
    return annotate(docs, text_col, compute_bands, schema)


def with_shingles(
    docs: DataFrame, similarity: SimilarityConfig, text_col: str = "text"
) -> DataFrame:
    """Add the full shingle set as ``shingles``, and the same ``digest`` as ``with_lsh_bands``."""

    def compute_shingles(texts: pa.Array) -> dict:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        sets = pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))
        return {"digest": _shingle_set_digests(shingles, offsets), "shingles": sets}

    return annotate(
        docs, text_col, compute_shingles, "digest BINARY, shingles ARRAY<BIGINT>"
    )
