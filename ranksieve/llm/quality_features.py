"""Document-level feature extraction for the quality classifier.

Character, word and repetition statistics capture a text's structure in any language. Hashed
character trigram and word frequencies capture its content and whether it is natural language. The
square root of each frequency is quantized to one byte, so records have a fixed size.

Individual hash buckets are too noisy to train on. The network instead receives their principal
components over the corpus, as in latent semantic analysis, along with the reconstruction error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranksieve.llm.texts import (
    TokenizedTexts,
    code_points,
    segment_ids,
    reduce_segments,
    split_words,
    utf8_buffers,
)

_PUNCTUATION = ("\n", ".?", ",;:", "!", "\"'()-")
_LETTER_TESTS = (
    np.strings.isalpha,
    np.strings.isupper,
    np.strings.isdigit,
    np.strings.isspace,
)

_REPEAT_NGRAM_SIZES = (1, 2, 5)

_BUCKET_BITS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_QUANTIZATION_LEVELS = 255
_N_STATISTICS = 21
_N_COMPONENTS = 12

# Floor on the standard deviation, so near-constant statistics are not scaled to unit variance.
_MIN_SCALE = 0.05

# Approximate spread of the reconstruction error across texts.
_RESIDUAL_SCALE = 0.1

FEATURE_DTYPE = np.dtype(
    [("statistics", "<f4", _N_STATISTICS), ("grams", "u1", 2 << _BUCKET_BITS)]
)


def _class_fractions(
    classes: np.ndarray, n_classes: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's positions that fall into each class."""
    sizes = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    flat_idx += classes
    counts = np.bincount(flat_idx, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _quantize_bucket_frequencies(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    frequencies = _class_fractions(
        hashes >> np.uint32(32 - _BUCKET_BITS), 1 << _BUCKET_BITS, offsets
    )
    return np.rint(_QUANTIZATION_LEVELS * np.sqrt(frequencies))


def _trigram_hashes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the character trigram at each position, zero-padding past the end of each text."""
    hashes = codes * _HASH_MULTIPLIER
    for _ in range(2):
        padded = np.append(hashes, np.uint32(0))
        padded[offsets] = 0
        hashes = (padded[1:] + codes) * _HASH_MULTIPLIER
    return hashes


def _word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's bytes with the same polynomial hash used for character trigrams."""
    data, offsets = utf8_buffers(words.vocabulary)
    positions = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    powers = np.full(positions.max(initial=0) + 1, _HASH_MULTIPLIER).cumprod(
        dtype=np.uint32
    )
    return reduce_segments(np.add, data * powers[positions], offsets)[words.ids]


def _char_class_fractions(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return fractions of symbols, lowercase, uppercase, digits, spaces and punctuation classes."""
    characters = np.arange(codes.max(initial=127) + 1, dtype=np.uint32).view("U1")
    selectors = [predicate(characters) for predicate in _LETTER_TESTS]
    selectors += [list(map(ord, marks)) for marks in _PUNCTUATION]
    classes = np.zeros(len(characters), np.uint8)
    n_classes = len(selectors) + 1
    for class_id, selector in enumerate(selectors, 1):
        classes[selector] = class_id
    return _class_fractions(classes[codes], n_classes, offsets)


def _repetition_counts(
    doc_idx: np.ndarray, word_ids: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    """Return each text's highest word count and its number of repeated n-grams of each size."""
    results = []
    starts = np.arange(len(word_ids))
    ngram_ids = doc_idx
    word_ids = np.append(word_ids, 0)
    doc_idx = np.append(doc_idx, -1)
    for length in range(1, max(_REPEAT_NGRAM_SIZES) + 1):
        keys = ngram_ids * len(word_ids) + word_ids[starts + length - 1]
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        ngram_docs = np.zeros(len(counts), np.int64)
        ngram_docs[ngram_ids] = doc_idx[starts]
        if length == 1:
            results.append(
                reduce_segments(
                    np.maximum, counts, ngram_docs.searchsorted(range(n_docs + 1))
                )
            )
        if length in _REPEAT_NGRAM_SIZES:
            results.append(np.bincount(ngram_docs, counts - 1, n_docs))
        # Only a repeated n-gram can be the prefix of a longer repeated n-gram.
        can_extend = (counts[ngram_ids] > 1) & (
            doc_idx[starts + length] == doc_idx[starts]
        )
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]
    return results


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one ``FEATURE_DTYPE`` record per text. Empty texts get all zeros."""
    words = split_words(texts)
    doc_idx = segment_ids(words.borders)
    n_words = np.diff(words.borders)
    vocabulary = words.vocabulary.cast(pa.large_string())
    lengths = pc.utf8_length(vocabulary).to_numpy()[words.ids]
    is_alpha = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[words.ids]
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(doc_idx, prepend=-1) == 0
    )
    masks = (is_alpha, repeats_previous, lengths == 1, lengths <= 3, lengths >= 15)
    counts = [reduce_segments(np.add, mask, words.borders) for mask in masks]
    counts += _repetition_counts(doc_idx, words.ids, len(texts))

    inv_n_words = 1 / np.maximum(n_words, 1)
    log_sizes = np.log1p(
        [n_words, reduce_segments(np.add, lengths, words.borders) * inv_n_words]
    )
    fractions = np.array(counts) * inv_n_words
    codes, offsets = code_points(texts)
    features = np.zeros(len(texts), FEATURE_DTYPE)
    features["statistics"] = np.hstack(
        [log_sizes.T, fractions.T, _char_class_fractions(codes, offsets)]
    )
    trigrams = _quantize_bucket_frequencies(_trigram_hashes(codes, offsets), offsets)
    features["grams"] = np.hstack(
        [trigrams, _quantize_bucket_frequencies(_word_hashes(words), words.borders)]
    )
    return features


def cross_products(features: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the features, with a leading constant column of ones.

    Results can be summed across shards.
    """
    total = 0
    for chunk in np.array_split(features, len(features) // 4096 + 1):
        rows = np.hstack(
            [
                np.ones((len(chunk), 1)),
                chunk["statistics"],
                chunk["grams"] / _QUANTIZATION_LEVELS,
            ]
        )
        total += rows.T @ rows
    return total


@dataclass(frozen=True)
class Projection:
    """Projects ``FEATURE_DTYPE`` records to low-dimensional inputs with roughly unit variance."""

    centre: np.ndarray
    scale: np.ndarray
    components: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(cls, gram_matrix: np.ndarray) -> Projection:
        """Fit the projection from a corpus's Gram matrix, as computed by ``cross_products``."""
        centre = gram_matrix[0, 1:] / gram_matrix[0, 0]
        covariance = gram_matrix[1:, 1:] / gram_matrix[0, 0] - np.outer(centre, centre)
        scale = np.sqrt(covariance.diagonal()[:_N_STATISTICS].clip(_MIN_SCALE**2))
        variances, eigenvectors = np.linalg.eigh(
            covariance[_N_STATISTICS:, _N_STATISTICS:]
        )
        # Use the largest discarded component as the noise floor and shrink components near it.
        noise_variance, *top_variances = variances[-_N_COMPONENTS - 1 :].clip(
            _QUANTIZATION_LEVELS**-2.0
        )
        gains = (1 - noise_variance / np.array(top_variances)) / np.sqrt(top_variances)
        params = centre, scale, eigenvectors[:, -_N_COMPONENTS:], gains
        return cls(*(param.astype(np.float32) for param in params))

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return scaled statistics, principal components and trigram/word residuals per record."""
        statistics = (features["statistics"] - self.centre[:_N_STATISTICS]) / self.scale
        ngrams = features["grams"] / np.float32(_QUANTIZATION_LEVELS)
        ngrams -= self.centre[_N_STATISTICS:]
        components = ngrams @ self.components
        ngrams -= components @ self.components.T
        residuals = ngrams.reshape(-1, 2, 1 << _BUCKET_BITS)
        residual_norms = np.sqrt(np.vecdot(residuals, residuals))
        return np.hstack(
            [
                statistics,
                components * self.gains,
                (residual_norms - 0.5) / _RESIDUAL_SCALE,
            ]
        )
