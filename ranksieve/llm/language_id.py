"""Identify languages using error-correcting output codes over character n-grams.

Each language is assigned a codeword. Each bit splits the languages into two classes and is
predicted by a binary naive Bayes classifier over hashed character n-grams. Codewords are far apart
in Hamming distance, so a few bit errors are tolerated (Dietterich and Bakiri, 1995). Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): the nearest codeword minimises the logistic loss
on the classifiers' margins, with each bit weighted by its training accuracy for that language.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ranksieve.llm.texts import (
    NormalizedTexts,
    annotate,
    normalize_texts,
    slices,
    to_valid_text,
)

UNDETERMINED = "und"

# Limits model size, since a model stores one value per bucket for each language and each bit.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 3

# An extra zero-weight bucket for n-grams that cross a text boundary.
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS

# Smoothing: the fraction of a language's n-grams assumed to be unseen in training.
_UNSEEN_SHARE = 0.01

_BALANCING_STEPS = 20

# The margin of a long, typical text, in nats, and the length at which a text reaches half of it.
_TYPICAL_MARGIN = 4.0
_HALF_MARGIN_CHARS = 60

_MAX_EXHAUSTIVE_LANGUAGES = 5


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Generate one +1/-1 codeword per language, with large pairwise Hamming distances.

    Uses an exhaustive code for a few languages, otherwise the best of many random balanced codes.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, (1 << n_languages) // 2)
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(8 * math.log2(n_languages))
    signs = np.resize([1, -1], n_languages)[:, None].repeat(n_bits, axis=1)
    rng = np.random.default_rng(seed)
    codes = (rng.permuted(signs, axis=0) for _ in range(200))
    return min(codes, key=lambda code: np.triu(code @ code.T + code.shape[1], 1).max())


def _ngram_buckets(texts: NormalizedTexts) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram at each position."""
    hashes = np.ones(len(texts.codes), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes += np.roll(texts.codes, -shift)
        hashes *= np.uint32(0x9E3779B1)
        buckets = (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        buckets.put(
            texts.borders[1:, None] - np.arange(1, shift + 1),
            _NO_NGRAM_BUCKET,
            mode="wrap",
        )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and bucket."""
    counts = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for _, texts in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                for buckets in _ngram_buckets(
                    normalize_texts(texts, np.strings.isalpha)
                ):
                    counts[lang] += np.bincount(buckets, minlength=_NO_NGRAM_BUCKET + 1)
    for lang, n in counts.items():
        seen = np.flatnonzero(n[:_NO_NGRAM_BUCKET])
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "bucket": seen, "n": n[seen]}
        )


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit a weight per bit and bucket: the log-ratio of n-gram frequency in the bit's two classes.

    Each class is a mixture of its languages. Languages with the smallest margins are upweighted, so
    that one whose related languages are all in the opposite class is not misclassified.
    """
    profiles = counts / counts.sum(axis=1, keepdims=True)
    smoothed = profiles + _UNSEEN_SHARE / _NO_NGRAM_BUCKET
    mixture_weights = np.ones(code.shape)
    for _ in range(_BALANCING_STEPS):
        positive, negative = (mixture_weights * (code == sign) for sign in (1, -1))
        positive, negative = (
            (mix / mix.sum(axis=0)).T @ smoothed for mix in (positive, negative)
        )
        weights = np.log(positive / negative)
        margins = code * (profiles @ weights.T)
        mean_margin = np.maximum(np.abs(margins).mean(axis=0), 1e-3)
        mixture_weights *= np.exp(-0.1 * margins / mean_margin)
    weights[:, _NO_NGRAM_BUCKET] = 0
    return (weights * (_TYPICAL_MARGIN / mean_margin)[:, None]).astype(np.float32)


def _compute_margins(
    texts: pa.Array, classifiers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins, damped for short texts, and whether it has a letter."""
    normalized = normalize_texts(texts, np.strings.isalpha)
    sums = np.zeros((len(classifiers), len(texts)))
    for buckets in _ngram_buckets(normalized):
        for total, weights in zip(sums, classifiers):
            total += np.add.reduceat(weights.take(buckets), normalized.borders[:-1])
    n_chars = np.diff(normalized.borders)
    return (sums / (_MAX_NGRAM_LENGTH * (n_chars + _HALF_MARGIN_CHARS))).T, n_chars > 1


def decode(margins: np.ndarray, code: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    """Convert each row of margins to language probabilities using loss-weighted decoding."""
    weights = (
        accuracy * code.shape[1] / np.maximum(accuracy.sum(axis=1, keepdims=True), 1e-9)
    )
    losses = sum(
        np.logaddexp(0, -bit * margins) @ (weights * (code == bit)).T for bit in (1, -1)
    )
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: languages, codewords, per-bit classifiers and their training accuracy."""

    languages: Sequence[str]
    code: np.ndarray
    classifiers: np.ndarray
    accuracy: np.ndarray

    def describe(self, texts: pa.Array, min_lead: float) -> dict:
        """Predict the language of each text."""
        margins, has_letter = _compute_margins(texts, self.classifiers)
        # Two zero columns are placeholders for "undetermined" and for a missing runner-up.
        probs = np.zeros((len(texts), 2 + len(self.languages)))
        if self.languages:
            probs[has_letter, 2:] = decode(
                margins[has_letter], self.code, self.accuracy
            )
        second, best = np.sort(probs, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(probs.argmax(axis=1)),
            "score": best,
            "ambiguous": best - second < min_lead,
        }


def _as_matrix(
    entries: DataFrame, languages: Sequence[str], n_columns: int
) -> np.ndarray:
    """Collect (language, column index, value) rows into a dense matrix."""
    lang, column, value = entries.toArrow().columns
    matrix = np.zeros((len(languages), n_columns))
    matrix[pc.index_in(lang, pa.array(languages)).to_numpy(), column.to_numpy()] = (
        value.to_numpy()
    )
    return matrix


def fit_language_model(
    docs: DataFrame, *, seed: int = 0, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train on the full text of every document with a language label and at least one letter.

    One scan counts n-grams and a second measures each bit's accuracy; only aggregates are collected
    to the driver. Rows are not deduplicated. If no document qualifies, the model has no languages.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), to_valid_text(text_col).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    lang_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    examples = labelled.filter(col("text").rlike(r"\p{L}"))
    ngrams = examples.mapInArrow(_count_ngrams, "lang STRING, bucket BIGINT, n BIGINT")
    languages = [lang for (lang,) in lang_rows] or [UNDETERMINED]
    counts = _as_matrix(
        ngrams.groupBy("lang", "bucket").sum("n"), languages, _NO_NGRAM_BUCKET + 1
    )
    has_ngrams = counts.any(axis=1)
    languages = [lang for lang, present in zip(languages, has_ngrams) if present]
    code = generate_codewords(len(languages), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.empty((0, _NO_NGRAM_BUCKET + 1)), np.ones(code.shape)
        )
    classifiers = _fit_bit_classifiers(counts[has_ngrams], code)

    def predict_bits(texts: pa.Array) -> dict:
        return {"bits": (_compute_margins(texts, classifiers)[0] > 0).tolist()}

    bit_rates = (
        annotate(examples, "text", predict_bits, "bits ARRAY<BOOLEAN>")
        .selectExpr("lang", "posexplode(bits) AS (bit, is_set)")
        .groupBy("lang", "bit")
        .agg(expr("(count_if(is_set) + 1) / (count(*) + 2)"))
    )
    pos_rate = _as_matrix(bit_rates, languages, code.shape[1])
    return LanguageModel(
        languages, code, classifiers, np.where(code > 0, pos_rate, 1 - pos_rate)
    )


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and an ``ambiguous`` flag.

    A prediction is ambiguous if it leads the runner-up by less than ``min_lead``, as with very
    short or mixed-language texts. Ties go to the first language by name. Texts are processed in
    full, using under 40 bytes of memory per character. Null texts and texts with no letters are
    labelled ``und``, scored 0 and flagged ambiguous, as is every text if the model has no languages.
    """
    schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    return annotate(docs, text_col, partial(model.describe, min_lead=min_lead), schema)
