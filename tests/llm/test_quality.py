"""Tests for positive-unlabelled quality scoring. All low-quality texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm import quality
from ranksieve.llm.quality import estimate_prior, fit_quality, score_quality
from ranksieve.llm.quality_features import text_features
from ranksieve.llm.quality_network import (
    N_STEPS,
    Network,
    unpack_weights,
    non_negative_risk_slopes,
)
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_sliced_array,
    documents,
    collect_ordered,
    generate_prose,
    words_of,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " >>> "),
    lambda text: text[:30] * 20,
)


def generate_mixed_quality_texts(seeds: range) -> list[str]:
    """Generate one prose text per seed, corrupting every fourth text."""
    return [
        (str if n % 4 else TEXT_CORRUPTIONS[n % 3])(generate_prose(n, 30 + n % 90))
        for n in seeds
    ]


def character_class(character: str) -> int:
    char_groups = ("\n", ".?", ",;:", "!", "\"'()-")
    predicates = [
        str.isalpha,
        str.isupper,
        str.isdigit,
        str.isspace,
        *(x.__contains__ for x in char_groups),
    ]
    return max(
        (n for n, predicate in enumerate(predicates, 1) if predicate(character)),
        default=0,
    )


def reference_statistics(text: str) -> list[float]:
    words = words_of(text)
    class_counts = Counter(map(character_class, text))
    lengths = list(map(len, words))
    per_word = 1 / max(len(words), 1)
    ngram_lists = [
        [tuple(words[i : i + n]) for i in range(len(words) + 1 - n)] for n in (1, 2, 5)
    ]
    counts = [
        *(sum(map(str.isalpha, words)), sum(a == b for a, b in pairwise(words))),
        *(
            lengths.count(1),
            sum(n <= 3 for n in lengths),
            sum(n >= 15 for n in lengths),
        ),
        max(Counter(words).values(), default=0),
        *(len(ngrams) - len(set(ngrams)) for ngrams in ngram_lists),
    ]
    return [
        *(math.log1p(len(words)), math.log1p(sum(lengths) * per_word)),
        *(count * per_word for count in counts),
        *(class_counts[n] / max(len(text), 1) for n in range(10)),
    ]


def reference_ngram_features(text: str) -> list[int]:
    def quantized_histogram(ngrams: list) -> list[int]:
        hashes = (
            sum(x * 0x9E3779B1**n for n, x in enumerate(ngram, 1)) % 2**32
            for ngram in ngrams
        )
        buckets = Counter(hashed >> 24 for hashed in hashes)
        return [
            round(255 * math.sqrt(buckets[n] / max(len(ngrams), 1))) for n in range(256)
        ]

    trigrams = [map(ord, text[i : i + 3]) for i in range(len(text))]
    return quantized_histogram(trigrams) + quantized_histogram(
        [word.encode() for word in words_of(text)]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *generate_mixed_quality_texts(range(2000)),
        *EDGE_CASE_TEXTS,
        *["BUY NOW"] * 1000,
    ]
    trusted_rows = [(n,) for n in [*range(1, 2000, 4), *range(1, 2000, 8), None, -1]]
    return fit_quality(
        documents(spark, texts), make_df(spark, "doc_id BIGINT", trusted_rows)
    )


def test_features_count_words_and_repeats_within_each_text():
    texts = ["a a b a a b", "", "a a b a a b", "É1"]
    features = text_features(to_sliced_array(texts))
    ratios = features["statistics"][0, 2:11]
    np.testing.assert_allclose(6 * ratios, [6, 2, 6, 6, 0, 4, 4, 2, 0], rtol=1e-6)
    assert not any(features[1].tobytes())
    assert (
        features == [text_features(to_sliced_array([text]))[0] for text in texts]
    ).all()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aÉ7\n.,!(語# ", "a b ", "x" * 15])), min_size=1
    )
)
def test_features_match_reference(fragments):
    texts = list(map("".join, fragments))
    for text, (statistics, ngrams) in zip(texts, text_features(to_sliced_array(texts))):
        np.testing.assert_allclose(statistics, reference_statistics(text), rtol=1e-6)
        assert ngrams.tolist() == reference_ngram_features(text)


def test_scores_match_reference_forward_pass(spark, model):
    texts = generate_mixed_quality_texts(range(3000, 3012))
    projection = model.projection
    hidden_weights, hidden_bias, output_weights, (output_bias,) = unpack_weights(
        model.network.state[0]
    )
    for text, row in zip(
        texts, collect_ordered(score_quality(documents(spark, texts), model))
    ):
        features = [
            *reference_statistics(text),
            *(level / 255 for level in reference_ngram_features(text)),
        ]
        statistics, ngrams = np.split(features - projection.centre, [21])
        coefficients = np.linalg.lstsq(projection.components, ngrams)[0]
        residuals = np.split(ngrams - projection.components @ coefficients, 2)
        inputs = [
            *statistics / projection.scale,
            *coefficients * projection.gains,
            *(10 * math.hypot(*residual) - 5 for residual in residuals),
        ]
        hidden = [
            max(np.dot(inputs, weights) + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        logit = np.dot(hidden, output_weights) + output_bias
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)


def test_rejects_random_letters_with_prose_like_structure(spark):
    rng = Random(0)
    vocabulary = generate_prose("words", 300).split()
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=60 + n % 90)) for n in range(2400)
    ]
    for n in range(0, len(texts), 20):
        texts[n] = re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), texts[n])
    trusted_df = make_df(spark, "doc_id BIGINT", zip(range(1, 2000, 2)))

    model = fit_quality(documents(spark, texts[:2000]), trusted_df)

    scores = model.describe(to_sliced_array(texts[2000:]))["score"]
    assert list(scores >= 0.3) == [bool(n % 20) for n in range(400)]


@pytest.mark.parametrize("shift", [3, -3])
def test_risk_gradients_match_finite_differences(shift):
    def scores(logits):
        return np.split(1 / (1 + np.exp(-logits)), [2])

    def objective(logits):
        trusted, unlabelled = scores(logits)
        negative_risk = unlabelled.mean() - 0.6 * trusted.mean()
        return (
            0.6 * (1 - trusted).mean() + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    logits = np.array([0.5, 1.0, shift, shift - 1.0, shift + 0.5])
    numerical_gradients = [
        (objective(logits + step) - objective(logits)) / 1e-7
        for step in 1e-7 * np.eye(5)
    ]
    gradients = np.concatenate(non_negative_risk_slopes(*scores(logits), prior=0.6))
    np.testing.assert_allclose(gradients, numerical_gradients, atol=1e-6)


def test_risk_stays_non_negative_when_model_can_overfit():
    trusted, unlabelled = np.split(
        np.random.default_rng(0).normal(size=(230, 40)), [30]
    )
    gradient_fn = partial(non_negative_risk_slopes, prior=0.5)
    network = Network.untrained(40, seed=0).descended(
        gradient_fn, trusted, unlabelled, range(N_STEPS)
    )
    assert (
        network.score(unlabelled).mean() - 0.5 * network.score(trusted).mean() > -0.02
    )


def test_prior_equals_ratio_in_purest_top_bin():
    trusted, unlabelled = np.array([[300, 200, 0], [420, 330, 250]]) * 1000
    assert estimate_prior(trusted, unlabelled) == pytest.approx(0.7, abs=0.005)


def test_prior_is_one_for_small_samples():
    assert estimate_prior(np.array([2, 1, 0]), np.array([3, 2, 2])) == 1


def test_rejects_unseen_low_quality_text_without_negative_labels(spark, model):
    rows = collect_ordered(
        score_quality(
            documents(spark, generate_mixed_quality_texts(range(4000, 4400))), model
        )
    )
    assert [row.score >= 0.3 for row in rows] == [bool(n % 4) for n in range(400)]
    assert 0.65 < model.prior < 0.78


def test_fit_includes_single_outlier_despite_small_trusted_sample(spark):
    texts = [*(generate_prose(n, 30 + n % 90) for n in range(600)), "7 7 7 #### " * 40]
    trusted_df = make_df(spark, "doc_id BIGINT", [(n,) for n in range(0, 600, 2)])

    model = fit_quality(documents(spark, texts), trusted_df, sample_rows=60)

    statistics = text_features(to_sliced_array(texts))["statistics"]
    projection = model.projection
    np.testing.assert_allclose(
        projection.centre[:21], statistics.mean(axis=0), atol=1e-4
    )
    np.testing.assert_allclose(
        projection.scale, statistics.std(axis=0).clip(0.05), atol=1e-4
    )
    assert model.describe(to_sliced_array(texts))["score"][-1] < 0.3


def test_sharded_training_gives_same_predictions(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_ROWS", 700)
    trusted_df = make_df(spark, "doc_id BIGINT", [(n,) for n in range(1, 2000, 4)])

    model = fit_quality(
        documents(spark, generate_mixed_quality_texts(range(2000))), trusted_df
    )

    scores = model.describe(
        to_sliced_array(generate_mixed_quality_texts(range(4000, 4400)))
    )["score"]
    assert list(scores >= 0.3) == [bool(n % 4) for n in range(400)]
    assert 0.65 < model.prior < 0.78


def test_blank_texts_score_zero_and_long_texts_are_not_truncated(spark, model):
    texts = [None, "", " \n", generate_prose(1, 5000) + " SPAM" * 200_000]
    scores = [
        row.score
        for row in collect_ordered(score_quality(documents(spark, texts), model))
    ]
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.3


@pytest.mark.parametrize("trusted", [[], [(0,)]])
def test_accepts_text_when_training_data_is_insufficient(spark, trusted):
    docs = documents(spark, ["some words", None])
    model = fit_quality(docs, make_df(spark, "doc_id BIGINT", trusted))
    assert [row.score > 0.9 for row in collect_ordered(score_quality(docs, model))] == [
        True,
        False,
    ]
