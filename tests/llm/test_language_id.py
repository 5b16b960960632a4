"""Tests for codeword generation, decoding, and held-out accuracy on synthetic languages."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from ranksieve.llm.language_id import (
    generate_codewords,
    decode,
    fit_language_model,
    predict_languages,
)
from tests.helpers import make_df
from tests.llm.samples import (
    to_sliced_array,
    documents,
    collect_ordered,
    generate_prose,
)

LABELLED_SCHEMA = "text STRING, lang STRING"

# Neighbouring languages share all but two of their letters.
LETTERS_BY_LANG = {
    f"l{n:02}": (ascii_lowercase + "éßñжя語")[2 * n : 2 * n + 10] for n in range(12)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose((lang, n), 60, letters), lang)
        for lang, letters in LETTERS_BY_LANG.items()
        for n in range(20)
    ]
    rows += [rows[0]] * 200 + [(None, "void"), ("123", "void"), ("no label", None)]
    return fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 10), (200, 14)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    n_languages, distance
):
    codewords = generate_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decode_corrects_single_bit_error():
    codewords = generate_codewords(4)
    margins = 4.0 * codewords[2] * (1 - 2 * np.eye(7))
    assert (
        decode(margins, codewords, np.ones(codewords.shape)).argmax(axis=1) == 2
    ).all()


def test_decode_weights_bits_by_per_language_accuracy():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert decode(margins, codewords, np.ones((2, 2))).argmax() == 1
    assert decode(margins, codewords, np.array([[1, 0.1], [1, 1]])).argmax() == 0


def reference_bucket_counts(text: str) -> tuple[Counter, int]:
    """Return the n-gram count per hash bucket and the length of the normalised text."""
    normalised = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    buckets = Counter()
    for start in range(len(normalised)):
        hash_value = 1
        for character in normalised[start : start + 3]:
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
            buckets[hash_value >> 16] += 1
    return buckets, len(normalised)


def test_two_language_weights_match_naive_bayes_log_ratios(spark):
    rows = [(generate_prose(1, 80, "abcd"), "x"), (generate_prose(2, 50, "cdé"), "y")]
    x, y = (reference_bucket_counts(text)[0] for text, _ in rows)
    log_ratios = {
        b: math.log(
            (x[b] / x.total() + 0.01 / 2**16) / (y[b] / y.total() + 0.01 / 2**16)
        )
        for b in x | y
    }
    scale = np.mean(
        [abs(np.mean([log_ratios[b] for b in counts.elements()])) for counts in (x, y)]
    )

    (weights,) = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows)).classifiers

    expected = [4 * log_ratios.get(bucket, 0) / scale for bucket in range(len(weights))]
    np.testing.assert_allclose(weights, expected, atol=1e-5)


def test_predictions_match_reference_decoder(model):
    letters = "".join(LETTERS_BY_LANG.values())
    texts = [
        generate_prose(n, 1 + n % 7, letters[3 * n :][:14]).title() for n in range(30)
    ]
    predictions = model.describe(to_sliced_array(texts), 0.5)
    for text, lang, score in zip(
        texts, predictions["lang_pred"].to_pylist(), predictions["score"]
    ):
        buckets, n_chars = reference_bucket_counts(text)
        weight_sums = [
            sum(weights[b] for b in buckets.elements()) for weights in model.classifiers
        ]
        margins = [total / (3 * (n_chars + 60)) for total in weight_sums]
        likelihoods = {}
        for candidate, codeword, accuracy in zip(
            model.languages, model.code, model.accuracy
        ):
            losses = [
                math.log1p(math.exp(-bit * margin))
                for bit, margin in zip(codeword, margins)
            ]
            likelihoods[candidate] = math.exp(
                -len(codeword) * np.average(losses, weights=accuracy)
            )
        assert lang == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[lang] / sum(likelihoods.values()), abs=1e-4
        )


def test_predicts_language_of_unseen_texts(spark, model):
    langs = [*LETTERS_BY_LANG] * 10
    texts = [
        generate_prose(n, 40, LETTERS_BY_LANG[lang]).title()
        for n, lang in enumerate(langs)
    ]
    rows = collect_ordered(predict_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in rows] == langs
    assert not any(row.ambiguous for row in rows)
    assert model.languages == sorted(LETTERS_BY_LANG)


def test_prediction_uses_full_text_and_flags_low_confidence(spark, model):
    long_text = f"{generate_prose(1, 20_000, LETTERS_BY_LANG['l00'])} {generate_prose(2, 150_000, LETTERS_BY_LANG['l09'])}"
    rows = collect_ordered(
        predict_languages(documents(spark, [long_text, "ω", None, "", "12 + 3"]), model)
    )
    assert rows[0].lang_pred == "l09"
    assert rows[1].lang_pred in LETTERS_BY_LANG and rows[1].ambiguous
    assert [row[2:] for row in rows[2:]] == [("und", 0, True)] * 3


def test_scores_are_independent_of_adjacent_rows(model):
    texts = ["", "ab", "", "жя", "c"]
    single_row_scores = [
        model.describe(to_sliced_array([text]), 0.5)["score"][0] for text in texts
    ]
    np.testing.assert_allclose(
        model.describe(to_sliced_array(texts), 0.5)["score"], single_row_scores
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([("a", "x")], ("x", 1)),
        ([("a", "y"), ("a", "x")], ("x", 0.5)),
    ],
)
def test_handles_empty_training_set_single_language_and_ties(spark, rows, expected):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert predict_languages(documents(spark, ["a"]), model).first()[2:4] == expected
