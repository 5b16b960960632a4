"""Test that the word cache never changes the encoded token IDs."""

from __future__ import annotations

import os
from functools import cache
from itertools import pairwise, product
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from ranksieve.llm import tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_sliced_array,
    reference_token_ids,
    generate_prose,
)

FRAGMENTS = [
    *"  \n\t\x85\xa0\u1680\u2003\u3000\x1c'sé1.€",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def encoder(
    name: str = "byte_bpe_50k.json", special_as_text: bool = False
) -> tokens.Encoder:
    return tokens.Encoder(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(), 7, special_as_text
    )


def encode_texts(texts: list[str], *name: str, **options: bool) -> list[list[int]]:
    batches = encoder(*name, **options).encode(to_sliced_array(texts))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in batches
        for start, end in pairwise(offsets)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_token_ids_match_full_text_encoding(texts):
    assert encode_texts(texts) == [reference_token_ids(text, 7) for text in texts]


def test_all_short_edge_case_strings_match_reference():
    texts = [
        "".join(chars) for n in range(6) for chars in product("s'. \n1é", repeat=n)
    ]
    assert encode_texts(texts) == [reference_token_ids(text, 7) for text in texts]


def test_special_tokens_are_parsed_unless_special_as_text_is_set():
    assert encode_texts(["a <|endoftext|> b", "a"]) == [
        [64, 220, 50256, 275, 7],
        [64, 7],
    ]
    assert 50256 not in encode_texts(["a <|endoftext|> b"], special_as_text=True)[0]


def test_cached_words_do_not_merge_into_special_token():
    texts = [" zzq <|endoftext zzq|> zzq"]
    encoder.cache_clear()
    assert encode_texts(texts) == [reference_token_ids(text, 7) for text in texts]


def test_trailing_newlines_are_encoded_independently_of_next_text():
    texts = ["", "end\n\n", "next", "\n\n", "", "last"]
    assert encode_texts(texts) == [reference_token_ids(text, 7) for text in texts]


def test_cache_eviction_and_slicing_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 700)
    texts = [generate_prose(n % 5, 150, "abcé") for n in range(12)]
    assert encode_texts(texts) == [reference_token_ids(text, 7) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    name = "word_bpe_49k.json"
    assert encode_texts(texts, name) == [
        reference_token_ids(text, 7, name) for text in texts
    ]
