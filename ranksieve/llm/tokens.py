"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ranksieve.llm.texts import as_binary, lengths_to_offsets, slices, utf8_buffers
from ranksieve.sources.filesystem import read_text

# Maximum number of words in a worker's token id cache. Others are re-encoded when they recur.
REMEMBERED_WORDS = 400_000

# The cache is scanned once per slice, so a slice should be larger than it to amortize the cost.
_SLICE_BYTES = 4 << 20

_WORDS_PER_CALL = 64

# UTF-8 leading bytes of whitespace and control characters.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def default_vocabulary() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR``."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points that preserve tokenization, including the end of the text.

    A split point is a space or newline before a visible character, or an ASCII non-letter after an
    ASCII letter. This lets a word hit the cache regardless of trailing punctuation.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_start[spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]]] = True
    is_start[-1] = True
    return is_start


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where each token maps to exact bytes within one word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when this does not change the output.

    As in ``tokenizers``, special token strings are encoded as special tokens. With
    ``special_as_text`` they are treated as plain text, so documents cannot inject control tokens.
    """

    def __init__(self, definition: str, end_id: int, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._special_as_text = special_as_text
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = (
            "" if special_as_text else "|".join(re.escape(x.content) for x in added)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level_bpe(json.loads(definition))
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        fits_uint16 = max(end_id, len(self._token_bytes) - 1) < 1 << 16
        self.dtype = np.dtype("<u2" if fits_uint16 else "<u4")
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.dtype)))

    def encode(self, batch: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, text offsets), appending the end id to each text."""
        for rows, texts in slices(batch, _SLICE_BYTES):
            ids, offsets = self._ids(texts)
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield rows, terminated_ids, offsets + np.arange(len(offsets))

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_words:
            return self._ask(texts, self._special_as_text)
        has_special = pc.match_substring_regex(texts, self._added)
        if not (self._added and has_special.true_count):
            return self._recall(texts)
        # A special token may span several words, so texts containing one bypass the word cache.
        parts = self._recall(texts.filter(pc.invert(has_special))), self._ask(
            texts.filter(has_special), False
        )
        id_lists = pa.concat_arrays(
            [pa.LargeListArray.from_arrays(offsets, ids) for ids, offsets in parts]
        )
        encoded = id_lists.take(pc.sort_indices(pc.sort_indices(has_special)))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _ask(
        self, texts: pa.Array, special_as_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        self._tokenizer.encode_special_tokens = special_as_text
        parts, lengths = [np.empty(0, self.dtype)], []
        for _, batch in slices(texts, 1 << 16):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            parts.append(
                np.fromiter(chain.from_iterable(enc.ids for enc in encoded), self.dtype)
            )
            lengths += map(len, encoded)
        return np.concatenate(parts), lengths_to_offsets(np.array(lengths, np.int64))

    def _recall(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_buffers(texts)
        is_start = _word_starts(data)
        # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
        is_start[offsets[1:] - 1] = False
        is_start[offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = as_binary(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, using the cache where possible."""
        # Build the hash table on the input words, which are fewer than the cached words.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        word_ids = pa.concat_arrays([self._word_ids, self._learn(words.filter(is_new))])
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        if len(self._words) < REMEMBERED_WORDS:
            self._words = pa.concat_arrays([self._words, words.filter(is_new)])[
                :REMEMBERED_WORDS
            ]
            self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, then split the ids per word by token length."""
        data, byte_offsets = utf8_buffers(words)
        is_group_start = ~_word_starts(data)[byte_offsets]
        is_group_start[:-1] |= np.diff(byte_offsets) < 2
        is_group_start[::_WORDS_PER_CALL] = is_group_start[-1] = True
        ids, _ = self._ask(
            as_binary(data, byte_offsets[is_group_start]), special_as_text=True
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None, end_id: int, special_as_text: bool
) -> Callable:
    """Broadcast the tokenizer definition and return a getter for each worker's ``Encoder``.

    The vocabulary file is read once on the driver, so executors do not need a copy of it.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"end_id must be an unsigned 32-bit integer, not {end_id}")
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": read_text(spark, vocabulary or default_vocabulary())}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], end_id, special_as_text)
        return state["encoder"]

    return get_encoder
