"""Sample corpora and helpers for the tests. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable
from functools import cache
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\0 nul \x1c\x85 controls\N{NO-BREAK SPACE}and\N{EM SPACE} wide \N{IDEOGRAPHIC SPACE}spaces ",
    "İstanbul ÉCOLE straße \N{KELVIN SIGN} \N{GRINNING FACE}\N{GRINNING FACE} 漢字 テキスト",
    "it's  two\n\n lines\r\nit's  two\n\n lines\r\n<|endoftext|> 123 4,5",
]


def generate_prose(seed: object, n_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = Random(repr(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def to_sliced_array(texts: Iterable[str]) -> pa.Array:
    """Convert texts to an Arrow ``large_string`` array, the format that Spark tasks receive."""
    return pa.array(texts, pa.large_string())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def collect_ordered(df: DataFrame) -> list[Row]:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns whose names collide with those an operator uses."""
    return docs.withColumns(dict.fromkeys(names, expr("map('extra', 1)")))


@cache
def _tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file_name}")


def reference_token_ids(
    text: str | None, eos_id: int, tokenizer_file: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the full text with the tokenizers library and append the EOS token ID."""
    return [
        *_tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode little-endian uint32 token IDs into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()
