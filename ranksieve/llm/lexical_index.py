"""An inverted index with documents grouped by their length normaliser.

BM25 scores (Robertson and Zaragoza, 2009) use integer arithmetic, so they do not depend on
summation order. A term's score depends on a document only through the term frequency and the
document's *normaliser*, an integer that grows with its length. Documents with the same normaliser
form a *stratum*, within which postings with the same term frequency have the same impact.

The index is a Parquet table of *shards*. Each is built from a bounded batch of documents within an
input partition, so indexing needs no shuffle. A shard numbers its documents by stratum and contains:

* one row per term, with ``docs`` and ``tfs`` sorted by stratum, then by descending term frequency;
* a directory row, keyed by the empty term, with each document's id and normaliser.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract_all, translate

from ranksieve.llm.texts import (
    annotate,
    is_any_of,
    reduce_segments,
    slices,
    split_words,
    to_valid_text,
    utf8_buffers,
)
from ranksieve.sources import filesystem

SHARD_BYTES = 8 << 20

DIRECTORY_TERM = ""

_SHARD_SCHEMA = (
    "shard BIGINT, term STRING, df INT, docs ARRAY<INT>, tfs ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, normalisers ARRAY<BIGINT>"
)

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``k1`` in tenths and ``b`` as a percentage."""

    saturation_tenths: int = 20
    length_percent: int = 50

    def __post_init__(self):
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "need saturation_tenths >= 0 and 0 <= length_percent <= 100"
            )

    def normaliser(self, length: int, n_docs: int, n_terms: int) -> int:
        """Return the length normaliser, which is about 100 for a document of average length."""
        return (
            100 - self.length_percent + self.length_percent * length * n_docs // n_terms
        )

    def impacts(self, tfs: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Return the impact of each term frequency, in millionths of the term's weight."""
        tfs = tfs.astype(np.int64)
        return (
            1_000_000_000 * tfs // (1000 * tfs + self.saturation_tenths * normalisers)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Index shards, the number of documents with at least one term, and the total token count."""

    shards: DataFrame
    n_docs: int
    n_terms: int
    scoring: BM25Params


def tokenize_terms(column: str) -> Column:
    """Tokenize a text column into an ordered array of terms, using the same rules as the index."""
    lowered = translate(
        to_valid_text(column), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return regexp_extract_all(lowered, lit(_TERM_PATTERN), 0)


def _count_terms(texts: pa.Array) -> dict:
    data, offsets = utf8_buffers(texts)
    is_separator = is_any_of(data, _SEPARATORS)
    follows_separator = np.append(True, is_separator)
    follows_separator[offsets] = True
    return {
        "length": reduce_segments(
            np.add, follows_separator[:-1] & ~is_separator, offsets
        )
    }


def _build_shard(
    shard_id: int, doc_ids: pa.Array, texts: pa.Array, normaliser: partial
) -> Iterator[pa.RecordBatch]:
    """Yield the directory row and the term rows for one shard of documents."""
    words = split_words(pc.ascii_lower(texts), _SEPARATORS)
    n_docs = len(doc_ids)
    lengths = np.diff(words.borders)
    n_terms = len(words.vocabulary)
    if not n_terms:
        return
    normalisers = np.fromiter(map(normaliser, lengths.tolist()), np.int64)
    by_stratum = np.argsort(normalisers, kind="stable")
    normalisers = normalisers[by_stratum]

    occurrences = words.ids.astype(np.int64) * n_docs + np.argsort(by_stratum).repeat(
        lengths
    )
    postings, tfs = np.unique(occurrences, return_counts=True)
    terms, docs = np.divmod(postings, n_docs)
    list_ids = np.cumsum(
        (np.diff(terms, prepend=0) | np.diff(normalisers[docs], prepend=0)) != 0
    )
    order = np.argsort(list_ids * (tfs.max() + 1) - tfs, kind="stable")
    offsets = terms.searchsorted(np.arange(n_terms + 1)).astype(np.int32)

    def to_batch(
        vocab: pa.Array, term_offsets: np.ndarray, doc_offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "shard": np.full(len(vocab), shard_id),
            "term": vocab,
            "df": np.diff(term_offsets),
            "docs": pa.ListArray.from_arrays(term_offsets, docs),
            "tfs": pa.ListArray.from_arrays(term_offsets, tfs),
            "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids.take(by_stratum)),
            "normalisers": pa.ListArray.from_arrays(doc_offsets, normalisers),
        }
        return pa.record_batch(columns)

    docs, tfs = docs[order].astype(np.int32), tfs[order].astype(np.int32)
    yield to_batch(
        pa.array([DIRECTORY_TERM]),
        np.zeros(2, np.int32),
        np.array([0, n_docs], np.int32),
    )
    yield to_batch(words.vocabulary.cast(pa.string()), offsets, np.zeros_like(offsets))


def _build_shards(
    normaliser: partial, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows, texts in slices(batch["text"], shard_bytes):
            yield from _build_shard(
                next(shard_ids), batch["doc_id"][rows], texts, normaliser
            )


def build_index(
    docs: DataFrame,
    folder: str,
    scoring: BM25Params = BM25Params(),
    *,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LexicalIndex:
    """Build an inverted index of all terms in a new folder. Scans the documents twice.

    Only A-Z are lowercased. Rows with a null id, or with null or empty text, do not count as
    documents. Duplicate rows are indexed as separate documents. Texts are indexed in full, using
    memory of about 25 times the larger of the text size and ``shard_bytes``. Shard size does not
    affect scores. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    filesystem.require_path_absent(spark, folder)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), to_valid_text(text_col).alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    lengths = annotate(texts, "text", _count_terms, "length BIGINT")
    corpus_stats = lengths.selectExpr(
        "count_if(length > 0) AS n_docs", "coalesce(sum(length), 0) AS n_terms"
    ).first()

    normaliser = partial(scoring.normaliser, **corpus_stats.asDict())
    shards = texts.mapInArrow(
        partial(_build_shards, normaliser, shard_bytes), _SHARD_SCHEMA
    )
    shards.write.parquet(f"{folder}/shards")
    metadata = json.dumps({**corpus_stats.asDict(), "scoring": asdict(scoring)})
    filesystem.write_text_atomically(spark, f"{folder}/index.json", metadata)
    return load_index(spark, folder)


def load_index(spark: SparkSession, folder: str) -> LexicalIndex:
    """Load an index. Its metadata is written last, so an incomplete index is treated as missing."""
    if not filesystem.exists(spark, f"{folder}/index.json"):
        raise FileNotFoundError(f"there is no finished index at {folder}")
    metadata = json.loads(filesystem.read_text(spark, f"{folder}/index.json"))
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    return LexicalIndex(
        shards, scoring=BM25Params(**metadata.pop("scoring")), **metadata
    )
