"""Preprocessing pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. ``sf_dir`` contains the tables ``documents``, ``labels`` and
``benchmark``. No stage truncates long texts, and empty input produces empty output. Extra columns
pass through unchanged, even if their names collide with a column that an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ranksieve.llm.decontamination import mark_leaks
from ranksieve.llm.near_duplicates import drop_near_duplicates
from ranksieve.llm.quality import score_quality
from ranksieve.llm.queries import (
    MIN_QUALITY,
    pack_with_checksums,
    train_quality_model,
    read_corpus_table,
)
from ranksieve.llm.secret_scan import (
    extract_labelled_tokens,
    fit_secret_scanner,
    redact_secrets,
)
from ranksieve.llm.signatures import SimilarityConfig
from ranksieve.workspace import scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in an ``original`` struct to avoid name collisions."""
    return docs.select("text", struct("*").alias("original"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and empty texts.

    Duplicate rows and rows with nulls in other columns are scored on their text as usual. The
    threshold is inclusive, and an input column named ``score`` is preserved.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_quality(_wrap_original_row(docs), model)
    return scored.filter(col("score") >= MIN_QUALITY).select("original.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per exact or near-duplicate group.

    Rows with no words or no id are never treated as duplicates. Input columns named ``kept`` or
    ``component_id`` are preserved.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains benchmark text, including duplicate rows.

    Null and empty texts are kept. Input columns named ``leaks`` or ``contaminated`` are preserved.
    """
    flagged = mark_leaks(
        _wrap_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("original.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` where the text changed.

    No rows are dropped. Null and empty texts, and an input column named ``redacted``, are preserved.
    """
    masked = redact_secrets(
        _wrap_original_row(docs), fit_secret_scanner(extract_labelled_tokens(docs))
    )
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", length)
    row = when(col("text") != col("original.text"), updated).otherwise(col("original"))
    return masked.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into segments and assign each segment a position in a packed sequence.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    Segments of equal length are ordered by id. All other columns are dropped, regardless of name.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch(spark) as save_result:
        return save_result(
            stage(spark, _apply_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory, and deleted once the
    next stage's output has been written.
    """
    return _apply_stages(STAGES, spark, sf_dir)
