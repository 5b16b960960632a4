"""Queries that apply the corpus operators to a directory of tables.

Each query takes ``(spark, data_dir)``, processes the full table with production settings and
returns scalar columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ranksieve.llm.decontamination import mark_leaks
from ranksieve.llm.language_id import fit_language_model, predict_languages
from ranksieve.llm.lexical_index import BM25Params, build_index
from ranksieve.llm.lexical_search import search_index
from ranksieve.llm.license_scan import scan_licenses
from ranksieve.llm.near_duplicates import cluster_near_duplicates
from ranksieve.llm.packing import pack_documents
from ranksieve.llm.periodic_runs import find_runs
from ranksieve.llm.quality import QualityModel, fit_quality, score_quality
from ranksieve.llm.repetition import check_repetition
from ranksieve.llm.secret_scan import (
    BASE_KINDS,
    extract_labelled_tokens,
    fit_secret_scanner,
    scan_secrets,
)
from ranksieve.llm.signatures import SimilarityConfig
from ranksieve.llm.simhash import SimHashConfig, cluster_by_simhash
from ranksieve.llm.token_files import read_token_files, write_token_files
from ranksieve.llm.url_filter import UrlRule, classify_urls
from ranksieve.sources.tables import table_path
from ranksieve.workspace import new_scratch_path

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on 80% of the documents, using those labelled good as positives."""
    return fit_quality(docs.filter(~_in_fold(5, 0)), labels.filter("quality = 1"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and add a CRC32 checksum to each piece."""
    return pack_documents(docs, end_id=1, capacity=2048).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Summarize the output of ``find_runs`` for each document.

    Returns the run with the most repetitions, plus digests of all runs and of the collapsed text.
    Ties are broken in favour of the first run.
    """
    best_run_expr = "if(run.length * best.period > best.length * run.period, run, best)"
    serialized_runs_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    normalized_text_expr = (
        r"regexp_replace(coalesce(collapsed, ''), r'\s{2,}|[\x09-\x0D]', ' ')"
    )
    return docs_with_runs.selectExpr(
        "doc_id",
        "runs",
        "collapsed",
        f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_expr}) AS top",
    ).selectExpr(
        *("doc_id", "bigint(size(runs)) AS n_runs", "top.*"),
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({serialized_runs_expr}, ''), 256) AS runs_sha256",
        f"sha2(trim({normalized_text_expr}), 256) AS collapsed_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, inferring a verdict when none matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(leaks.item_id, ',') AS item_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(percent=85))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, fit_secret_scanner(extract_labelled_tokens(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return check_repetition(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeated_share", "longest_repeat"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    return predict_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, end_id=0
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, at a Hamming distance of up to 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_by_simhash(
        docs, SimHashConfig(shingle_words=4, max_distance=4, seed=42)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the word sequences that repeat at least four times in a row in each document."""
    return summarize_runs(find_runs(read_corpus_table(spark, data_dir, "documents")))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top 50 BM25 matches for each benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    bm25_params = BM25Params(saturation_tenths=20, length_percent=50)
    return search_index(
        build_index(docs, new_scratch_path(spark, "index"), bm25_params),
        benchmark,
        k=50,
    )
