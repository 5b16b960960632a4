"""Validation and evaluation of a log of upload, download and delete commands.

Commands count once per ``command_id`` and apply in order of ``issued_at``, then ``command_id``. The
log is never replayed sequentially: each result is derived from adjacent commands on the same path
or from running sums, and both are computed in parallel even for a single hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from ranksieve.functions.measures import content_key, dedup_ratio, sum_columns
from ranksieve.operators.dedup.chunking import CHUNKING_PARAMS, PER_ROW_CHUNKING, chunk
from ranksieve.operators.ordering import ordered_scan
from ranksieve.workspace import materialize

ORDER = ["issued_at", "command_id"]

_REJECTION_REASON_SQL = """
    CASE WHEN (verb IN ('upload', 'download', 'delete')) IS NOT TRUE THEN 'unknown_verb'
         WHEN file_path IS NULL THEN 'no_file_path'
         WHEN verb = 'download' AND local_name IS NULL THEN 'no_local_name'
         WHEN verb != 'upload' THEN NULL
         WHEN content IS NULL THEN 'no_content'
         WHEN min_size IS NULL OR modulus IS NULL OR max_size IS NULL THEN 'missing_parameter'
         WHEN least(min_size, modulus, max_size) <= 0 THEN 'parameter_not_positive'
         WHEN (min_size | modulus | max_size) & 1 = 1 THEN 'odd_parameter'
         WHEN max_size < min_size THEN 'max_size_below_min_size' END"""


def refused_commands(commands: DataFrame) -> DataFrame:
    """Return distinct commands with an invalid verb or arguments, with the rejection ``reason``."""
    return (
        commands.selectExpr(
            "command_id",
            "verb",
            "file_path",
            *CHUNKING_PARAMS,
            f"{_REJECTION_REASON_SQL} AS reason",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def valid_commands(commands: DataFrame, *verbs: str) -> DataFrame:
    """Return valid commands with one of the given verbs, including duplicate deliveries."""
    return commands.filter(col("verb").isin(*verbs)).filter(
        f"{_REJECTION_REASON_SQL} IS NULL"
    )


def upload_chunks(commands: DataFrame) -> DataFrame:
    """Chunk each valid upload with its own parameters and return the chunk metadata.

    Duplicate deliveries are dropped after chunking to avoid shuffling the content.
    """
    uploads = valid_commands(commands, "upload").select(
        "command_id", *CHUNKING_PARAMS, "content"
    )
    chunks = chunk(uploads, PER_ROW_CHUNKING)
    return chunks.select(
        "command_id", "seq", "byte_offset", "chunk_size", "chunk_hash"
    ).distinct()


def last_commands(changes: DataFrame) -> DataFrame:
    """Return ``issued_at``, ``command_id`` and ``verb`` of the latest row per ``file_path``."""
    latest = F.max(struct(*ORDER, "verb")).alias("last")
    return changes.groupBy("file_path").agg(latest).select("file_path", "last.*")


def command_outcomes(commands: DataFrame) -> DataFrame:
    """Return the outcome of every command, assuming an initially empty store.

    ``version_id`` is the upload that was replaced, deleted or downloaded, and ``content_md5`` the
    checksum of a download. ``local_name`` and ``issued_at`` are retained for exporting downloads.
    """
    log = materialize(
        commands.selectExpr(
            *ORDER,
            "verb",
            "file_path",
            "local_name",
            "md5(content) AS content_md5",
            f"{_REJECTION_REASON_SQL} IS NULL AS is_valid",
        ).distinct()
    )
    change = "if(verb != 'download', struct(verb, command_id, content_md5), NULL)"
    status = """
        CASE WHEN verb = 'upload' THEN if(stored IS NULL, 'added', 'replaced')
             WHEN stored IS NULL THEN 'not_found'
             ELSE if(verb = 'delete', 'deleted', 'downloaded') END"""
    outcomes = (
        ordered_scan(
            log.filter("is_valid"), ["file_path"], ORDER, previous={"change": change}
        )
        .withColumn("stored", expr("if(change.verb = 'upload', change, NULL)"))
        .selectExpr(
            "command_id",
            f"{status} AS status",
            "stored.command_id AS version_id",
            "if(verb = 'download', stored.content_md5, NULL) AS content_md5",
            "local_name",
            "issued_at",
        )
    )
    rejected = log.filter("NOT is_valid").selectExpr(
        "command_id", "'invalid' AS status"
    )
    return outcomes.unionByName(rejected, allowMissingColumns=True)


def version_history(commands: DataFrame) -> DataFrame:
    """Return each valid upload's per-path version number, validity interval and ending verb."""
    changes = valid_commands(commands, "upload", "delete").select(
        *ORDER,
        "verb",
        "file_path",
        when(expr("verb = 'upload'"), content_key("content")).alias("content_key"),
    )
    history = ordered_scan(
        materialize(changes.distinct()),
        ["file_path"],
        ORDER,
        running={"version_no": "int(verb = 'upload')"},
        previous={"earlier": "struct(content_key)"},
        following={"later": "struct(issued_at, verb)"},
    )
    return history.filter("verb = 'upload'").selectExpr(
        "command_id",
        "file_path",
        "version_no",
        "issued_at AS valid_from",
        "later.issued_at AS valid_to",
        "later.verb AS ended_by",
        "content_key <=> earlier.content_key AS unchanged",
    )


def version_spans(commands: DataFrame) -> DataFrame:
    """Return the log positions where each valid upload ``starts`` and ``ends`` (null if current)."""
    changes = valid_commands(commands, "upload", "delete").select(
        "file_path", "verb", struct(*ORDER).alias("starts")
    )
    changes = materialize(changes.distinct())
    return (
        ordered_scan(changes, ["file_path"], ["starts"], following={"ends": "starts"})
        .filter("verb = 'upload'")
        .select("file_path", "starts.command_id", "starts", "ends")
    )


def resolve_requested_versions(requests: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the path's ``version_id`` as of each request, if any. Requests must be distinct."""
    upload = "struct(command_id, ends) AS upload"
    uploads = spans.selectExpr("file_path", "starts AS moment", upload)
    events = requests.withColumn("moment", struct(*ORDER))
    events = events.unionByName(uploads, allowMissingColumns=True)
    version = "if(latest.ends < moment, NULL, latest.command_id) AS version_id"
    return (
        ordered_scan(events, ["file_path"], ["moment"], previous={"latest": "upload"})
        .filter("upload IS NULL")
        .selectExpr(*requests.columns, version)
    )


def _steps(spans: DataFrame, amount: str) -> DataFrame:
    """Unpivot spans into ``(moment, step)`` deltas: ``+amount`` at start, ``-amount`` at end."""
    unpivot_sql = f"stack(2, starts, {amount}, ends, -{amount}) AS (moment, step)"
    return spans.selectExpr("*", unpivot_sql).filter("moment IS NOT NULL")


def running_report(commands: DataFrame) -> DataFrame:
    """Return the store's metrics immediately after each valid upload.

    A version adds its file and chunks on upload and removes them at the next change to its path.
    A running reference count per chunk shows when the chunk is added to or removed from the store,
    and one running sum over the whole log then produces every report.
    """
    versions = materialize(version_spans(commands).drop("file_path"))
    ref_counts = (
        upload_chunks(commands)
        .groupBy("command_id", "chunk_hash", "chunk_size")
        .count()
    )
    ref_deltas = materialize(
        _steps(ref_counts.join(versions, "command_id"), "count")
        .groupBy("chunk_hash", "chunk_size", "moment")
        .agg(*sum_columns("step"))
        .filter("step != 0")
    )
    running_refs = ordered_scan(
        ref_deltas, ["chunk_hash"], ["moment"], running={"refs": "step"}
    )
    unique_delta = "(int(refs > 0) - int(refs - step > 0))"
    volume_deltas = running_refs.selectExpr(
        "moment",
        "step AS logical_chunks",
        f"{unique_delta} AS unique_chunks",
        "step * chunk_size AS logical_bytes",
        f"{unique_delta} * chunk_size AS unique_bytes",
    )

    metrics = ["n_files", *volume_deltas.columns[1:]]
    log_deltas = materialize(
        _steps(versions, "1")
        .selectExpr("moment", "step AS n_files")
        .unionByName(volume_deltas, allowMissingColumns=True)
        .groupBy("moment")
        .agg(
            expr("max(n_files) > 0 AS is_upload"),
            *(F.sum(metric).alias(f"{metric}_step") for metric in metrics),
        )
    )
    reports = ordered_scan(
        log_deltas, [], ["moment"], running={m: f"{m}_step" for m in metrics}
    )
    return reports.filter("is_upload").select(
        "moment.command_id", *metrics, dedup_ratio().alias("dedup_ratio")
    )
