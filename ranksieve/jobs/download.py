"""Read-only jobs that download and verify the contents of a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ranksieve.operators.dedup.restore import (
    assemble_runs,
    assign_download_paths,
    plan_runs,
    restore,
)
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import lookup_join
from ranksieve.session import get_shuffle_partitions
from ranksieve.sources.file_trees import write_file_tree
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.stores import load_store
from ranksieve.workspace import materialize, measure, scratch


def write_downloads(
    requests: DataFrame, id_column: str, plan: DataFrame, chunks: DataFrame, output: str
) -> DataFrame:
    """Write the file at each request's ``file_path`` under its ``local_name`` in a new directory.

    ``plan`` is the materialized ``plan_runs`` output for the files. Their bytes go from ``chunks``
    to the writer tasks without being materialized, and almost no unrelated chunks are shuffled.
    Returns each request's id with ``saved_as``, ``n_bytes`` and ``content_md5``.
    """
    targets = materialize(
        assign_download_paths(requests, id_column).select(
            id_column, "file_path", "saved_as"
        )
    )
    # Each small request row expands to a whole file, so repartition before the join fans out.
    repartitioned = targets.repartition(
        get_shuffle_partitions(requests.sparkSession), id_column
    )
    target_plan = lookup_join(repartitioned, plan, "file_path").withColumn(
        "file_path", col("saved_as")
    )
    runs = assemble_runs(
        target_plan.select(plan.columns), prefilter_by_keys(chunks, plan, "chunk_hash")
    )
    written = write_file_tree(runs, output)
    write_stats = written.withColumnRenamed("file_path", "saved_as")
    return targets.drop("file_path").join(write_stats, "saved_as")


def download(requests: DataFrame, store_path: str, output: str) -> DataFrame:
    """Restore the file for each ``download`` request under its ``local_name`` in a new directory.

    Returns one row per ``request_id``, with a ``status`` of ``ok``, ``invalid`` (null path or name),
    ``not_found`` or ``damaged``. Only ``ok`` requests write a file and have ``saved_as``,
    ``n_bytes`` and ``content_md5``. Many requests for the same file do not cause partition skew.
    """
    spark = requests.sparkSession
    require_path_absent(spark, output)
    store = load_store(spark, store_path)
    downloads = requests.filter("verb = 'download'").select(
        "request_id", "file_path", "local_name", "issued_at"
    )
    status_expr = "if(file_path IS NULL OR local_name IS NULL, 'invalid', coalesce(status, 'not_found'))"
    with scratch(spark) as save_result:
        plan = materialize(plan_runs(store.only(downloads)))
        file_status = plan.groupBy("file_path").agg(
            expr("if(bool_or(is_lacking), 'damaged', 'ok') AS status")
        )
        outcomes = lookup_join(
            downloads.distinct(), file_status, "file_path", "left", like=downloads
        )
        outcomes = materialize(outcomes.withColumn("status", expr(status_expr)))

        ok_requests = outcomes.filter("status = 'ok'")
        write_stats = write_downloads(
            ok_requests, "request_id", plan, store.chunks, output
        )
        return save_result(
            outcomes.select("request_id", "status").join(
                write_stats, "request_id", "left"
            )
        )


def verify_contents_match(
    originals: DataFrame,
    restored: DataFrame,
    join_keys: Sequence[str],
    entity_name: str,
) -> DataFrame:
    """Raise ``ValueError`` unless every original ``content`` matches its restored copy.

    Returns the restored rows with ``n_bytes`` and ``content_md5`` in place of the content. Contents
    are compared by SHA-256, which also detects chunks wrongly deduplicated by an MD5 collision.
    """
    expected = originals.selectExpr(*join_keys, "sha2(content, 256) AS want").distinct()
    actual = restored.selectExpr(
        "*",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS content_md5",
        "sha2(content, 256) AS got",
    ).drop("content")
    is_mismatch = "got IS DISTINCT FROM want"
    compared, metrics = measure(
        expected.join(actual, list(join_keys), "left"),
        materialize,
        n_wrong=f"count_if({is_mismatch})",
        example=f"min(if({is_mismatch}, concat_ws('/', {', '.join(join_keys)}), NULL))",
    )
    if metrics["n_wrong"]:
        raise ValueError(
            f"{metrics['n_wrong']} {entity_name}(s) do not restore, such as {metrics['example']!r}"
        )
    return compared.drop("want", "got")


def verify_backup(originals: DataFrame, store_path: str) -> DataFrame:
    """Restore every original file from the saved store, and raise ``ValueError`` on any mismatch.

    Returns ``file_path``, ``n_chunks``, ``n_bytes`` and ``content_md5`` of the restored files.
    """
    readable = originals.filter("content IS NOT NULL")
    store = load_store(originals.sparkSession, store_path)
    return verify_contents_match(
        readable, restore(store.only(originals)), ["file_path"], "file"
    )
