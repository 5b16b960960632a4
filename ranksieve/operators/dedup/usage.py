"""Storage usage metrics by file, folder and tenant."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit, unix_micros

from ranksieve.functions.measures import total, sum_columns
from ranksieve.functions.paths import ancestor_folders, parent_folder
from ranksieve.functions.utc import MICROS_PER_DAY, epoch_day
from ranksieve.operators.dedup.store import (
    Store,
    explode_recipes,
    count_references,
    count_stored_references,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize


def _aggregate_with_file_counts(
    metrics: DataFrame, files: DataFrame, owner_col: str
) -> DataFrame:
    """Sum the metrics per owner and add ``n_files``. Owners without metrics get zeros."""
    combined = files.selectExpr(owner_col, "1 AS n_files").unionByName(
        metrics, allowMissingColumns=True
    )
    return combined.groupBy(owner_col).agg(*sum_columns(*combined.columns[1:]))


def compute_owner_usage(
    ref_counts: DataFrame, chunk_sizes: DataFrame, files: DataFrame, owner_col: str
) -> DataFrame:
    """Compute storage usage per owner from a ``ref_count`` for each owner and chunk.

    ``logical_bytes`` counts every reference, while ``distinct_bytes`` counts each chunk once.
    ``exclusive_bytes`` covers chunks that no other owner references. ``billed_bytes`` splits each
    chunk evenly across its references, so it sums to the physical size. ``files`` has one row per
    file and is used to compute ``n_files``.
    """
    chunk_stats = (
        ref_counts.groupBy("chunk_hash")
        .agg(count("*").alias("n_owners"), F.sum("ref_count").alias("all_refs"))
        .join(chunk_sizes, "chunk_hash")
    )
    metrics = lookup_join(
        ref_counts, chunk_stats, "chunk_hash", spread=[owner_col]
    ).selectExpr(
        owner_col,
        "ref_count * chunk_size AS logical_bytes",
        "chunk_size AS distinct_bytes",
        "if(n_owners = 1, chunk_size, 0) AS exclusive_bytes",
        "ref_count * chunk_size / all_refs AS billed_bytes",
    )
    return _aggregate_with_file_counts(metrics, files, owner_col)


def _compute_store_usage(store: Store, owner_col: str) -> DataFrame:
    ref_counts = materialize(count_references(store.parts, owner_col))
    return compute_owner_usage(ref_counts, store.sizes, store.heads, owner_col)


def compute_file_usage(store: Store) -> DataFrame:
    """Compute each file's size, its distinct bytes, and the bytes freed by deleting only it."""
    return _compute_store_usage(store, "file_path").drop("n_files", "billed_bytes")


def compute_object_savings(
    chunks: DataFrame, objects: DataFrame, key: str
) -> DataFrame:
    """Compute total, distinct and exclusive bytes for chunked objects outside a store.

    ``objects`` must contain every value of ``key``.
    """
    chunk_cols = ["chunk_hash", "chunk_size"]
    ref_counts = materialize(
        chunks.groupBy(key, *chunk_cols).agg(count("*").alias("ref_count"))
    )
    usage = compute_owner_usage(
        ref_counts.drop("chunk_size"),
        ref_counts.select(chunk_cols).distinct(),
        objects,
        key,
    )
    return usage.selectExpr(
        key, "logical_bytes AS n_bytes", "distinct_bytes", "exclusive_bytes"
    )


def compute_tenant_chargeback(store: Store, tenants: DataFrame) -> DataFrame:
    """Compute standalone size and share of physical storage per tenant, including null."""
    return (
        _compute_store_usage(store, "tenant_id")
        .join(tenants, "tenant_id", "left")
        .selectExpr(
            "tenant_id",
            "tenant_name",
            "n_files",
            "logical_bytes",
            "distinct_bytes AS standalone_bytes",
            "exclusive_bytes",
            "billed_bytes",
        )
    )


def compute_folder_usage(store: Store) -> DataFrame:
    """Compute recursive file counts and sizes per folder, before and after deduplication."""
    store_with_folders = store.map_files(
        lambda df: df.withColumn("home", parent_folder())
    )
    folder = explode(ancestor_folders("home"))
    # Pre-aggregate references by parent folder so only the sums are exploded to its ancestors.
    metrics = (
        count_stored_references(store_with_folders, "home")
        .withColumn("folder", folder)
        .groupBy("folder", "chunk_hash")
        .agg(
            expr("sum(ref_count * chunk_size) AS logical_bytes"),
            F.max("chunk_size").alias("unique_bytes"),
        )
        .drop("chunk_hash")
    )
    return _aggregate_with_file_counts(
        metrics, store_with_folders.heads.withColumn("folder", folder), "folder"
    )


def compute_tenant_overlap(store: Store) -> DataFrame:
    """Compute shared chunks, shared bytes and combined size for each pair of tenants.

    Chunks are pre-aggregated by the set of tenants that reference them, so pairs are generated once
    per distinct set rather than once per chunk. Set size is bounded by the number of tenants.
    """
    tenant_sets = materialize(
        explode_recipes(store.parts.filter("tenant_id IS NOT NULL"), "tenant_id")
        .groupBy("chunk_hash")
        .agg(expr("sort_array(collect_set(tenant_id)) AS tenants"))
        .join(store.sizes, "chunk_hash")
        .groupBy("tenants")
        .agg(
            count("*").alias("shared_chunks"), F.sum("chunk_size").alias("shared_bytes")
        )
    )
    members = tenant_sets.selectExpr("*", "posexplode(tenants) AS (place, tenant_a)")
    tenant_totals = members.groupBy("tenant_a").agg(
        F.sum("shared_bytes").alias("bytes_a")
    )
    return (
        members.withColumn(
            "tenant_b", expr("explode(slice(tenants, place + 2, size(tenants)))")
        )
        .groupBy("tenant_a", "tenant_b")
        .agg(*sum_columns("shared_chunks", "shared_bytes"))
        .join(tenant_totals, "tenant_a")
        .join(tenant_totals.toDF("tenant_b", "bytes_b"), "tenant_b")
        .selectExpr(
            "tenant_a",
            "tenant_b",
            "shared_chunks",
            "shared_bytes",
            "bytes_a + bytes_b - shared_bytes AS combined_bytes",
        )
    )


def mark_expired(files: DataFrame, tenants: DataFrame, now: datetime) -> DataFrame:
    """Add ``expired``: whether the tenant's retention period ended strictly before ``now``."""
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    retention = tenants.select("tenant_id", "retention_days")
    age_micros = unix_micros(lit(now)) - unix_micros("stored_at")
    is_expired = age_micros > expr(f"decimal(retention_days) * {MICROS_PER_DAY}")
    return lookup_join(
        files, retention, "tenant_id", "left", spread=["file_path"]
    ).select(*files.columns, coalesce(is_expired, lit(False)).alias("expired"))


def build_expiry_report(
    flagged_parts: DataFrame, released_chunks: DataFrame
) -> DataFrame:
    """Report retained and expired file counts, and expired and freed bytes, per tenant.

    ``flagged_parts`` holds a store's recipe parts with their ``expired`` flag.
    """
    expired = flagged_parts.filter("expired")
    byte_counts = lookup_join(
        count_references(expired, "tenant_id"),
        released_chunks,
        "chunk_hash",
        like=explode_recipes(expired),
    ).selectExpr(
        "tenant_id",
        "ref_count * chunk_size AS expired_bytes",
        "if(freed, chunk_size, 0) AS freed_bytes",
    )
    return (
        flagged_parts.filter("first_seq = 0")
        .selectExpr(
            "tenant_id", "int(NOT expired) AS n_kept", "int(expired) AS n_expired"
        )
        .unionByName(byte_counts, allowMissingColumns=True)
        .groupBy("tenant_id")
        .agg(*sum_columns("n_kept", "n_expired", "expired_bytes", "freed_bytes"))
    )


def forecast_growth(store: Store, days_ahead: int) -> DataFrame:
    """Forecast each tenant's deduplicated size by linear regression on its daily size.

    A tenant's size is a sum of step functions, one per chunk, starting on the day the chunk first
    appears. The least-squares fit of a step has a closed form, so daily rows are not needed.
    """
    files = store.parts.withColumn("day", epoch_day("stored_at"))
    first_day, last_day = files.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    n_days = last_day - first_day + 1

    tenant_files = files.filter("tenant_id IS NOT NULL")
    chunk_refs = explode_recipes(tenant_files, "tenant_id", "day")
    first_seen = chunk_refs.groupBy("tenant_id", "chunk_hash").agg(
        expr(f"double(min(day) - ({first_day})) AS days_without")
    )
    increments = lookup_join(first_seen, store.sizes, "chunk_hash", like=chunk_refs)
    mean = f"chunk_size * ({n_days} - days_without) / {n_days}"
    slope = f"{mean} * 6 * days_without / {max(n_days**2 - 1, 1)}"
    return (
        increments.unionByName(
            tenant_files.select("tenant_id"), allowMissingColumns=True
        )
        .groupBy("tenant_id")
        .agg(
            total("chunk_size").alias("current_bytes"),
            total(slope).alias("bytes_per_day"),
            (total(mean) + total(slope) * ((n_days - 1) / 2 + days_ahead)).alias(
                "forecast_bytes"
            ),
        )
    )
