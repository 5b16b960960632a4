"""Queries that report storage usage and chunk sharing between files."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ranksieve.operators.dedup import grouping, similarity, usage
from ranksieve.operators.dedup.store import report
from ranksieve.plans.inputs import read_existing_store
from ranksieve.sources.tables import read_table

NEAR_COPY = Fraction(7, 10)


def store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's file, chunk and byte counts and its deduplication ratio."""
    return report(read_existing_store(spark, data_dir))


def store_file_exclusive_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's exclusive bytes: the space reclaimed by deleting only that file."""
    return usage.compute_file_usage(read_existing_store(spark, data_dir))


def store_folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk usage per folder, before and after deduplication."""
    return usage.compute_folder_usage(read_existing_store(spark, data_dir))


def store_tenant_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the store's physical size to tenants according to their use of each chunk."""
    tenants = read_table(spark, data_dir, "store_tenants")
    return usage.compute_tenant_chargeback(
        read_existing_store(spark, data_dir), tenants
    )


def store_tenant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage shared by each pair of tenants, which separating them would duplicate."""
    return usage.compute_tenant_overlap(read_existing_store(spark, data_dir))


def store_growth_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 90
) -> DataFrame:
    """Report each tenant's deduplicated size, daily growth and projected size."""
    return usage.forecast_growth(read_existing_store(spark, data_dir), days_ahead)


def store_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate files and map each to the original in its group."""
    return similarity.find_duplicate_files(read_existing_store(spark, data_dir))


def store_similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate file pairs that share at least 70% of their chunks."""
    return similarity.find_similar_files(
        read_existing_store(spark, data_dir), NEAR_COPY
    )


def store_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of files that can be migrated without duplicating any chunk."""
    return grouping.find_sharing_groups(read_existing_store(spark, data_dir))


def store_split_plan(
    spark: SparkSession, data_dir: str, n_stores: int = 8
) -> DataFrame:
    """Assign each file to one of ``n_stores`` balanced stores, keeping chunk overlap low."""
    return grouping.plan_store_split(read_existing_store(spark, data_dir), n_stores)
