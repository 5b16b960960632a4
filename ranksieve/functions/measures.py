"""Aggregate, ratio and checksum expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, md5, sha2, unhex


def total(value: str, where: str = "true") -> Column:
    """Sum a SQL expression over the matching rows, returning 0 instead of null if none match."""
    return expr(f"coalesce(sum({value}) FILTER (WHERE {where}), 0)")


def sum_columns(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def dedup_ratio(
    logical_bytes: str = "logical_bytes", unique_bytes: str = "unique_bytes"
) -> Column:
    """Return logical / unique bytes, rounded half up to two decimals, or null if nothing is stored.

    Integer arithmetic avoids floating-point rounding errors on ties such as 201/200.
    """
    return expr(
        f"((200 * {logical_bytes} + {unique_bytes}) div (2 * nullif({unique_bytes}, 0))) / 100"
    )


def recipe_md5(recipe: str = "recipe") -> Column:
    """Return a recipe's checksum: the MD5 of its comma-separated chunk hashes."""
    return md5(array_join(recipe, ","))


def content_key(content: str | Column) -> Column:
    """Return a 32-byte SHA-256 key for comparing contents. Unlike MD5, it has no known collisions."""
    return unhex(sha2(content, 256))
