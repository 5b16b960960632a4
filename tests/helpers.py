"""Test helpers for building and collecting small DataFrames."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ranksieve.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema or input table name, padding short rows with nulls."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions, or all columns by default, as a sorted list of tuples."""
    return sorted(map(tuple, df.selectExpr(*columns or "*").collect()))


def read_files_by_path(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def md5(data: bytes) -> str:
    """Return the MD5 digest as lowercase hex."""
    return hashlib.md5(data).hexdigest()


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 00:00 UTC on Monday, 4 March 2024."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(hours=hours)
