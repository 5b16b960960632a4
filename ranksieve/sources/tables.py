"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "graph_edges": "src BIGINT, dst BIGINT, weight INT",
    "graph_nodes": (
        "vertex_id BIGINT, site STRING, topic STRING, is_trusted BOOLEAN, is_spam BOOLEAN, "
        "file_path STRING"
    ),
    "edge_changes": (
        "change_id BIGINT, op STRING, src BIGINT, dst BIGINT, weight INT, changed_at TIMESTAMP, "
        "received_at TIMESTAMP"
    ),
    "source_files": "file_path STRING, tenant_id BIGINT, modified_at TIMESTAMP, content BINARY",
    "stored_files": "file_path STRING, tenant_id BIGINT, stored_at TIMESTAMP, recipe ARRAY<STRING>",
    "stored_chunks": "chunk_hash STRING, chunk_size INT, chunk_data BINARY",
    "store_requests": (
        "request_id BIGINT, verb STRING, file_path STRING, local_name STRING, issued_at TIMESTAMP"
    ),
    "store_commands": (
        "command_id BIGINT, tenant_id BIGINT, verb STRING, file_path STRING, min_size INT, "
        "modulus INT, max_size INT, content BINARY, local_name STRING, issued_at TIMESTAMP, "
        "received_at TIMESTAMP"
    ),
    "store_tenants": "tenant_id BIGINT, tenant_name STRING, retention_days INT",
    "image_blocks": "image_id BIGINT, block_no BIGINT, block_data BINARY",
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's ``NAME.parquet``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
