"""Helpers that load the input tables in the formats the jobs expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksieve.operators.dedup.store import Store
from ranksieve.sources.stores import create_store_from_parquet
from ranksieve.sources.tables import read_table, table_path
from ranksieve.sources.text_files import write_edge_lines
from ranksieve.workspace import new_scratch_path


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the link graph."""
    return read_table(spark, data_dir, "graph_edges")


def read_graph_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page metadata, renaming the key to ``id`` for joins with ranks."""
    return read_table(spark, data_dir, "graph_nodes").withColumnRenamed(
        "vertex_id", "id"
    )


def export_edge_text(spark: SparkSession, data_dir: str) -> str:
    """Export ``edge_lines`` as text files and return the output directory."""
    output_dir = new_scratch_path(spark, "edge-lists")
    write_edge_lines(read_table(spark, data_dir, "edge_lines"), output_dir)
    return output_dir


def read_source_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the path and content of each source file to upload."""
    return read_table(spark, data_dir, "source_files").select("file_path", "content")


def read_existing_store(spark: SparkSession, data_dir: str) -> Store:
    """Load ``stored_files`` and ``stored_chunks`` as a read-only store."""
    return Store(
        read_table(spark, data_dir, "stored_files"),
        read_table(spark, data_dir, "stored_chunks"),
    )


def create_writable_store(spark: SparkSession, data_dir: str) -> str:
    """Create a writable store initialized from the existing one and return its path."""
    store_path = new_scratch_path(spark, "store")
    files_path = table_path(data_dir, "stored_files")
    chunks_path = table_path(data_dir, "stored_chunks")
    create_store_from_parquet(spark, files_path, chunks_path, store_path)
    return store_path
