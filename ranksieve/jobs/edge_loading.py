"""Jobs that ingest raw edge lists and change logs into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ranksieve.operators.graph.adjacency import adjacency
from ranksieve.operators.graph.changes import merge_changes, get_rejected_changes
from ranksieve.operators.graph.edge_lines import (
    get_valid_edges,
    validate_edge_files,
    parse_edge_lines,
    get_rejected_lines,
    clear_valid_line_text,
)
from ranksieve.operators.skew import lookup_join
from ranksieve.sources.filesystem import require_path_absent
from ranksieve.sources.text_files import read_edge_lines
from ranksieve.sources.versioned import VersionedTables
from ranksieve.workspace import (
    materialize,
    measure,
    scratch,
    quarantine_rows,
    write_table,
)

ADJACENCY_SCHEMAS = {
    "adjacency": "id BIGINT, out_degree BIGINT, part_no BIGINT, neighbours ARRAY<BIGINT>"
}


def read_edges(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read ``src`` and ``dst`` from edge-list text files, parsing each line only once.

    Invalid lines are written to ``quarantine_path`` if it is set, and raise ``ValueError`` otherwise.
    """
    parsed, metrics = measure(
        clear_valid_line_text(parse_edge_lines(read_edge_lines(spark, path))),
        materialize,
        n_invalid="count_if(status != 'ok')",
    )
    if quarantine_path:
        quarantine_rows(get_rejected_lines(parsed), quarantine_path)
    elif metrics["n_invalid"]:
        example = get_rejected_lines(parsed).first()
        raise ValueError(
            f"{metrics['n_invalid']} invalid edge line(s), such as {example.line_text!r} "
            f"({example.reason}) in {example.file_name}"
        )
    return get_valid_edges(parsed)


def build_adjacency(
    spark: SparkSession,
    input_path: str,
    output: str,
    quarantine_path: str | None = None,
) -> int:
    """Write the adjacency lists and vertex count to a new directory, and return the count."""
    require_path_absent(spark, output)
    tables = VersionedTables(spark, output, ADJACENCY_SCHEMAS)
    with scratch(spark):
        _, metrics = measure(
            adjacency(read_edges(spark, input_path, quarantine_path)),
            lambda df: tables.append("adjacency", df),
            n_vertices="count_if(part_no = 0)",
        )
    tables.commit(n_vertices=metrics["n_vertices"])
    return metrics["n_vertices"]


def load_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Load the adjacency table written by ``build_adjacency``."""
    return VersionedTables(spark, folder, ADJACENCY_SCHEMAS).read("adjacency")


def ingest_edge_lines(
    lines: DataFrame, edges_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as edges and quarantine invalid lines.

    Returns ``file_name``, ``line_no``, ``status``, ``src`` and ``dst`` for every line, as written.
    """
    parsed = materialize(clear_valid_line_text(parse_edge_lines(lines)))
    edges = write_table(get_valid_edges(parsed, "file_name", "line_no"), edges_path)
    rejected = write_table(get_rejected_lines(parsed), quarantine_path)
    return edges.selectExpr(
        "file_name", "line_no", "'ok' AS status", "src", "dst"
    ).unionByName(
        rejected.selectExpr("file_name", "line_no", "reason AS status"),
        allowMissingColumns=True,
    )


def ingest_valid_files(lines: DataFrame, edges_path: str) -> DataFrame:
    """Write edges only from files with no invalid lines, and return a report on every file."""
    parsed = materialize(clear_valid_line_text(parse_edge_lines(lines)))
    validation_results = materialize(validate_edge_files(parsed))
    rejected = validation_results.filter("NOT accepted").select("file_name")
    edges = get_valid_edges(parsed, "file_name", "line_no")
    written = write_table(
        lookup_join(edges, rejected, "file_name", "left_anti"), edges_path
    )
    loaded_counts = written.groupBy("file_name").agg(count("*").alias("n_loaded"))
    return validation_results.join(loaded_counts, "file_name", "left").fillna(
        {"n_loaded": 0}
    )


def merge_change_log(
    pairs: DataFrame, changes: DataFrame, output: str, quarantine_path: str
) -> DataFrame:
    """Write an ``aggregate_edges_by_pair`` table with changes merged in; quarantine invalid ones."""
    require_path_absent(pairs.sparkSession, output)
    quarantine_rows(get_rejected_changes(changes), quarantine_path)
    return write_table(merge_changes(pairs, changes), output)
