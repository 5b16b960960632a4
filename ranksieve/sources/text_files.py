"""Read and write edge lists and ranks as folders of text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, startswith, when

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def to_edge_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from the output of Spark's text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a text file, or recursively from a folder of text files."""
    return to_edge_lines(spark.read.text(path, recursiveFileLookup=True))


def normalize_line_for_write(column: str = "line_text") -> Column:
    """Normalize a line so that it parses identically after a round trip through a text file.

    Readers split lines on CR and LF, and strip a byte-order mark (BOM) at the start of a file.
    Line breaks are therefore replaced with tabs, which the line format treats as equivalent, and
    a leading BOM is prefixed with a space.
    """
    single_line = regexp_replace(column, r"[\r\n]", "\t")
    padding = when(startswith(column, lit(_BYTE_ORDER_MARK)), " ").otherwise("")
    return concat(padding, single_line).alias(column)


def write_edge_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line_text`` column to a new folder of edge-list files."""
    lines.select(normalize_line_for_write()).write.text(folder)


def write_ranks(ranks: DataFrame, folder: str) -> None:
    """Write ``id`` and ``rank`` as TSV to a new folder, sorted by id within and across files.

    Each task writes one range of ids. Ranks are written with enough precision to round-trip.
    """
    ranks.select("id", "rank").orderBy("id").write.csv(folder, sep="\t")


def read_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the TSV output of ``write_ranks``."""
    return spark.read.csv(
        folder, schema="id BIGINT, rank DOUBLE", sep="\t", mode="FAILFAST"
    )
