"""Parse and validate edge-list lines of the form ``src dst [extra fields]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, count, expr, lit, substring_index

# Line format: leading and trailing characters up to U+0020 are trimmed, and exactly one space
# separates two signed decimal ids.
TRIM_CHARS = "".join(map(chr, range(0x21)))
ID_PAIR_PATTERN = r"\A[+-]?[0-9]+ [+-]?[0-9]+\z"


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``status``, ``src`` and ``dst`` columns.

    The status is ``ok`` or a rejection reason: ``blank``, ``one_field``, ``not_integer`` or
    ``overflow``. Both ids are null for rejected lines.
    """
    pair_text = substring_index(btrim("line_text", lit(TRIM_CHARS)), " ", 2)
    fields = lines.withColumn("_head", pair_text).withColumns(
        {
            "_is_pair": col("_head").rlike(ID_PAIR_PATTERN),
            "_src": expr("try_cast(substring_index(_head, ' ', 1) AS BIGINT)"),
            "_dst": expr("try_cast(substring_index(_head, ' ', -1) AS BIGINT)"),
        }
    )
    status_expr = """
        CASE WHEN _is_pair THEN if(_src IS NULL OR _dst IS NULL, 'overflow', 'ok')
             WHEN contains(_head, ' ') THEN 'not_integer'
             WHEN _head != '' THEN 'one_field'
             ELSE 'blank' END"""
    # The explode blocks predicate pushdown on status, which would evaluate the parsing again.
    return fields.withColumn(
        "status", expr(f"explode(array({status_expr}))")
    ).selectExpr(
        *lines.columns,
        "status",
        "if(status = 'ok', _src, NULL) AS src",
        "if(status = 'ok', _dst, NULL) AS dst",
    )


def get_valid_edges(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select any extra ``columns``, followed by ``src`` and ``dst``, from the valid lines."""
    return parsed.filter("status = 'ok'").select(*columns, "src", "dst")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their text and a rejection ``reason``."""
    return (
        parsed.filter("status != 'ok'")
        .drop("src", "dst")
        .withColumnRenamed("status", "reason")
    )


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for valid lines, where it is not needed after parsing."""
    return parsed.withColumn("line_text", expr("if(status = 'ok', NULL, line_text)"))


def validate_edge_files(parsed: DataFrame) -> DataFrame:
    """Count total and invalid lines per ``file_name``, accepting files with no invalid lines."""
    return (
        parsed.groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            expr("count_if(status != 'ok') AS n_invalid"),
            expr("min(line_no) FILTER (WHERE status != 'ok') AS first_invalid_line"),
        )
        .withColumn("accepted", expr("n_invalid = 0"))
    )
