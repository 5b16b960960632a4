"""Structured Streaming file sources that watch a directory for new files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ranksieve.sources.tables import SCHEMAS
from ranksieve.sources.text_files import to_edge_lines


def _build_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    defaults = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    return spark.readStream.options(**{**defaults, **options})


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    return (
        _build_stream_reader(spark, options)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def stream_edge_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream the lines of edge-list text files from ``input_dir``."""
    return to_edge_lines(_build_stream_reader(spark, options).text(input_dir))
