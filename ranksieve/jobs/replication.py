"""Jobs that replicate a store in monthly increments."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranksieve.functions.measures import sum_columns
from ranksieve.functions.utc import utc_month
from ranksieve.operators.dedup.store import (
    Store,
    explode_recipes,
    count_stored_references,
)
from ranksieve.sources import filesystem
from ranksieve.sources.stores import STORE_SCHEMAS

MONTHS_PER_PASS = 24


def _validate_resumable(
    files: DataFrame, replica: Store, last_exported_month: date
) -> None:
    """Raise ``ValueError`` if a file up to ``last_exported_month`` is missing or differs in the replica."""
    join_keys = ["month_start", "file_path", "first_seq", "recipe"]
    expected_files = files.filter(col("month_start") <= last_exported_month)
    if (
        mismatch := expected_files.join(replica.parts, join_keys, "left_anti")
        .select(join_keys[:2])
        .first()
    ):
        raise ValueError(
            f"the month of {mismatch.month_start} has changed since it was exported, as in "
            f"{mismatch.file_path!r}; export to a new folder"
        )


def export_months(
    store: Store, output: str, months_per_pass: int = MONTHS_PER_PASS
) -> None:
    """Write one partition per UTC month with its ``files`` and the ``chunks`` not yet replicated.

    A partition is renamed into place only when complete, and is never rewritten, so a rerun
    resumes an interrupted export or appends later months. Raises ``ValueError`` if a file was
    added or changed in an exported month; deleted files remain in the replica.
    Each pass scans the chunks once; with fewer months per pass, an interruption loses less work.
    """
    spark = store.chunks.sparkSession
    files = store.parts.withColumn("month_start", utc_month("stored_at"))
    partition_values = [
        name.partition("month_start=")[2]
        for name in filesystem.list_names(spark, output)
    ]
    exported_months = sorted(map(date.fromisoformat, filter(None, partition_values)))
    first_references = (
        explode_recipes(
            files.filter(~col("month_start").isin(exported_months)), "month_start"
        )
        .groupBy("chunk_hash")
        .agg(F.min("month_start").alias("month_start"))
    )
    if exported_months:
        replica = load_replica(spark, output)
        _validate_resumable(files, replica, exported_months[-1])
        first_references = first_references.join(
            replica.sizes, "chunk_hash", "left_anti"
        )

    months = {month for (month,) in files.select("month_start").distinct().collect()}
    pending_months = sorted(months.difference(exported_months))
    new_chunks = store.chunks.join(first_references, "chunk_hash")
    export_df = files.withColumn("kind", lit("files")).unionByName(
        new_chunks.withColumn("kind", lit("chunks")), allowMissingColumns=True
    )
    if not filesystem.exists(spark, output):
        filesystem.create_new_folder(spark, output)
    for month_batch in batched(pending_months, months_per_pass):
        with filesystem.staging_folder(spark, beside=output) as staging:
            increments = export_df.filter(col("month_start").isin(*month_batch))
            increments.write.partitionBy("month_start", "kind").parquet(
                f"{staging}/months"
            )
            for name in (f"month_start={month}" for month in month_batch):
                filesystem.rename(spark, f"{staging}/months/{name}", f"{output}/{name}")


def load_replica(spark: SparkSession, folder: str) -> Store:
    """Load the exported months as one store. Both tables also have a ``month_start`` column."""
    schema = f"{STORE_SCHEMAS['recipe_tails']}, {STORE_SCHEMAS['chunks']}"
    df = spark.read.schema(f"{schema}, month_start DATE, kind STRING").parquet(folder)
    chunk_columns = ["chunk_hash", "chunk_size", "chunk_data"]
    return Store.from_parts(
        df.filter("kind = 'files'")
        .drop("kind", *chunk_columns)
        .fillna({"first_seq": 0}),
        df.filter("kind = 'chunks'").select(*chunk_columns, "month_start"),
    )


def replica_report(replica: Store) -> DataFrame:
    """Return monthly file and exported chunk totals, with the cumulative replica size."""
    metric_columns = ["n_files", "logical_bytes", "shipped_chunks", "shipped_bytes"]
    ref_counts = count_stored_references(replica, "month_start")
    monthly_totals = (
        replica.heads.selectExpr("month_start", "1", "0", "0", "0")
        .toDF("month_start", *metric_columns)
        .union(
            ref_counts.selectExpr(
                "month_start", "0", "ref_count * chunk_size", "0", "0"
            )
        )
        .union(replica.chunks.selectExpr("month_start", "0", "0", "1", "chunk_size"))
        .groupBy("month_start")
        .agg(*sum_columns(*metric_columns))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    return monthly_totals.withColumn(
        "replica_bytes", F.sum("shipped_bytes").over(Window.orderBy("month_start"))
    )
