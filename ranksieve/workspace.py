"""Storage for intermediate results that must survive executor loss.

Everything is stored in the shared folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ranksieve.sources.filesystem import staging_folder

SaveFn = Callable[[DataFrame], DataFrame]

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ranksieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path in the shared folder that does not exist yet, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/ranksieve-{app_id}/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    # Rows may hold whole files, so check the page size after one row instead of the default 100.
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine_rows(df: DataFrame, folder: str) -> None:
    """Write rejected rows to a per-run partition, so a job can be rerun with the same arguments.

    Reading ``folder`` returns the rows of all runs, with a ``run`` column that sorts by time.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{folder.rstrip('/')}/run={run_id}")


def _write_intermediate(df: DataFrame, folder: str | None) -> DataFrame:
    path = (
        f"{folder}/{uuid.uuid4().hex}"
        if folder
        else new_scratch_path(df.sparkSession, "step")
    )
    return write_table(df, path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for accurate size statistics and column pruning downstream."""
    return _write_intermediate(df, _SCRATCH_FOLDER.get())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[SaveFn]:
    """Scope the tables created by ``materialize`` to this context and delete them on exit.

    Yields a function that saves a result to the parent scope, so that it outlives the context.
    """
    parent_folder = _SCRATCH_FOLDER.get()
    with staging_folder(spark, new_scratch_path(spark, "steps")) as folder:
        token = _SCRATCH_FOLDER.set(folder)
        try:
            yield lambda df: _write_intermediate(df, parent_folder)
        finally:
            _SCRATCH_FOLDER.reset(token)


@contextmanager
def meanwhile(spark: SparkSession, func: Callable[[], Any]) -> Iterator[Future]:
    """Run ``func`` in a background thread and wait for it when the context exits.

    Its Spark jobs inherit the caller's scratch folder and job group. The yielded future holds its
    result or exception.
    """
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(func))


def checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df`` as a reliable checkpoint, which has less startup overhead than ``materialize``."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def measure(
    df: DataFrame, save: SaveFn, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``df`` and evaluate the named SQL aggregates over it in the same pass."""
    observation = Observation()
    metric_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    saved_df = save(df.observe(observation, *metric_cols))
    return saved_df, observation.get
