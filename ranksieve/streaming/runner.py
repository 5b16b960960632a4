"""An exactly-once ``foreachBatch`` sink for versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ranksieve.sources.versioned import VersionedTables
from ranksieve.workspace import scratch

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_versioned_stream(
    stream: DataFrame,
    root: str,
    open_tables: Callable[[SparkSession, str], VersionedTables],
    apply_batch: Callable[..., object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(tables, batch)`` and commits the tables at ``root``.

    The batch ID is committed with the tables, so replaying a committed batch after a restart is a
    no-op. The query processes all available input and stops, unless ``every`` sets a trigger
    interval such as ``"5 minutes"``. A restarted query resumes from its checkpoint.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        tables = open_tables(batch.sparkSession, root)
        last_committed_id = tables.notes.get("batch_id", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the stream's checkpoint is older than the tables at {root}"
            )
        if batch_id == last_committed_id:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch(tables.spark):
            apply_batch(tables, batch)
        tables.commit(batch_id=batch_id)

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # Late rows are kept, so no watermark bounds the state. Use RocksDB to keep it off the heap unless
    # the user has set a provider. A query copies the session config on start, so unsetting is safe.
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_KEY)
