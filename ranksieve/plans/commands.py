"""Queries over the full command log of an initially empty store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ranksieve.jobs import command_log, history
from ranksieve.operators.dedup import commands
from ranksieve.sources.tables import read_table
from ranksieve.workspace import new_scratch_path, write_table

RESTORE_TIME = datetime(2024, 3, 20, 12, tzinfo=UTC)


def _read_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_commands")


def upload_chunks_own_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk each upload with its own parameters and quarantine invalid uploads."""
    uploads = _read_command_log(spark, data_dir).filter("verb = 'upload'")
    commands.refused_commands(uploads).write.parquet(
        new_scratch_path(spark, "refused-uploads")
    )
    return commands.upload_chunks(uploads)


def store_command_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log and list the files in the resulting store."""
    store_dir = new_scratch_path(spark, "store")
    command_log.replay(
        _read_command_log(spark, data_dir),
        store_dir,
        new_scratch_path(spark, "downloads"),
    )
    return command_log.stored_versions(spark, store_dir)


def store_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command's outcome and write each downloaded file as of its request time."""
    return command_log.execute_commands(
        _read_command_log(spark, data_dir), new_scratch_path(spark, "downloads")
    )


def store_command_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each download from stored recipes and chunks rather than from the log's payloads."""
    store_dir = new_scratch_path(spark, "store")
    output_dir = new_scratch_path(spark, "downloads")
    return history.serve_downloads(
        _read_command_log(spark, data_dir), store_dir, output_dir
    ).drop("saved_as")


def store_restore_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_TIME
) -> DataFrame:
    """Store every version in the log, then restore all files as of ``moment``."""
    store_dir = new_scratch_path(spark, "store")
    output_dir = new_scratch_path(spark, "restored")
    history.record_history(_read_command_log(spark, data_dir), store_dir)
    return history.restore_as_of(spark, moment, store_dir, output_dir).drop("saved_as")


def store_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage after each upload."""
    return commands.running_report(_read_command_log(spark, data_dir))


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all file versions with their validity intervals."""
    versions = commands.version_history(_read_command_log(spark, data_dir))
    return write_table(versions, new_scratch_path(spark, "versions"))
