"""Versioned Parquet tables with atomic, manifest-based commits.

Every write goes to a new folder. A *version* is a small JSON manifest that lists the folders of
each table, and changes become visible to readers only when it is committed. A job that fails
before committing leaves the previous version intact. Data is never modified in place or deleted,
so a DataFrame read from any version stays valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from ranksieve.sources import filesystem
from ranksieve.sources.rewriting import (
    PARTITION,
    compute_num_partitions,
    rewrite_without,
)


def repartition_by_size(df: DataFrame, n_bytes: int, *key_cols: str) -> DataFrame:
    """Hash-partition ``n_bytes`` of data by ``key_cols``, with one output partition per task."""
    n_partitions = compute_num_partitions(n_bytes)
    return df.repartition(n_partitions, *key_cols).withColumn(
        PARTITION, pmod(F.hash(*key_cols), lit(n_partitions))
    )


class VersionedTables:
    """The latest version of the tables under ``root``, plus any uncommitted changes.

    ``schemas`` maps table names to schemas. If no version exists, all tables are empty. ``notes``
    holds small JSON metadata values that are committed with the tables, such as job progress.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._schemas = schemas
        self._folders: dict[str, list[str]] = {}
        self._listed: dict[tuple[str, ...], DataFrame] = {}

        names = filesystem.list_names(spark, f"{self.root}/_versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if versions:
            self.version = max(versions)
            manifest = json.loads(
                filesystem.read_text(spark, self._version_path(self.version))
            )
            self._folders = manifest["folders"]
            self.notes = manifest["notes"]
        self._published = self._listing(self._folders) if versions else None

    def has(self, table: str) -> bool:
        """Return whether the table has any data folders."""
        return bool(self._folders.get(table))

    def read(self, table: str) -> DataFrame:
        """Read the table, including uncommitted changes."""
        return self._read(table, self._folders.get(table, []))

    def read_partitions(self, table: str, values: Sequence[int | date]) -> DataFrame:
        """Read the partitions for ``values``, plus any unpartitioned data."""
        suffixes = tuple(f"/{PARTITION}={value}" for value in values)
        folders = self._folders.get(table, [])
        selected_folders = [
            f for f in folders if f.endswith(suffixes) or f"/{PARTITION}=" not in f
        ]
        return self._read(table, selected_folders)

    def matching(self, table: str, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys``. For a small key set it is scanned but not shuffled."""
        return self.read(table).join(keys.distinct(), keys.columns, "left_semi")

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return a DataFrame backed by the written files."""
        folder = f"{table}/{uuid.uuid4().hex}"
        if PARTITION in df.columns:
            df.write.partitionBy(PARTITION).parquet(f"{self.root}/{folder}")
            names = filesystem.list_names(self.spark, f"{self.root}/{folder}")
            new_folders = [
                f"{folder}/{name}" for name in names if name.startswith(PARTITION)
            ]
        else:
            df.write.parquet(f"{self.root}/{folder}")
            new_folders = [folder]
        self._folders.setdefault(table, []).extend(new_folders)
        return self._read(table, new_folders)

    def clear(self, table: str) -> None:
        """Truncate a table by omitting its folders from the next version."""
        self._folders[table] = []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame backed by the written files."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        values: Sequence[int | date],
    ) -> None:
        """Overwrite only the given partitions of a table partitioned by ``partition_col``."""
        suffixes = tuple(f"/{PARTITION}={value}" for value in values)
        self._folders[table] = [
            f for f in self._folders.get(table, []) if not f.endswith(suffixes)
        ]
        self.append(table, df.withColumn(PARTITION, col(partition_col)))

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data with a table in place, without copying it."""
        self._folders.setdefault(table, []).append(
            filesystem.qualify_path(self.spark, path)
        )

    def exclude(self, table: str, keys: DataFrame, min_share: float = 0.0) -> None:
        """Delete rows matching ``keys`` from files whose match ratio is at least ``min_share``."""
        self.rewrite(table, partial(rewrite_without, keys=keys, min_share=min_share))

    def rewrite(self, table: str, rewriter: Callable[..., set[str]]) -> int:
        """Apply a function from ``rewriting`` to a table; return the number of files replaced."""
        if not self.has(table):
            return 0
        read = partial(self._read, table)
        root = f"{filesystem.qualify_path(self.spark, self.root)}/"
        replaced_files = rewriter(
            self.read(table), read=read, write=partial(self.append, table)
        )
        ancestors = {
            file.rsplit("/", n)[0]
            for file in replaced_files
            for n in range(file.count("/"))
        }
        affected_folders = {
            f for f in self._folders[table] if f in ancestors or root + f in ancestors
        }
        # A partition is a single file, but an attached folder may contain other files to retain.
        retained_files = (
            set(map(filesystem.from_url, read([*affected_folders]).inputFiles()))
            - replaced_files
        )
        folders = [f for f in self._folders[table] if f not in affected_folders]
        self._folders[table] = folders + sorted(
            file.removeprefix(root) for file in retained_files
        )
        return len(replaced_files)

    def commit(self, only: str | None = None, /, **notes: Any) -> None:
        """Atomically commit changes to all tables, or just the table named by ``only``.

        If two writers conflict, the later commit fails.
        """
        self.notes, folders = {**self.notes, **notes}, self._folders
        if only:
            committed_folders = (
                json.loads(self._published)["folders"] if self._published else {}
            )
            folders = {**committed_folders, only: self._folders.get(only)}
        manifest = self._listing(folders)
        if manifest != self._published:
            filesystem.write_text_atomically(
                self.spark, self._version_path(self.version + 1), manifest
            )
            self.version, self._published = self.version + 1, manifest

    def _listing(self, folders: Mapping[str, list[str]]) -> str:
        folders = {table: names for table, names in sorted(folders.items()) if names}
        return json.dumps({"folders": folders, "notes": self.notes}, indent=1)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        paths = [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        if (table, *paths) not in self._listed:
            reader = self.spark.read.schema(self._schemas[table])
            df = reader.parquet(*paths, recursiveFileLookup=True)
            self._listed[table, *paths] = df if paths else df.limit(0)
        return self._listed[table, *paths]
