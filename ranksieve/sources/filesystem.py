"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def from_url(url: str) -> str:
    """Convert a file URL reported by Spark to a qualified path."""
    return unquote(url).replace(":///", ":/", 1)


def get_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use on executors."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a folder. The path must exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    status = hadoop_fs.getFileStatus(hadoop_path)
    return None if status.isDirectory() else status.getLen()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def create_new_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, failing if the path already exists."""
    require_path_absent(spark, path)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in hadoop_fs.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    require_path_absent(spark, target)
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, target)
    hadoop_fs.mkdirs(hadoop_path.getParent())
    if not hadoop_fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique staging folder next to ``beside``, for output that is renamed into place.

    On exit, only the staging folder is deleted, including any incomplete output left in it.
    """
    folder = f"{beside.rstrip('/')}.staging-{uuid.uuid4().hex}"
    create_new_folder(spark, folder)
    try:
        yield folder
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        hadoop_fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
