"""A deduplicating store persisted as partitioned Parquet tables of recipes and chunks.

Chunks are partitioned by the file that added them, so deleting a file affects few partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, xxhash64

from ranksieve.functions.measures import total
from ranksieve.operators.dedup.store import RECIPE_BYTES_SQL, Store, explode_recipes
from ranksieve.sources import filesystem
from ranksieve.sources.rewriting import EVERY_FILE, rewrite_without
from ranksieve.sources.tables import SCHEMAS
from ranksieve.sources.versioned import VersionedTables, repartition_by_size

_COMMAND_ORDER_TYPE = "STRUCT<issued_at: TIMESTAMP, command_id: BIGINT>"

STORE_SCHEMAS = {
    "files": f"{SCHEMAS['stored_files']}, modified_at TIMESTAMP",
    "recipe_tails": f"{SCHEMAS['stored_files']}, modified_at TIMESTAMP, first_seq BIGINT",
    "chunks": SCHEMAS["stored_chunks"],
    # For stores that consume a command log: each path's latest command, and rejected commands.
    "last_commands": "file_path STRING, issued_at TIMESTAMP, command_id BIGINT, verb STRING",
    "refused_commands": (
        "command_id BIGINT, verb STRING, file_path STRING, min_size INT, modulus INT, "
        "max_size INT, reason STRING"
    ),
    # For stores that retain a log's full history: the validity interval of each file version.
    "versions": f"file_path STRING, command_id BIGINT, starts {_COMMAND_ORDER_TYPE}, ends {_COMMAND_ORDER_TYPE}",
    # For disk image stores: the offset of each block within its image.
    "blocks": "file_path STRING, block_no BIGINT, byte_offset BIGINT, n_bytes BIGINT",
}


class SavedStore(VersionedTables):
    """A store persisted at ``root``. It must exist unless ``create`` initializes an empty one."""

    def __init__(self, spark: SparkSession, root: str, *, create: bool = False):
        super().__init__(spark, root, STORE_SCHEMAS)
        if not (self.version or create):
            raise FileNotFoundError(f"there is no store at {root}")

    def contents(self) -> Store:
        """Return a snapshot of the current files and chunks, unaffected by later changes."""
        tails = self.read("recipe_tails") if self.has("recipe_tails") else None
        return Store(self.read("files"), self.read("chunks"), tails)

    def add_files(self, parts: DataFrame, head_bytes: int, tail_bytes: int) -> None:
        """Append the recipe parts of files not yet in the store, given their estimated sizes."""
        heads = parts.filter("first_seq = 0").drop("first_seq")
        tails = parts.filter("first_seq > 0")
        self.append("files", repartition_by_size(heads, head_bytes, "file_path"))
        if tail_bytes:
            self.append(
                "recipe_tails",
                repartition_by_size(tails, tail_bytes, "file_path", "first_seq"),
            )

    def drop_files(self, paths: DataFrame) -> Store:
        """Delete the given files, but not their chunks, and return their pre-delete snapshot."""
        dropped = self.contents().only(paths)
        for table in ("files", "recipe_tails", "blocks"):
            self.exclude(table, paths.select("file_path"))
        return dropped

    def add_parts(self, parts: DataFrame) -> None:
        """Compute the size of the recipe parts, then append them with ``add_files``."""
        size_aggs = [total(RECIPE_BYTES_SQL, where=f"first_seq {op} 0") for op in "=>"]
        self.add_files(parts, *parts.agg(*size_aggs).first())

    def copy_chunks(self, source: SavedStore, excluded_hashes: DataFrame) -> None:
        """Copy the chunks of ``source``, except ``excluded_hashes``, without shuffling them.

        ``excluded_hashes`` must be deduplicated. The copies preserve the source partitioning and
        do not depend on the source store.
        """
        if source.has("chunks"):
            read = partial(self._read, "chunks")
            write = partial(self.append, "chunks")
            rewrite_without(
                source.read("chunks"), excluded_hashes, read, write, EVERY_FILE
            )

    def add(self, source: Store) -> None:
        """Append files and chunks that are not yet in the store.

        Each chunk is co-located with the chunks of one recipe part that references it.
        """
        self.add_parts(source.parts)
        partition_keys = (
            explode_recipes(source.parts, "xxhash64(file_path, first_seq) AS home")
            .groupBy("chunk_hash")
            .agg(F.min("home").alias("home"))
        )
        keyed_chunks = source.chunks.join(partition_keys, "chunk_hash", "left")
        keyed_chunks = keyed_chunks.withColumn(
            "home", coalesce("home", xxhash64("chunk_hash"))
        )
        n_bytes = source.chunks.agg(total("chunk_size")).first()[0]
        self.append(
            "chunks", repartition_by_size(keyed_chunks, n_bytes, "home").drop("home")
        )


def load_store(spark: SparkSession, root: str) -> Store:
    """Read the latest version of a saved store, with its declared schemas."""
    return SavedStore(spark, root).contents()


def create_store(spark: SparkSession, root: str) -> SavedStore:
    """Create an empty store at ``root``, which must not already exist."""
    filesystem.require_path_absent(spark, root)
    return SavedStore(spark, root, create=True)


def save_store(store: Store, root: str) -> Store:
    """Write a store to a new location and return the persisted copy."""
    saved_store = create_store(store.chunks.sparkSession, root)
    saved_store.add(store)
    saved_store.commit()
    return saved_store.contents()


def create_store_from_parquet(
    spark: SparkSession, files_path: str, chunks_path: str, root: str
) -> None:
    """Create a store from two existing Parquet tables, which are never modified.

    Each data file is read in place until a delete copies its retained rows into the store.
    """
    saved_store = create_store(spark, root)
    saved_store.attach("files", files_path)
    saved_store.attach("chunks", chunks_path)
    saved_store.commit()
