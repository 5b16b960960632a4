"""Restore files from their recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
)

from ranksieve.functions.paths import ancestor_folders, is_safe_relative_path
from ranksieve.operators.dedup.store import Store, explode_recipes
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.sieve import prefilter_by_keys
from ranksieve.operators.skew import lookup_join
from ranksieve.workspace import materialize

# Fallback folder for downloads whose requested name is invalid or already taken.
DISPLACED_FOLDER = "_displaced"

# Chunks are concatenated into runs of about this many bytes before a Python task writes them.
RUN_BYTES = 1 << 20

# Memory overhead per chunk, in bytes, while a run is being assembled.
ENTRY_BYTES = 64


def get_referenced_chunks(store: Store) -> DataFrame:
    """Return the chunks referenced by any file, prefiltering to avoid shuffling most others."""
    referenced_hashes = materialize(explode_recipes(store.parts).distinct())
    return prefilter_by_keys(store.chunks, referenced_hashes, "chunk_hash").join(
        referenced_hashes, "chunk_hash", "left_semi"
    )


def _explode_entries(store: Store, *columns: str) -> DataFrame:
    """Return ``file_path``, ``seq`` and ``chunk_hash`` for each recipe entry.

    An empty file yields one row with null ``seq`` and ``chunk_hash``.
    """
    return store.parts.selectExpr(
        "file_path", "first_seq", "posexplode_outer(recipe) AS (place, chunk_hash)"
    ).selectExpr("file_path", "first_seq + place AS seq", "chunk_hash", *columns)


def _lookup_chunk_value(
    entries: DataFrame,
    chunks: DataFrame,
    output_column: str,
    value_sql: str,
    empty_file_sql: str,
) -> DataFrame:
    """Add ``output_column`` by evaluating ``value_sql`` on each entry's chunk.

    A missing chunk fails the job instead of silently truncating the file.
    """
    chunk_values = chunks.selectExpr("chunk_hash", f"{value_sql} AS {output_column}")
    error_sql = "raise_error('a chunk is missing from ' || file_path)"
    checked_value = expr(
        f"if(seq IS NULL, {empty_file_sql}, coalesce({output_column}, {error_sql}))"
    )
    return lookup_join(entries, chunk_values, "chunk_hash", "left").withColumn(
        output_column, checked_value
    )


def _with_chunk_data(entries: DataFrame, chunks: DataFrame) -> DataFrame:
    return _lookup_chunk_value(entries, chunks, "data", "chunk_data", "X''")


def _get_entries_with_offsets(store: Store) -> DataFrame:
    """Return recipe entries with ``start`` and ``stop`` offsets, without shuffling chunk data."""
    chunks = prefilter_by_keys(store.chunks, explode_recipes(store.parts), "chunk_hash")
    with_sizes = _lookup_chunk_value(
        _explode_entries(store), chunks, "size", "length(chunk_data)", "0"
    )
    with_offsets = ordered_scan(
        materialize(with_sizes), ["file_path"], ["seq"], running={"stop": "size"}
    )
    return materialize(
        with_offsets.withColumn("start", expr("stop - size")).drop("size")
    )


def get_file_chunk_data(store: Store) -> DataFrame:
    """Return ``file_path``, ``seq`` and ``data`` for each recipe entry.

    An empty file yields one row with empty data. Missing chunk data fails the job instead of
    silently truncating the file.
    """
    chunks = prefilter_by_keys(store.chunks, explode_recipes(store.parts), "chunk_hash")
    return _with_chunk_data(_explode_entries(store), chunks).select(
        "file_path", "seq", "data"
    )


def _get_available_chunk_sizes(store: Store) -> DataFrame:
    """Return the hash and size of every referenced chunk with non-null data.

    Some unreferenced chunks may pass the prefilter. Parquet null statistics let the scan skip
    chunk data wherever the column has no nulls.
    """
    sizes = prefilter_by_keys(store.sizes, explode_recipes(store.parts), "chunk_hash")
    return sizes.join(
        store.chunks.filter("chunk_data IS NULL"), "chunk_hash", "left_anti"
    )


def plan_runs(store: Store, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Split recipes into runs by cumulative size, using only the recorded chunk sizes.

    A new run starts at each recipe part, and whenever the part's cumulative size crosses a
    multiple of ``run_bytes``. The result has one row per distinct chunk per run, so a chunk
    repeated within a run is shuffled once. ``seqs`` lists the chunk's positions, ``seq`` is the
    first of them, and ``is_lacking`` flags a missing chunk.
    """
    preceding_bytes_sql = f"""
        coalesce(sum(chunk_size + {ENTRY_BYTES}L) OVER (
            PARTITION BY file_path, first_seq ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
    return (
        lookup_join(
            _explode_entries(store, "first_seq"),
            _get_available_chunk_sizes(store),
            "chunk_hash",
            "left",
        )
        .selectExpr("*", f"{preceding_bytes_sql} div {run_bytes} AS run")
        .groupBy("file_path", "first_seq", "run", "chunk_hash")
        .agg(
            F.min("seq").alias("seq"),
            collect_list("seq").alias("seqs"),
            expr("count(chunk_size) < count(seq) AS is_lacking"),
        )
    )


def assemble_runs(plan: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return ``file_path``, first ``seq``, ``n_chunks`` and ``data`` for each planned run.

    Runs are assembled in the shuffle that ``write_file_tree`` already requires. An empty file
    yields one empty run. A missing chunk fails the job instead of silently truncating the file.
    """
    return (
        _with_chunk_data(plan.drop("is_lacking"), chunks)
        .select("file_path", "first_seq", "run", "seqs", "data")
        .repartition("file_path")
        .withColumn("seq", explode_outer("seqs"))
        .groupBy("file_path", "first_seq", "run")
        .agg(
            expr("coalesce(min(seq), 0) AS seq"),
            count("seq").alias("n_chunks"),
            expr("listagg(data) WITHIN GROUP (ORDER BY seq) AS data"),
        )
        .drop("first_seq", "run")
    )


def restore_file_runs(store: Store, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Restore every file as rows of bounded size by assembling the runs from ``plan_runs``."""
    plan = materialize(plan_runs(store, run_bytes))
    return assemble_runs(plan, prefilter_by_keys(store.chunks, plan, "chunk_hash"))


def restore_file_spans(store: Store) -> DataFrame:
    """Restore files as ``file_path``, ``byte_offset`` and ``block_data`` rows for rechunking."""
    return _with_chunk_data(_get_entries_with_offsets(store), store.chunks).selectExpr(
        "file_path", "start AS byte_offset", "data AS block_data"
    )


def restore_blocks(store: Store, layout: DataFrame) -> DataFrame:
    """Add ``block_data`` and its source chunk count, ``n_chunks``, to each block in ``layout``.

    Chunk and block start offsets are merged in sorted order. Each starts a fragment contained in
    one chunk and one block, which avoids a range join and assembles nothing larger than a block.
    ``layout`` may omit blocks; chunks needed only by those are filtered out before the shuffle.
    """
    block_keys = ["file_path", "block_no"]
    chunk_starts = _get_entries_with_offsets(store.only(layout)).selectExpr(
        "file_path",
        "start AS at",
        "1 AS turn",
        "struct(seq, chunk_hash, start, stop) AS chunk",
    )
    block_starts = layout.filter("n_bytes > 0").selectExpr(
        "file_path",
        "byte_offset AS at",
        "0 AS turn",
        "struct(block_no, byte_offset + n_bytes AS stop) AS block",
    )
    starts = chunk_starts.unionByName(block_starts, allowMissingColumns=True)
    forward_fill_columns = {"open_chunk": "chunk", "open_block": "block"}
    fragments = materialize(
        ordered_scan(
            starts, ["file_path"], ["at", "turn"], previous=forward_fill_columns
        )
        .withColumns(
            {
                name: coalesce(name, previous)
                for previous, name in forward_fill_columns.items()
            }
        )
        .selectExpr(
            *("file_path", "block.block_no", "at", "chunk.*"),
            "least(chunk.stop, block.stop) - at AS n",
        )
        .filter("n > 0 AND seq IS NOT NULL AND block_no IS NOT NULL")
    )
    block_data_sql = "listagg(substr(data, at - start + 1, n)) WITHIN GROUP (ORDER BY at) AS block_data"
    assembled_blocks = (
        _with_chunk_data(
            fragments, prefilter_by_keys(store.chunks, fragments, "chunk_hash")
        )
        .groupBy(block_keys)
        .agg(count("*").alias("n_chunks"), expr(block_data_sql))
    )
    return layout.join(assembled_blocks, block_keys, "left").selectExpr(
        *layout.columns,
        "coalesce(n_chunks, 0) AS n_chunks",
        "coalesce(block_data, X'') AS block_data",
    )


def restore(store: Store) -> DataFrame:
    """Restore each file as a single row of ``file_path``, ``n_chunks`` and ``content``.

    For files too large for a row, stream ``restore_file_runs`` to disk with ``write_file_tree``.
    """
    return (
        get_file_chunk_data(store)
        .groupBy("file_path")
        .agg(
            count("seq").alias("n_chunks"),
            expr("listagg(data) WITHIN GROUP (ORDER BY seq) AS content"),
        )
    )


def find_files_missing_chunks(
    files: DataFrame, available_chunks: DataFrame
) -> DataFrame:
    """Return the paths of files with a recipe entry that is null or not in ``available_chunks``."""
    entries = files.selectExpr(
        "file_path", "explode(array_distinct(recipe)) AS chunk_hash"
    )
    unmatched_entries = lookup_join(
        entries, available_chunks.select("chunk_hash"), "chunk_hash", "left_anti"
    )
    return unmatched_entries.select("file_path").distinct()


def filter_complete_files(store: Store) -> Store:
    """Filter the store to files with no missing chunk data."""
    return store.without(
        materialize(
            find_files_missing_chunks(store.parts, _get_available_chunk_sizes(store))
        )
    )


def assign_download_paths(downloads: DataFrame, id_column: str) -> DataFrame:
    """Add ``saved_as``, a unique, safe path for each download that defaults to ``local_name``.

    On a name collision, the most recently issued download keeps the name. The others are saved by
    id in ``DISPLACED_FOLDER``, as are downloads whose name escapes the output folder, is not a
    valid file name, or conflicts with a required folder.
    """
    is_valid_name = is_safe_relative_path("local_name") & expr(
        f"substring_index(local_name, '/', 1) != '{DISPLACED_FOLDER}'"
    )
    # To detect file/folder conflicts, each download reserves all its ancestor folders and its own
    # name treated as a folder.
    name_owners = (
        downloads.filter(is_valid_name)
        .withColumn("own_claim", expr("local_name || '/'"))
        .withColumn("claim", explode(ancestor_folders("own_claim")))
        .groupBy("claim")
        .agg(
            expr(f"max_by({id_column}, struct(issued_at, {id_column})) AS {id_column}"),
            expr("bool_and(claim = own_claim) AS holds_name"),
        )
        .filter("holds_name")
        .drop("claim")
    )
    saved_as_sql = (
        f"if(holds_name, local_name, concat('{DISPLACED_FOLDER}/', {id_column}))"
    )
    return downloads.join(name_owners, id_column, "left").selectExpr(
        *downloads.columns, f"{saved_as_sql} AS saved_as"
    )
