"""Block matrix representation of a large graph, for repeatedly summing values along its links.

Row-based message passing shuffles a full row, with an id and a header, for every partial sum a task
emits. This layout resolves the ids once instead. Vertices are hash-partitioned into *blocks* and
sorted by id, so each block's values form one array. The links from one block to another form a
*tile*, whose partial sums are also shuffled as one array. The destination block caches the tile's
*route*, which maps each sum to its vertex index. Each iteration shuffles eight bytes per partial
sum, and there is at most one sum per link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ranksieve.functions.measures import sum_columns

# Maps a block's (sums, fixed values, previous values) to its (new values, named metrics).
BlockUpdateFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray | None], tuple[np.ndarray, dict[str, float]]
]

# Sentinel task id for the row that holds a block's own data.
_OWN = -1


def _to_binary_array(array: np.ndarray) -> pa.Array:
    return pa.array([array.tobytes()], pa.binary())


def _to_int32_array(value: int) -> pa.Array:
    return pa.array([value], pa.int32())


def _decode_matrix(value: pa.Scalar, n_rows: int) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.float64).reshape(n_rows, -1)


def _decode_indices(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.int32)


def _stack_columns(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.stack([table[column].to_numpy() for column in columns])


def _alias_double_columns(
    prefix: str, exprs: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return numbered aliases and the SQL that casts ``exprs`` to double under those aliases."""
    names = [f"{prefix}_{i}" for i in range(len(exprs))]
    return names, [f"double({expr}) AS {name}" for expr, name in zip(exprs, names)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
        ):
            yield int(tiles[start]), batch[start:stop]


def _tiles(
    n_blocks: int, weights: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a task's links one tile at a time. The block's vertex rows must precede its links."""
    for tile, runs in groupby(_runs(batches), itemgetter(0)):
        table = pa.Table.from_batches([run for _, run in runs])
        task, tile_offset = divmod(tile, n_blocks + 1)
        if not tile_offset:
            table = table.sort_by("src")
            ids = pd.Index(table["src"].to_numpy())
            out_weights = _stack_columns(table, weights)
            continue
        target_idx, targets = pd.factorize(table["dst"].to_numpy(), sort=True)
        pair_keys = target_idx * len(ids) + ids.get_indexer(table["src"].to_numpy())
        pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
        target_idx, source_idx = np.divmod(pairs, len(ids))
        pair_weights = np.stack(
            [
                np.bincount(pair_idx, link_weights)
                for link_weights in _stack_columns(table, weights)
            ]
        )
        yield pa.record_batch(
            {
                "task": _to_int32_array(task),
                "block": _to_int32_array(tile_offset - 1),
                "targets": pa.ListArray.from_arrays(
                    [0, len(targets)], pa.array(targets, table["dst"].type)
                ),
                "starts": _to_binary_array(
                    np.flatnonzero(np.diff(target_idx, prepend=-1)).astype(np.int32)
                ),
                "sources": _to_binary_array(source_idx.astype(np.int32)),
                "shares": _to_binary_array(pair_weights / out_weights[:, source_idx]),
            }
        )


def _pack_block(
    value_cols: Sequence[str], fixed: Sequence[str], table: pa.Table
) -> pa.Table:
    table = table.sort_by("id")
    return pa.table(
        {
            "block": table["block"][:1],
            "ids": pa.ListArray.from_arrays(
                [0, len(table)], table["id"].combine_chunks()
            ),
            "data": _to_binary_array(_stack_columns(table, value_cols)),
            "fixed": _to_binary_array(_stack_columns(table, fixed)),
        }
    )


def _routes(tiles: pa.Table, block: pa.Table) -> pa.Table:
    ids = pd.Index(block["ids"][0].values.to_numpy(zero_copy_only=False))
    routes = [
        ids.get_indexer(targets.values.to_numpy(zero_copy_only=False))
        .astype(np.int32)
        .tobytes()
        for targets in tiles["targets"]
    ]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(routes) + 1),
            "task": pa.array([_OWN, *tiles["task"].to_pylist()], pa.int32()),
            "data": pa.array([block["fixed"][0].as_py(), *routes], pa.binary()),
        }
    )


def _compute_partial_sums(
    n_values: int, n_weights: int, tiles: pa.Table, block: pa.Table
) -> pa.Table:
    values = _decode_matrix(block["data"][0], n_values)
    sums = []
    for starts, sources, shares in zip(
        tiles["starts"], tiles["sources"], tiles["shares"]
    ):
        contributions = values.take(_decode_indices(sources), axis=1) * _decode_matrix(
            shares, n_weights
        )
        sums.append(
            np.add.reduceat(contributions, _decode_indices(starts), axis=1).tobytes()
        )
    return tiles.select(["block", "task"]).append_column(
        "data", pa.array(sums, pa.binary())
    )


def _reduce_partial_sums(
    n_values: int,
    n_fixed: int,
    update: BlockUpdateFn,
    routes: pa.Table,
    messages: pa.Table,
) -> pa.Table:
    routes_by_task, messages_by_task = (
        dict(zip(table["task"].to_pylist(), table["data"]))
        for table in (routes, messages)
    )
    fixed = _decode_matrix(routes_by_task.pop(_OWN), n_fixed)
    sums = np.zeros((n_values, fixed.shape[1]))
    # Sum in a fixed order so floating-point results are identical across task retries.
    for task in sorted(routes_by_task):
        for total, partial_sum in zip(
            sums, _decode_matrix(messages_by_task[task], n_values)
        ):
            total[_decode_indices(routes_by_task[task])] += partial_sum
    previous_values = (
        _decode_matrix(messages_by_task[_OWN], n_values)
        if _OWN in messages_by_task
        else None
    )
    values, metrics = update(sums, fixed, previous_values)
    metric_cols = {name: [float(metric)] for name, metric in metrics.items()}
    return pa.table(
        {"block": routes["block"][:1], "data": _to_binary_array(values), **metric_cols}
    )


def _unpack_block(
    columns: Sequence[str], vertices: pa.Table, block: pa.Table
) -> pa.Table:
    values = _decode_matrix(block["data"][0], len(columns))
    return pa.table({"id": vertices["ids"][0].values, **dict(zip(columns, values))})


def _cogroup_apply(
    left: DataFrame, right: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


class LinkBlocks:
    """Cached tiles and routes. ``start`` holds the initial values, one ``data`` row per ``block``.

    ``vertices`` contains each ``id`` and its ``out_rows`` count. ``weights`` are pairs of SQL
    expressions: a link weight over ``links``, and the source total over ``vertices`` that
    normalises it. Pass one pair for all value columns, or one pair per column. ``initial_state``
    has one row per vertex, with ``value_cols`` and any columns the ``fixed`` expressions reference.

    Blocks skewed by hubs are split across several tasks. Use this class as a context manager to
    release its caches. A lost cache partition is recomputed from the input in the same order.
    """

    def __init__(
        self,
        vertices: DataFrame,
        links: DataFrame,
        n_blocks: int,
        weights: Sequence[tuple[str, str]],
        initial_state: DataFrame,
        value_cols: Sequence[str],
        fixed: Sequence[str],
    ):
        self._n_blocks = n_blocks
        self._values = value_cols
        self._n_weights = len(weights)
        self._n_fixed = len(fixed)
        self._id_type = dict(vertices.dtypes)["id"]

        by_block = vertices.groupBy(F.expr(self._block_of("id")))
        loads = dict(by_block.agg(F.expr("sum(out_rows + 1)")).collect())
        mean_load = max(sum(loads.values()), 1) / n_blocks
        n_tasks = [
            max(round(loads.get(block, 0) / mean_load), 1) for block in range(n_blocks)
        ]
        *task_offsets, self._n_tasks = accumulate(n_tasks, initial=0)
        self._first_task, self._block_tasks = (
            f"array({', '.join(map(str, values))})[block]"
            for values in (task_offsets, n_tasks)
        )

        self._blocks = self._packed_vertices(initial_state, fixed).persist()
        self._tiles = self._packed_links(vertices, links, weights).persist()
        routes = _cogroup_apply(
            self._by_block(self._tiles.select("block", "task", "targets")),
            self._by_block(self._blocks.drop("data")),
            "block",
            _routes,
            "block INT, task INT, data BINARY",
        )
        self._routes = self._by_block(routes).persist()
        self.start = self._blocks.select("block", "data")

    def __enter__(self) -> LinkBlocks:
        # Materialize the cache eagerly: Spark only knows its partitioning once it is populated.
        try:
            self._routes.count()
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info) -> None:
        for cached in (self._routes, self._tiles, self._blocks):
            cached.unpersist()

    def step(
        self,
        blocks: DataFrame,
        update: BlockUpdateFn,
        metric_names: Sequence[str],
        include_previous: bool = False,
    ) -> DataFrame:
        """Sum the values over all in-links and apply ``update`` to each block's sums.

        ``metric_names`` lists the metrics that ``update`` returns, which become extra columns.
        """
        blocks = blocks.select("block", "data")
        messages = _cogroup_apply(
            self._tiles.drop("targets"),
            self._for_each_task(blocks).repartitionById(self._n_tasks, "task"),
            "task",
            partial(_compute_partial_sums, len(self._values), self._n_weights),
            "block INT, task INT, data BINARY",
        )
        if include_previous:
            messages = messages.union(blocks.select("block", lit(_OWN), "data"))
        return _cogroup_apply(
            self._routes,
            self._by_block(messages),
            "block",
            partial(_reduce_partial_sums, len(self._values), self._n_fixed, update),
            ", ".join(
                ["block INT, data BINARY", *(f"{name} DOUBLE" for name in metric_names)]
            ),
        )

    def unpack(self, blocks: DataFrame) -> DataFrame:
        """Unpack the blocks into one row per vertex, with its ``id`` and values."""
        return _cogroup_apply(
            self._by_block(self._blocks.select("block", "ids")),
            self._by_block(blocks.select("block", "data")),
            "block",
            partial(_unpack_block, self._values),
            ", ".join(
                [f"id {self._id_type}", *(f"{name} DOUBLE" for name in self._values)]
            ),
        )

    def _as_id(self, column: str) -> str:
        return f"cast({column} AS {self._id_type})"

    def _block_of(self, column: str) -> str:
        return f"int(pmod(xxhash64({self._as_id(column)}), {self._n_blocks}))"

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")

    def _for_each_task(self, df: DataFrame) -> DataFrame:
        last_task = f"{self._first_task} + {self._block_tasks} - 1"
        return df.selectExpr(
            "*", f"explode(sequence({self._first_task}, {last_task})) AS task"
        )

    def _packed_vertices(
        self, initial_state: DataFrame, fixed: Sequence[str]
    ) -> DataFrame:
        value_cols, value_exprs = _alias_double_columns("value", self._values)
        fixed_cols, fixed_exprs = _alias_double_columns("fixed", fixed)
        key_exprs = (f"{self._block_of('id')} AS block", f"{self._as_id('id')} AS id")
        return (
            self._by_block(
                initial_state.selectExpr(*key_exprs, *value_exprs, *fixed_exprs)
            )
            .groupBy("block")
            .applyInArrow(
                lambda block: _pack_block(value_cols, fixed_cols, block),
                f"block INT, ids ARRAY<{self._id_type}>, data BINARY, fixed BINARY",
            )
        )

    def _packed_links(
        self, vertices: DataFrame, links: DataFrame, weights: Sequence[tuple[str, str]]
    ) -> DataFrame:
        weight_cols, link_weight_exprs = _alias_double_columns(
            "weight", [weight for weight, _ in weights]
        )
        _, out_weight_exprs = _alias_double_columns(
            "weight", [out_weight for _, out_weight in weights]
        )
        endpoint_exprs = [
            f"{self._as_id(endpoint)} AS {endpoint}" for endpoint in ("src", "dst")
        ]
        links = links.selectExpr(
            f"{self._block_of('src')} AS block", *endpoint_exprs, *link_weight_exprs
        )
        if self._n_tasks > self._n_blocks:
            # Pre-aggregate duplicate links: blocks are split by target, so they all go to one task.
            is_split = F.expr(f"{self._block_tasks} > 1")
            aggregated = (
                links.where(is_split)
                .groupBy("block", "src", "dst")
                .agg(*sum_columns(*weight_cols))
            )
            links = links.where(~is_split).union(aggregated)

        stride = self._n_blocks + 1
        task_expr = f"({self._first_task} + pmod(hash(dst), {self._block_tasks}))"
        tile_expr = f"{task_expr} * {stride}L + 1 + {self._block_of('dst')} AS tile"
        sources = self._for_each_task(
            vertices.selectExpr(
                f"{self._block_of('id')} AS block", "id", *out_weight_exprs
            )
        )
        return (
            links.selectExpr(tile_expr, "src", "dst", *weight_cols)
            .union(sources.selectExpr(f"task * {stride}L", "id", "id", *weight_cols))
            .repartitionById(self._n_tasks, F.expr(f"int(tile div {stride})"))
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(_tiles, self._n_blocks, weight_cols),
                f"task INT, block INT, targets ARRAY<{self._id_type}>, "
                "starts BINARY, sources BINARY, shares BINARY",
            )
            .repartitionById(self._n_tasks, "task")
        )
