"""A pre-partitioned, cached graph for iterative message passing along its links."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ranksieve.functions.measures import sum_columns
from ranksieve.operators import skew
from ranksieve.operators.graph.edges import IS_EDGE, IS_LINK, sum_by_vertex
from ranksieve.session import get_broadcast_threshold, get_shuffle_partitions
from ranksieve.workspace import checkpoint, measure

LINKS_PER_TASK = 5_000_000

# Maximum number of links plus vertices for ranking with row-based broadcast joins. These have a
# low setup cost but route all ranks through the driver on every iteration.
MAX_UNPACKED_ROWS = 1_000_000

VERTICES_PER_BLOCK = 1_000_000

# Estimated size of a row with an id and one or two numeric columns.
VERTEX_ROW_BYTES = 32

# Per-task size limit for a shuffle hash join. Larger inputs use a sort-merge join, which can spill.
MAX_HASHED_BYTES = 128 << 20


def prepare_graph(
    edges: DataFrame, weight: str = "1", by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split an edge table into the vertex and link tables of a ``LinkGraph``.

    ``weight`` is a SQL expression. Links are edges with a positive weight, excluding self-loops;
    other edges only contribute vertices. The ``by`` columns identify independent graphs.
    """
    weighted_edges = edges.filter(IS_EDGE).selectExpr(
        *by, "src", "dst", f"if({IS_LINK} AND ({weight}) > 0, {weight}, 0) AS weight"
    )
    vertices = sum_by_vertex(
        weighted_edges,
        by,
        out_rows=("int(weight > 0)", "0"),
        out_weight=("weight", "0"),
        in_weight=("0", "weight"),
    )
    return vertices, weighted_edges.filter("weight > 0")


class LinkGraph:
    """A graph whose links are partitioned and cached once to avoid reshuffling them.

    Links are partitioned by source, with hot keys salted across several partitions. If all messages
    fit within the session's broadcast threshold, links are partitioned by target instead: values
    are then broadcast, and aggregating by target needs no shuffle. ``vertex_bytes`` is the maximum
    payload per vertex in one ``send``; the size of string ids is measured and added to it.

    ``vertices`` and ``links`` follow the schemas from ``prepare_graph``; extra link columns must be
    additive measures. Use the graph as a context manager to unpersist the links on exit. Lost cache
    partitions are recomputed from the input.

    Partitioning is lazy until the first ``send`` executes. If ``suits_blocks`` is true, numeric
    values are cheaper to propagate with ``LinkBlocks`` built from ``links`` in ``n_blocks`` blocks.
    """

    def __init__(
        self,
        vertices: DataFrame,
        links: DataFrame,
        by: Sequence[str] = (),
        vertex_bytes: int = VERTEX_ROW_BYTES,
    ):
        string_cols = [
            name
            for name, dtype in vertices.select(*by, "id").dtypes
            if dtype == "string"
        ]
        text_bytes_sql = " + ".join(
            ["0", *(f"octet_length({name}) + 16" for name in string_cols)]
        )
        self.vertices, stats = measure(
            vertices.selectExpr("*", "out_rows = 0 AS is_dangling"),
            checkpoint,
            n_vertices="count(*)",
            n_dangling="count_if(is_dangling)",
            n_links="coalesce(sum(out_rows), 0)",
            most_links="coalesce(max(out_rows), 0)",
            text_bytes=f"coalesce(sum({text_bytes_sql}), 0)",
        )
        self.n_vertices: int = stats["n_vertices"]
        self.n_dangling: int = stats["n_dangling"]

        spark = vertices.sparkSession
        min_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_rows = stats["n_links"] + self.n_vertices
        self._n_partitions = max(min_partitions, math.ceil(n_rows / LINKS_PER_TASK))
        self._source = (*by, "src")
        self._hubs = skew.HotKeys()

        payload_bytes = self.n_vertices * vertex_bytes + stats["text_bytes"]
        self.broadcasts: bool = payload_bytes <= get_broadcast_threshold(spark)
        is_large = n_rows > (MAX_UNPACKED_ROWS if self.broadcasts else 0)
        has_supported_id_type = dict(vertices.dtypes)["id"] in (
            "int",
            "bigint",
            "string",
        )
        self.links = links
        self.suits_blocks: bool = is_large and has_supported_id_type and not by
        self.n_blocks = max(
            self._n_partitions, math.ceil(self.n_vertices / VERTICES_PER_BLOCK)
        )

        if self.broadcasts:
            self._strategy = "broadcast"
            # Aggregating duplicate links caps the rows per target at the (small) vertex count.
            link_rows = self._with_own_rows(self._summed(links))
            self._links = link_rows.repartition(self._n_partitions, *by, "dst")
        else:
            fits_in_memory = payload_bytes <= MAX_HASHED_BYTES * self._n_partitions
            self._strategy = "shuffle_hash" if fits_in_memory else "merge"
            self._links = self._placed_by_source(links, stats["most_links"])
        self._links = (
            self.send(self.vertices.select(*by, "id", "out_weight"))
            .withColumn("probability", expr("if(weight > 0, weight / out_weight, 0)"))
            .drop("weight", "out_weight")
            .persist()
        )

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        weight: str = "1",
        by: Sequence[str] = (),
        vertex_bytes: int = VERTEX_ROW_BYTES,
    ) -> LinkGraph:
        """Build a graph using ``prepare_graph``. ``edges`` is scanned more than once."""
        return cls(*prepare_graph(edges, weight, by), by, vertex_bytes)

    def __enter__(self) -> LinkGraph:
        return self

    def __exit__(self, *exc_info) -> None:
        self._links.unpersist()

    def send(self, values: DataFrame) -> DataFrame:
        """Join rows keyed by ``id`` to their out-links (``src``, ``dst``, ``probability``).

        Each row also matches a self-loop with probability 0, so grouping by ``dst`` retains every
        vertex and can preserve its other columns without a second join.
        """
        sources = self._hubs.replicate(
            values.withColumnRenamed("id", "src"), self._source
        )
        return self._links.join(
            sources.hint(self._strategy), self._hubs.salted(self._source)
        )

    def _placed_by_source(self, links: DataFrame, max_out_degree: int) -> DataFrame:
        if max_out_degree > skew.HOT_ROWS:
            sources = self.vertices.withColumnRenamed("id", "src")
            self._hubs = skew.HotKeys.from_counts(sources, self._source, "out_rows")
            # Salting by target gives duplicate links the same salt, so aggregate them first.
            is_hot_src = self._hubs.n_salts(self._source) > 1
            links = links.filter(~is_hot_src).unionByName(
                self._summed(links.filter(is_hot_src))
            )
        salted_links = self._hubs.scatter(
            self._with_own_rows(links), self._source, ["dst"]
        )
        return salted_links.repartition(
            self._n_partitions, *self._hubs.salted(self._source)
        )

    def _amounts(self, links: DataFrame) -> list[str]:
        return [
            column for column in links.columns if column not in (*self._source, "dst")
        ]

    def _summed(self, links: DataFrame) -> DataFrame:
        return links.groupBy(*self._source, "dst").agg(
            *sum_columns(*self._amounts(links))
        )

    def _with_own_rows(self, links: DataFrame) -> DataFrame:
        zero_exprs = [f"0 AS {column}" for column in self._amounts(links)]
        sources = self.vertices.withColumnRenamed("id", "src")
        return links.unionByName(
            sources.selectExpr(*self._source, "src AS dst", *zero_exprs)
        )
