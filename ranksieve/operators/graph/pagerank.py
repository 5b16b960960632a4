"""PageRank by power iteration.

Ranks are initialised to the teleport distribution ``j``, which is ``1/N`` unless the ranking is
personalised. Each iteration computes::

    rank = alpha * j + (1 - alpha) * (incoming + lost * j)

``alpha`` is the teleport probability, not the damping factor. ``incoming`` is the sum of in-link
contributions, and ``lost`` is the dangling mass, redistributed so that ranks always sum to 1.

Each iteration is one Spark action. Links are not reshuffled, contributions are aggregated map-side,
and the dangling mass is collected as an observed metric while the new ranks are checkpointed. On
large graphs, ranks stay packed in arrays between iterations; see ``link_blocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ranksieve.operators.graph.link_blocks import LinkBlocks
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.workspace import SaveFn, checkpoint, measure

ALPHA = 0.15
ITERATIONS = 5

_MASS_SCHEMA = pa.schema(
    {
        "round_no": "int32",
        "delivered": "float64",
        "lost": "float64",
        "total_change": "float64",
    }
)


def validate_pagerank_params(
    alpha: float = ALPHA, iterations: int = ITERATIONS
) -> None:
    """Raise ``ValueError`` if ``alpha`` is outside [0, 1] or ``iterations`` is negative."""
    if not 0 <= alpha <= 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, not {iterations}")


@dataclass(frozen=True)
class RankSpec:
    """Configuration for one ranking. Specs computed together share all joins and shuffles.

    ``column`` names the rank column; the other strings are SQL expressions. ``jump`` defines the
    teleport distribution, which is uniform by default. ``probability`` and ``dangling`` can
    restrict the ranking to a subset of the links.
    """

    column: str = "rank"
    alpha: float = ALPHA
    jump: str | None = None
    probability: str = "probability"
    dangling: str = "is_dangling"

    def __post_init__(self):
        validate_pagerank_params(alpha=self.alpha)


DEFAULT_RANK_SPECS = (RankSpec(),)


@dataclass(frozen=True)
class RankState:
    """State between iterations: the ranks and the dangling mass (``lost``) per rank column.

    If the preceding iteration was tracked, ``delivered`` is its total incoming mass and ``change``
    is the L1 norm of its rank changes.
    """

    ranks: DataFrame
    lost: Mapping[str, float]
    delivered: float | None = None
    change: float | None = None


def _double(value: float) -> str:
    return f"{float(value)!r}D"


def uniform_probability(graph: LinkGraph) -> float:
    """Return ``1/N``, or an arbitrary value for an empty graph."""
    return 1 / max(graph.n_vertices, 1)


def initial_ranks(
    graph: LinkGraph, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> DataFrame:
    """Assign rank ``1/N`` to every vertex, which is also the result of zero iterations."""
    rank_exprs = [f"{_double(uniform_probability(graph))} AS {s.column}" for s in specs]
    return graph.vertices.selectExpr("id", "is_dangling", *rank_exprs)


def compute_contributions(
    graph: LinkGraph, ranks: DataFrame, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> DataFrame:
    """Join ranks to their out-links and add each link's contribution as ``<column>_share``."""
    contribution_exprs = [
        f"{s.column} * {s.probability} AS {s.column}_share" for s in specs
    ]
    return graph.send(ranks).selectExpr("*", *contribution_exprs)


def sum_incoming_mass(
    graph: LinkGraph, ranks: DataFrame, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> DataFrame:
    """Add ``<column>_incoming`` to ``ranks``: the sum of in-link contributions, or 0 if none."""
    passthrough_exprs = [
        f"max(if(src = dst, {c}, NULL)) AS {c}" for c in ranks.columns if c != "id"
    ]
    sum_exprs = [f"sum({s.column}_share) AS {s.column}_incoming" for s in specs]
    by_target = compute_contributions(graph, ranks, specs).groupBy(F.expr("dst AS id"))
    return by_target.agg(*map(F.expr, passthrough_exprs + sum_exprs))


def _dangling_mass_sql(spec: RankSpec) -> str:
    return f"coalesce(sum(if({spec.dangling}, {spec.column}, 0)), 0)"


def compute_dangling_mass(
    ranks: DataFrame, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> DataFrame:
    """Return one row with the total rank of dangling vertices for each rank column."""
    return ranks.selectExpr(*(f"{_dangling_mass_sql(s)} AS {s.column}" for s in specs))


def next_rank_sql(graph: LinkGraph, spec: RankSpec, lost: float) -> str:
    """Build the SQL for the next rank from the incoming, teleport and dangling mass."""
    teleport_sql = spec.jump or _double(uniform_probability(graph))
    damping = 1 - spec.alpha
    teleport_mass = _double(spec.alpha + damping * lost)
    # Spark inlines scalar literals in generated code, so a value that changes every iteration would
    # force the stage to recompile and repeat JIT warm-up. An array is passed as data instead.
    teleport_mass_sql = f"array({teleport_mass}, {teleport_mass})[int(is_dangling)]"
    return f"{teleport_mass_sql} * {teleport_sql} + {_double(damping)} * {spec.column}_incoming"


def init_uniform_state(
    graph: LinkGraph, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> RankState:
    """Create the default initial state with uniform ranks."""
    dangling_mass = graph.n_dangling * uniform_probability(graph)
    return RankState(
        initial_ranks(graph, specs), {s.column: dangling_mass for s in specs}
    )


def init_state_from_ranks(
    ranks: DataFrame, specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS
) -> RankState:
    """Create a state from ranks with ``id``, ``is_dangling`` and all columns used by ``specs``."""
    return RankState(ranks, compute_dangling_mass(ranks, specs).first().asDict())


def advance(
    graph: LinkGraph,
    state: RankState,
    specs: Sequence[RankSpec],
    *,
    track: bool = False,
    save: SaveFn = checkpoint,
) -> RankState:
    """Run one iteration. With ``track``, also collect convergence metrics for the first spec."""
    incoming = sum_incoming_mass(graph, state.ranks, specs)
    outputs = {column: column for column in state.ranks.columns}
    outputs |= {s.column: next_rank_sql(graph, s, state.lost[s.column]) for s in specs}
    metrics = {s.column: _dangling_mass_sql(s) for s in specs}
    if track:
        tracked_col = specs[0].column
        outputs["_delivered"] = f"{tracked_col}_incoming"
        outputs["_change"] = f"abs({outputs[tracked_col]} - {tracked_col})"
        metrics |= {
            name: f"coalesce(sum({name}), 0)" for name in ("_delivered", "_change")
        }

    updated = incoming.selectExpr(
        *(f"{expr} AS {name}" for name, expr in outputs.items())
    )
    ranks, stats = measure(
        updated, lambda df: save(df.drop("_delivered", "_change")), **metrics
    )
    dangling_mass = {s.column: stats[s.column] for s in specs}
    return RankState(
        ranks, dangling_mass, stats.get("_delivered"), stats.get("_change")
    )


def _build_link_blocks(
    graph: LinkGraph, ranks: DataFrame, specs: Sequence[RankSpec]
) -> LinkBlocks:
    """Build the block matrix. Its fixed values are all teleport vectors, then all dangling flags."""
    links = graph.links
    weights = [("weight", "out_weight")]
    if any(s.probability != RankSpec.probability for s in specs):
        links = graph.send(ranks)
        weights = [(f"coalesce({s.probability}, 0)", "1") for s in specs]
    teleport_exprs = [s.jump or _double(uniform_probability(graph)) for s in specs]
    fixed_exprs = [*teleport_exprs, *(f"if({s.dangling}, 1, 0)" for s in specs)]
    rank_cols = [s.column for s in specs]
    return LinkBlocks(
        graph.vertices, links, graph.n_blocks, weights, ranks, rank_cols, fixed_exprs
    )


def _update_block_ranks(
    alphas: Sequence[float],
    lost: Sequence[float],
    incoming: np.ndarray,
    fixed: np.ndarray,
    earlier: np.ndarray | None,
) -> tuple[np.ndarray, dict[str, float]]:
    """Return a block's next ranks (one row per spec, as in ``next_rank_sql``) and its metrics."""
    teleport, dangling = np.split(fixed, 2)
    alpha, dangling_mass = np.c_[alphas], np.c_[lost]
    ranks = (alpha + (1 - alpha) * dangling_mass) * teleport + (1 - alpha) * incoming
    stats = {f"lost_{i}": mass for i, mass in enumerate((ranks * dangling).sum(axis=1))}
    if earlier is not None:
        stats |= {
            "delivered": incoming[0].sum(),
            "change": np.abs(ranks[0] - earlier[0]).sum(),
        }
    return ranks, stats


def _advance_blocks(
    matrix: LinkBlocks, state: RankState, specs: Sequence[RankSpec], *, track: bool
) -> RankState:
    """Run one iteration on packed ranks; the block matrix equivalent of ``advance``."""
    alphas = [s.alpha for s in specs]
    dangling_mass = [state.lost[s.column] for s in specs]
    metrics = [f"lost_{i}" for i in range(len(specs))] + ["delivered", "change"] * track
    updated = matrix.step(
        state.ranks, partial(_update_block_ranks, alphas, dangling_mass), metrics, track
    )
    ranks, stats = measure(
        updated, checkpoint, **{name: f"sum({name})" for name in metrics}
    )
    next_dangling_mass = {s.column: stats[name] for s, name in zip(specs, metrics)}
    return RankState(
        ranks, next_dangling_mass, stats.get("delivered"), stats.get("change")
    )


@contextmanager
def _open_iterations(
    graph: LinkGraph,
    initial_state: RankState,
    specs: Sequence[RankSpec],
    *,
    packed: bool,
    track: bool = False,
) -> Iterator[tuple[Iterator[RankState], Callable[[RankState], DataFrame]]]:
    """Yield a lazy iterator of states, initial state first, and a function to get a state's ranks.

    Packed states unpack to only ``id`` and the rank columns, and must be unpacked before the
    context exits.
    """

    def iter_states(
        step: Callable[..., RankState], state: RankState
    ) -> Iterator[RankState]:
        while True:
            yield state
            state = step(state, specs, track=track)

    if not packed:
        yield iter_states(
            partial(advance, graph), initial_state
        ), lambda state: state.ranks
        return
    with _build_link_blocks(graph, initial_state.ranks, specs) as matrix:
        yield (
            iter_states(
                partial(_advance_blocks, matrix),
                RankState(matrix.start, initial_state.lost),
            ),
            lambda state: checkpoint(matrix.unpack(state.ranks)),
        )


def _has_each_vertex_once(graph: LinkGraph, ranks: DataFrame) -> bool:
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(id))")
    return (
        ranks.selectExpr(*checksum_exprs).first()
        == graph.vertices.selectExpr(*checksum_exprs).first()
    )


def run_iterations(
    graph: LinkGraph,
    iterations: int = ITERATIONS,
    specs: Sequence[RankSpec] = DEFAULT_RANK_SPECS,
    start_ranks: DataFrame | None = None,
) -> DataFrame:
    """Run exactly ``iterations`` iterations, preserving any extra columns of ``start_ranks``."""
    validate_pagerank_params(iterations=iterations)
    state = (
        init_uniform_state(graph, specs)
        if start_ranks is None
        else init_state_from_ranks(start_ranks, specs)
    )
    # A few iterations with broadcast ranks take less time than building the block matrix.
    packed = iterations > 0 and graph.suits_blocks and not graph.broadcasts
    packed = packed and (
        start_ranks is None or _has_each_vertex_once(graph, start_ranks)
    )
    with _open_iterations(graph, state, specs, packed=packed) as (states, get_ranks):
        ranks = get_ranks(next(islice(states, iterations, None)))
    output_cols = state.ranks.drop("is_dangling").columns
    if missing_cols := [
        column for column in output_cols if column not in ranks.columns
    ]:
        ranks = checkpoint(
            ranks.join(state.ranks.select("id", *missing_cols), "id").select(
                output_cols
            )
        )
    return ranks.drop("is_dangling")


def pagerank(
    edges: DataFrame,
    alpha: float = ALPHA,
    iterations: int = ITERATIONS,
    weight: str = "1",
) -> DataFrame:
    """Compute PageRank and return ``id`` and ``rank`` for every vertex in an edge table.

    Self-loops are dropped and duplicate edges are each counted. Edges are unweighted unless
    ``weight`` is given as a SQL expression.
    """
    validate_pagerank_params(alpha, iterations)
    with LinkGraph.from_edges(edges, weight) as graph:
        return run_iterations(graph, iterations, [RankSpec(alpha=alpha)])


def filter_above_threshold(ranks: DataFrame, threshold: float) -> DataFrame:
    """Return vertices ranked strictly above ``threshold``, without renormalising the ranks."""
    return ranks.filter(col("rank") > threshold)


def explain_first_iteration(edges: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return each term of the first iteration per vertex, for manual verification."""
    spec = RankSpec(alpha=alpha)
    with LinkGraph.from_edges(edges) as graph:
        initial_state = init_uniform_state(graph)
        dangling_mass = initial_state.lost["rank"]
        terms = sum_incoming_mass(graph, initial_state.ranks).selectExpr(
            "id",
            "rank AS start_rank",
            "rank_incoming AS incoming",
            f"{_double(dangling_mass * uniform_probability(graph))} AS lost_share",
            f"{next_rank_sql(graph, spec, dangling_mass)} AS rank",
        )
        return checkpoint(terms)


def _open_tracked_iterations(graph: LinkGraph, alpha: float) -> AbstractContextManager:
    """Return an ``_open_iterations`` context for one tracked ranking with uniform initial ranks."""
    initial_state = init_uniform_state(graph)
    specs = [RankSpec(alpha=alpha)]
    return _open_iterations(
        graph, initial_state, specs, packed=graph.suits_blocks, track=True
    )


def compute_mass_by_iteration(
    edges: DataFrame, iterations: int, alpha: float = ALPHA
) -> DataFrame:
    """Return the total incoming mass, dangling mass and L1 rank change for each iteration."""
    validate_pagerank_params(alpha, iterations)
    with LinkGraph.from_edges(edges) as graph, _open_tracked_iterations(
        graph, alpha
    ) as (all_states, _):
        states = islice(all_states, iterations + 1 if graph.n_vertices else 0)
        stats = [
            (iteration, current.delivered, previous.lost["rank"], current.change)
            for iteration, (previous, current) in enumerate(pairwise(states), start=1)
        ]
    rows = [dict(zip(_MASS_SCHEMA.names, row)) for row in stats]
    return edges.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _MASS_SCHEMA))


def pagerank_until_converged(
    edges: DataFrame, tolerance: float, alpha: float = ALPHA, weight: str = "1"
) -> DataFrame:
    """Iterate until the L1 norm of the rank changes is below ``tolerance``.

    Each change is at most ``1 - alpha`` times the previous one, so any positive ``alpha``
    converges. The ``n_rounds`` column holds the number of iterations run.
    """
    validate_pagerank_params(alpha)
    if alpha == 0 or tolerance < 1e-12:
        raise ValueError(
            "ranks settle only with a positive alpha and a tolerance of 1e-12 or more"
        )
    with LinkGraph.from_edges(edges, weight) as graph, _open_tracked_iterations(
        graph, alpha
    ) as (states, get_ranks):
        indexed_states = enumerate(islice(states, 1, None), start=1)
        n_iterations, converged = next(
            (n, state) for n, state in indexed_states if state.change < tolerance
        )
        return get_ranks(converged).select(
            "id", "rank", lit(n_iterations).alias("n_rounds")
        )
