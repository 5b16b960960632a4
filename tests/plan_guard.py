"""Inspect the physical plan of every action a job runs, including intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

# Physical operators that do not scale to large inputs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow", "toPandas"),
    DataFrameWriter: ("json", "parquet", "save", "text"),
}


class Shuffle(NamedTuple):
    """The schema and compressed size of an exchange, and the schema of the action's result."""

    schema: str
    n_bytes: int
    result: str


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _iter_exchanges(node) -> Iterator:
    """Yield the shuffle exchanges in the executed plan subtree rooted at ``node``."""
    name, children = node.nodeName(), node.children()
    if name == "Exchange":
        yield node
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        yield from _iter_exchanges(
            node.plan() if name.endswith("Stage") else node.executedPlan()
        )
    for index in range(children.size()):
        yield from _iter_exchanges(children.apply(index))


@contextmanager
def _intercept_actions(callback: Callable[[DataFrame], None]) -> Iterator[None]:
    def wrap_action(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            callback(
                instance._df if isinstance(instance, DataFrameWriter) else instance
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every action in the block."""
    plans = []
    with _intercept_actions(lambda df: plans.append(_get_physical_plan(df))):
        yield plans


@contextmanager
def recorded_shuffles() -> Iterator[list[Shuffle]]:
    """Record shuffle metrics for every action in the block by executing each plan an extra time."""
    shuffles = []

    def record_shuffle_metrics(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute()
        for exchange in _iter_exchanges(plan):
            n_bytes = exchange.metrics().apply("shuffleBytesWritten").value()
            shuffle_schema = exchange.schema().catalogString()
            shuffles.append(Shuffle(shuffle_schema, n_bytes, df.schema.simpleString()))

    with _intercept_actions(record_shuffle_metrics):
        yield shuffles


def forbid_slow_operators() -> AbstractContextManager:
    """Make any action in the block fail if its plan has a forbidden operator."""

    def check_plan(df: DataFrame) -> None:
        plan = _get_physical_plan(df)
        violations = [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
        assert not violations, f"{violations} in\n{plan}"

    return _intercept_actions(check_plan)
