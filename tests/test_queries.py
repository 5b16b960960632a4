"""Compare each catalog query with its reference SQL on generated, hand-built and empty tables."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ranksieve.plans import estimates
from ranksieve.plans.catalog import QUERIES, Query
from ranksieve.workspace import materialize
from tests import odd_tables
from tests.comparison import assert_same_table, run_sql
from tests.plan_guard import forbid_slow_operators


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if ``test_estimates`` covers it instead."""
    if query.__module__ == estimates.__name__ or query.__name__ == "store_split_plan":
        return None
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper()
    )


def test_plan_guard_detects_slow_operators_in_materialized_steps(spark):
    with forbid_slow_operators(), pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()


class QueryChecks:
    """Base class for query tests. Subclasses supply input tables via the ``data_dir`` fixture."""

    queries = QUERIES

    def pytest_generate_tests(self, metafunc):
        metafunc.parametrize("name", self.queries)

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        """Yield futures for the selected queries, run concurrently as small queries mostly wait."""

        def run_query(query: Query):
            reference_sql = get_reference_sql(query)
            return query(spark, data_dir).toArrow(), reference_sql and run_sql(
                reference_sql, data_dir
            )

        selected = [test for test in request.session.items if test.cls is cls]
        names = [test.callspec.params["name"] for test in selected]
        with forbid_slow_operators():
            pool = ThreadPoolExecutor(6)
            yield {name: pool.submit(run_query, cls.queries[name]) for name in names}
            pool.shutdown(cancel_futures=True)

    def test_query(self, results, name):
        actual, expected = results[name].result()
        if expected is not None:
            assert_same_table(actual, expected)


class TestGeneratedTables(QueryChecks):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, data_root):
        return f"{data_root}/sf0.001"


class TestOddTablesAsIfLarge(QueryChecks):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_dir, as_if_large):
        return odd_dir


class TestEmptyTables(QueryChecks):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})
