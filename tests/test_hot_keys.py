"""Tests that skewed keys are distributed across tasks without changing the results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ranksieve.operators.graph import related
from ranksieve.operators.graph.edges import degrees
from ranksieve.operators.graph.link_graph import LinkGraph
from ranksieve.operators.ordering import ordered_scan
from ranksieve.operators.skew import lookup_join
from tests.comparison import assert_same_table


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast joins and partition coalescing, which hide skew on small inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_share(df: DataFrame) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_and_null_keys(spark, plain_shuffles, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id % 1000 END AS k"
    df = spark.range(90_000).selectExpr(key_expr, "id")
    lookup = spark.range(0, 1000, 2).selectExpr("id AS k", "-id AS value")

    joined = lookup_join(df, lookup, "k", how)

    assert max_partition_share(df.join(lookup, "k", how)) > 0.33
    assert max_partition_share(joined) < 0.25
    assert_same_table(joined.toArrow(), df.join(lookup, "k", how).toArrow())


def test_lookup_join_matches_hot_keys_across_integer_types(spark, plain_shuffles):
    df = spark.range(30_000).selectExpr("7 AS k", "id")
    lookup = spark.sql(f"SELECT * FROM VALUES 7L, {2**40} AS t(k)")
    assert lookup_join(df, lookup, "k").count() == 30_000


def test_lookup_join_preserves_existing_salt_column(spark, plain_shuffles):
    df = spark.range(30_000).selectExpr("7L AS k", "id AS _salt")
    assert_same_table(
        lookup_join(df, spark.range(9).toDF("k"), "k").toArrow(), df.toArrow()
    )


def test_hub_links_and_duplicate_links_are_spread_across_partitions(
    spark, plain_shuffles
):
    edges = spark.range(90_000).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS src", "if(id % 3 = 1, 7, id + 10) AS dst"
    )
    with LinkGraph.from_edges(edges) as graph:
        messages = graph.send(graph.vertices.select("id")).filter("src != dst")
        assert max_partition_share(messages) < 0.25
        sums = messages.groupBy("src").agg(F.sum("probability").alias("p"))
        assert sums.agg(F.min("p"), F.max("p")).first() == pytest.approx((1, 1))


def test_links_stay_partitioned_by_source_when_vertex_data_exceeds_broadcast_limit(
    spark,
):
    edges = spark.range(1000).selectExpr("id AS src", "id * 7 % 1000 AS dst")
    with LinkGraph.from_edges(edges, vertex_bytes=1 << 20) as graph:
        messages = graph.send(graph.vertices.select("id")).withColumn(
            "task", spark_partition_id()
        )
        assert messages.select("src", "task").distinct().count() == 1000


def test_index_out_links_uses_ordered_scan_only_for_hubs(spark, monkeypatch):
    edges = spark.range(24_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS src", "id % 700 * 2 AS dst"
    )
    scanned_counts = []

    def spy_ordered_scan(links, *args, **kwargs):
        scanned_counts.append(links.count())
        return ordered_scan(links, *args, **kwargs)

    monkeypatch.setattr(related, "ordered_scan", spy_ordered_scan)
    indexed = related._index_out_links(edges, degrees(edges).select("id", "out_degree"))

    link_no = "row_number() OVER (PARTITION BY src ORDER BY dst) - 1L AS link_no"
    expected = edges.selectExpr("src AS id", link_no, "dst")
    assert scanned_counts == [12_000]
    assert sorted(indexed.drop("dst_degree").collect()) == sorted(expected.collect())


@pytest.mark.parametrize("keys", [["k"], []])
def test_ordered_scan_matches_window_functions(spark, plain_shuffles, keys):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, 5, id % 11) AS k",
        "id % 4 AS tied",
        "id",
        "if(id % 7 = 0, NULL, id % 5 - 2) AS amount",
        "if(id % 1001 = 500, id, NULL) AS rare",
    )
    actual = ordered_scan(
        df,
        keys,
        ["tied", "id"],
        running={"so_far": "amount"},
        previous={"before": "rare"},
        following={"after": "rare"},
    )
    over_clause = f"OVER (PARTITION BY {keys[0] if keys else 'NULL'} ORDER BY tied, id)"
    expected = df.selectExpr(
        "*",
        f"coalesce(sum(amount) {over_clause}, 0) AS so_far",
        f"lag(rare) IGNORE NULLS {over_clause} AS before",
        f"lead(rare) IGNORE NULLS {over_clause} AS after",
    )
    assert_same_table(actual.toArrow(), expected.toArrow())
    assert max_partition_share(actual.filter("so_far IS DISTINCT FROM 1e9")) < 0.25
