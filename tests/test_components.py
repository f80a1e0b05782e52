"""Tests for connected components on graphs with a supernode or very long paths, where results are known by construction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import CLUSTER_LIKE_CONFIG, make_df, collect_sorted_rows
from tripmill.operators import graph
from tripmill.operators.components import (
    SMALL_PART_EDGES,
    strong_components,
    weak_components,
)


def path(spark, start_node, end_node):
    return spark.range(start_node, end_node).selectExpr("id AS src", "id + 1 AS dst")


def summarize_components(components):
    """Return (min node, max node, size) for each component with more than one node."""
    summary = components.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*").alias("size")
    )
    return set(collect_sorted_rows(summary.filter("size > 1").drop("component")))


def test_giant_component_is_spread_across_partitions(spark, configure, monkeypatch):
    configure(CLUSTER_LIKE_CONFIG)
    monkeypatch.setattr(graph, "BROADCAST_LIMIT_LINKS", 0)
    star_edges = spark.range(1, 6_000).selectExpr("0L AS src", "id AS dst")
    components = weak_components(star_edges.union(path(spark, 5_999, 6_015)))

    assert summarize_components(components) == {(0, 6_015, 6_016)}
    assert max(
        collect_sorted_rows(components.groupBy(spark_partition_id()).count(), "count")
    ) < (4_000,)


def test_strong_components_scales_to_cycles_and_paths_above_single_task_limit(spark):
    size = SMALL_PART_EDGES + 1_000
    cycle_start, chorded_start, bridge_start, pair_start = (i * size for i in range(4))
    back_edges = [
        (chorded_start - 1, cycle_start),
        (bridge_start - 1, chorded_start),
        (chorded_start + 900, chorded_start + 5),
        (pair_start + 1, pair_start),
    ]
    connecting_edges = [
        (chorded_start + 70, bridge_start),
        (pair_start - 1, pair_start),
        (pair_start, pair_start + 1),
    ]
    duplicates_and_self_loops = [
        (cycle_start, cycle_start + 1),
        (bridge_start + 9, bridge_start + 9),
    ]
    extra_edges = make_df(
        spark,
        {"src": "bigint", "dst": "bigint"},
        back_edges + connecting_edges + duplicates_and_self_loops,
    )
    edges = reduce(
        DataFrame.union,
        [
            path(spark, start, start + size - 1)
            for start in (cycle_start, chorded_start, bridge_start)
        ],
        extra_edges,
    )

    expected = {
        (cycle_start, chorded_start - 1, size),
        (chorded_start, bridge_start - 1, size),
        (pair_start, pair_start + 1, 2),
    }
    assert summarize_components(strong_components(edges)) == expected
