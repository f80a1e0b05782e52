"""Dependency graph for traversal, with numeric node ids and an edge count linear in the input size.

An asset with *p* producers and *c* consumers implies *p* x *c* dependencies. When *p* is greater than two,
they are routed through a virtual *relay* node, which needs only *p* + *c* edges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, monotonically_increasing_id

from tripmill.lineage.assets import defined_jobs, job_assets
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows


@dataclass(frozen=True)
class JobGraph:
    """Jobs with their ``node`` ids, their asset usage, and the edges between nodes.

    Relay nodes have negative ids. An edge's ``hops`` is 1 if its destination is a job and 0 if it is a relay.
    """

    jobs: DataFrame
    usage: DataFrame
    edges: DataFrame

    @classmethod
    def per_dag(cls, usage: DataFrame) -> Self:
        """Build a disjoint subgraph per DAG from ``member_assets``. A job gets a separate node in each of its DAGs."""
        members = usage.drop("asset", "reads", "writes", "times_written").distinct()
        return cls._build(members, usage, scope=["dag_file"])

    @classmethod
    def of_catalog(cls, job_manifests: DataFrame) -> Self:
        """Build a single graph of all jobs, regardless of DAG membership."""
        return cls._build(
            defined_jobs(job_manifests), job_assets(job_manifests), scope=[]
        )

    @classmethod
    def _build(cls, jobs: DataFrame, usage: DataFrame, scope: Sequence[str]) -> Self:
        job_key = [*scope, "job_id"]
        asset_key = [*scope, "asset"]
        # The generated ids depend on partitioning, so they must be checkpointed before use.
        jobs = checkpoint_rows(jobs.withColumn("node", monotonically_increasing_id()))
        usage_with_nodes = usage.join(jobs.select(*job_key, "node"), job_key)
        usage = checkpoint_rows(
            usage_with_nodes.select(*asset_key, "node", "reads", "writes")
        )
        return cls(jobs, usage, _build_edges(usage, asset_key))


def _build_edges(usage: DataFrame, asset_key: list[str]) -> DataFrame:
    intermediate_assets = (
        usage.groupBy(*asset_key)
        .agg(
            count_if("writes").alias("producers"),
            count_if("reads").alias("consumers"),
            expr("min(node) FILTER (WHERE writes) AS one"),
            expr("max(node) FILTER (WHERE writes) AS other"),
            expr("min(node) FILTER (WHERE writes AND reads) AS self_reader"),
        )
        .filter("producers > 0 AND consumers > 0")
    )
    # A producer that also reads the asset would create a false cycle through the relay, so one such
    # job keeps its direct edges. Any others already form a real cycle with it.
    source_nodes = "if(producers <= 2, array_distinct(array(one, other)), array_compact(array(relay, self_reader)))"
    with_relay_ids = intermediate_assets.withColumn(
        "relay", -1 - monotonically_increasing_id()
    )
    assets = with_relay_ids.selectExpr(
        *asset_key, "relay", f"{source_nodes} AS suppliers"
    )
    joined_usage = LookupTable.of(assets).join(usage, asset_key)
    job_edges = joined_usage.filter("reads").selectExpr(
        "explode(suppliers) AS src", "node AS dst", "1 AS hops"
    )
    relayed = joined_usage.filter("writes AND NOT array_contains(suppliers, node)")
    return job_edges.filter("src != dst").unionByName(
        relayed.selectExpr("node AS src", "relay AS dst", "0 AS hops")
    )
