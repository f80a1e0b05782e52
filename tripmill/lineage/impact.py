"""Lineage across the whole job catalog, regardless of DAG membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tripmill.lineage.job_graph import JobGraph
from tripmill.operators.components import strong_components, weak_components
from tripmill.operators.graph import Graph
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows


def _min_hops_from(graph: JobGraph, readers: DataFrame, *tags: str) -> DataFrame:
    """Return the jobs reachable from ``readers`` with their minimum ``hops``, starting at 1 for the readers."""
    seeds = readers.select("node", *tags, lit(1).alias("value"))
    reachable = Graph.of(graph.edges).propagate(
        seeds, F.min, col("value") + col("hops"), tags
    )
    return reachable.withColumnRenamed("value", "hops").join(graph.jobs, "node")


def downstream_impact(job_manifests: DataFrame, changed_asset: str) -> DataFrame:
    """Return every job to rerun after ``changed_asset`` is corrected, with its nearest affected producer.

    ``via_job`` is null for direct readers. Ties between producers are broken by the smallest job id.
    """
    graph = JobGraph.of_catalog(job_manifests)
    reads = graph.usage.filter("reads")
    writes = graph.usage.filter("writes")
    affected = checkpoint_rows(
        _min_hops_from(graph, reads.filter(col("asset") == changed_asset))
    )
    via_by_asset = (
        writes.join(affected, "node")
        .groupBy("asset")
        .agg(F.min(struct("hops", "job_id")).alias("via"))
    )
    via_by_job = (
        LookupTable.of(via_by_asset)
        .join(reads, ["asset"])
        .groupBy("node")
        .agg(F.min("via").alias("via"))
    )
    via_job = when(col("hops") > 1, col("via.job_id")).alias("via_job")
    return affected.join(via_by_job, "node", "left").select("job_id", "hops", via_job)


def upstream_sources(job_manifests: DataFrame) -> DataFrame:
    """Return the source assets (those with no producer) that each job depends on, directly or transitively."""
    graph = JobGraph.of_catalog(job_manifests)
    produced_assets = LookupTable.of(
        graph.usage.filter("writes").select("asset").distinct()
    )
    readers = produced_assets.join(graph.usage.filter("reads"), ["asset"], "left_anti")
    return _min_hops_from(graph, readers, "asset").select(
        "job_id", col("asset").alias("source_asset"), "hops"
    )


def _label_components(jobs: DataFrame, id_column: str, size_column: str) -> DataFrame:
    """Label each job with its component's smallest job id and job count."""
    jobs = checkpoint_rows(jobs.select("job_id", "component"))
    components = jobs.groupBy("component").agg(
        F.min("job_id").alias(id_column), count("*").alias(size_column)
    )
    return LookupTable.of(components).join(jobs, ["component"]).drop("component")


def lineage_cycles(job_manifests: DataFrame) -> DataFrame:
    """Return the jobs in dependency cycles, grouped by strongly connected component. Self-loops are ignored."""
    graph = JobGraph.of_catalog(job_manifests)
    jobs = graph.jobs.join(strong_components(graph.edges), "node")
    return _label_components(jobs, "cycle_id", "cycle_size").filter(
        col("cycle_size") > 1
    )


def lineage_components(job_manifests: DataFrame) -> DataFrame:
    """Group the catalog's jobs into weakly connected components."""
    graph = JobGraph.of_catalog(job_manifests)
    jobs = graph.jobs.join(weak_components(graph.edges), "node", "left")
    return _label_components(
        jobs.withColumn("component", coalesce("component", "node")),
        "group_id",
        "group_size",
    )
