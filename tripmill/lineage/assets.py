"""DAG membership, asset usage and direct dependencies.

Names are matched exactly and null entries are ignored. Invalid manifests are not filtered out, and a
job with multiple definitions gets the union of their inputs and outputs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from tripmill.functions.text import first_matching_label, array_or_empty
from tripmill.operators.joins import fan_out_join, exceeds_pair_limit
from tripmill.operators.materialize import checkpoint_rows


def _explode_declarations(job_manifests: DataFrame) -> DataFrame:
    """Return ``declarations``, plus a row with null direction and asset per null entry or manifest without assets."""
    inputs = array_or_empty(col("inputs"))
    outputs = array_or_empty(col("outputs"))
    direction = "CASE WHEN asset IS NOT NULL THEN if(position < input_count, 'in', 'out') END AS direction"
    return (
        job_manifests.filter("job_id IS NOT NULL")
        .select(
            "job_id",
            size(inputs).alias("input_count"),
            concat(inputs, outputs).alias("assets"),
        )
        .select(
            "job_id",
            "input_count",
            posexplode_outer("assets").alias("position", "asset"),
        )
        .selectExpr("job_id", direction, "asset")
    )


def _aggregate_by_job_and_asset(entries: DataFrame) -> DataFrame:
    return entries.groupBy("job_id", "asset").agg(
        expr("count_if(direction = 'in') > 0 AS reads"),
        expr("count_if(direction = 'out') > 0 AS writes"),
        expr("count_if(direction = 'out') AS times_written"),
    )


def declarations(job_manifests: DataFrame) -> DataFrame:
    """Return ``job_id``, ``direction`` (``in`` or ``out``) and ``asset`` per input or output, keeping duplicates."""
    return _explode_declarations(job_manifests).filter("asset IS NOT NULL")


def job_assets(job_manifests: DataFrame) -> DataFrame:
    """Return one row per job and asset, with ``reads`` and ``writes`` flags and a ``times_written`` count."""
    return _aggregate_by_job_and_asset(declarations(job_manifests))


def defined_jobs(job_manifests: DataFrame) -> DataFrame:
    """Return the distinct job ids in the catalog."""
    return job_manifests.select("job_id").dropna().distinct()


def listed_jobs(dag_manifests: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode each DAG's deduplicated job list, with a zero-based ``position`` and any ``extra_columns``."""
    job_ids = array_distinct(array_compact("jobs"))
    return dag_manifests.select(
        "dag_file", *extra_columns, posexplode(job_ids).alias("position", "job_id")
    )


def member_assets(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return ``job_assets`` for each DAG's *members*: the ``listed_jobs`` that are defined in the catalog.

    A member without assets gets one row with a null asset and both ``reads`` and ``writes`` false.
    """
    return listed_jobs(dag_manifests).join(
        _aggregate_by_job_and_asset(_explode_declarations(job_manifests)), "job_id"
    )


def build_dependency_edges(
    usage: DataFrame, join_fn: Callable[..., DataFrame] = fan_out_join
) -> DataFrame:
    """Build producer-to-consumer edges from ``member_assets`` rows, with the number of shared assets.

    A regular join is sufficient as ``join_fn`` when no asset has multiple producers.
    """
    producers = usage.filter("writes").select(
        "dag_file", "asset", col("job_id").alias("producer")
    )
    consumers = usage.filter("reads").select(
        "dag_file", "asset", col("job_id").alias("consumer")
    )
    return (
        join_fn(producers, consumers, ["dag_file", "asset"])
        .filter(col("producer") != col("consumer"))
        .groupBy("dag_file", "producer", "consumer")
        .agg(count("*").alias("asset_count"))
    )


def lineage_edges(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return each DAG's dependency edges, from a job to every other job that reads one of its outputs.

    Join fan-out is measured per DAG only if some asset exceeds the pair limit across the whole catalog.
    """
    usage = member_assets(dag_manifests, job_manifests)
    is_hot_key = exceeds_pair_limit(
        expr("count_if(direction = 'in')"), expr("count_if(direction = 'out')")
    )
    if (
        declarations(job_manifests)
        .groupBy("asset")
        .agg(is_hot_key.alias("crowded"))
        .filter("crowded")
        .isEmpty()
    ):
        return build_dependency_edges(usage, DataFrame.join)
    return build_dependency_edges(checkpoint_rows(usage))


def dag_assets(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return one row per DAG and asset, flagging whether any job in the DAG ``reads`` or ``writes`` it."""
    usage = member_assets(dag_manifests, job_manifests).filter("asset IS NOT NULL")
    return usage.groupBy("dag_file", "asset").agg(
        bool_or("reads").alias("reads"), bool_or("writes").alias("writes")
    )


def asset_usage(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return each asset's producer, consumer and DAG counts, and its role."""
    job_usage = job_assets(job_manifests).select("asset", "reads", "writes")
    dag_usage = dag_assets(dag_manifests, job_manifests).select(
        "asset", lit(True).alias("in_dag")
    )
    roles = {"source": col("producer_count") == 0, "unread": col("consumer_count") == 0}
    return (
        job_usage.unionByName(dag_usage, allowMissingColumns=True)
        .groupBy("asset")
        .agg(
            count_if("writes").alias("producer_count"),
            count_if("reads").alias("consumer_count"),
            count_if("in_dag").alias("dag_count"),
        )
        .withColumn("role", first_matching_label(roles, "intermediate"))
    )


def cross_dag_dependencies(
    dag_manifests: DataFrame, job_manifests: DataFrame
) -> DataFrame:
    """Return DAG pairs where the upstream DAG writes an asset that the downstream DAG reads but does not write."""
    usage = checkpoint_rows(dag_assets(dag_manifests, job_manifests))
    upstream = usage.filter("writes").select(
        "asset", col("dag_file").alias("upstream_file")
    )
    downstream = usage.filter(~col("writes")).select(
        "asset", col("dag_file").alias("downstream_file")
    )
    return (
        fan_out_join(upstream, downstream, ["asset"])
        .groupBy("upstream_file", "downstream_file")
        .agg(count("*").alias("asset_count"), F.min("asset").alias("first_asset"))
    )
