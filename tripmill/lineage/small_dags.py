"""Graph traversals for DAGs known to be small, using a single shuffle regardless of depth.

Each function takes ``member_assets`` rows and has an equivalent in ``large_dags`` that returns the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sha2, sort_array, struct, to_json, unhex

from tripmill.operators.groups import map_small_groups
from tripmill.operators.joins import fan_out_join
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.wiring import JobDependencyGraph

_USAGE_COLUMNS = ["job_id", "asset", "reads", "writes"]
_MEMBER_KEYS = ["dag_file", "job_id"]


def levels(usage: DataFrame) -> DataFrame:
    """Compute each job's topological ``level`` in its DAG: the number of jobs on its longest upstream path."""

    def compute_levels(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "dag_file")
        level = graph.longest_paths(np.ones(len(graph.jobs), np.int32))
        return graph.jobs.select(_MEMBER_KEYS).append_column("level", level)

    schema = "dag_file string, job_id string, level int"
    return map_small_groups(
        usage.select("dag_file", *_USAGE_COLUMNS), "dag_file", compute_levels, schema
    )


def blocked(usage: DataFrame) -> DataFrame:
    """Return jobs in or downstream of a cycle, with their ``blocked_producers`` count."""

    def find_blocked_jobs(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "dag_file")
        is_blocked = np.array(graph.longest_paths(np.ones(len(graph.jobs))).is_null())
        counts = graph.count_jobs(
            lambda self_mask: graph.from_producers(self_mask * is_blocked) & ~self_mask
        )
        return (
            graph.jobs.select(_MEMBER_KEYS)
            .append_column("blocked_producers", counts)
            .filter(is_blocked)
        )

    schema = "dag_file string, job_id string, blocked_producers bigint"
    return map_small_groups(
        usage.select("dag_file", *_USAGE_COLUMNS), "dag_file", find_blocked_jobs, schema
    )


def timings(usage: DataFrame) -> DataFrame:
    """Return each job's ``duration_seconds`` and the durations of the longest paths ``before`` and ``after`` it."""

    def compute_timings(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "dag_file")
        durations = graph.jobs["duration_seconds"].to_numpy()
        return (
            graph.jobs.select([*_MEMBER_KEYS, "duration_seconds"])
            .append_column("before", graph.longest_paths(durations))
            .append_column("after", graph.reversed().longest_paths(durations))
        )

    schema = "dag_file string, job_id string, duration_seconds bigint, before bigint, after bigint"
    return map_small_groups(
        usage.select("dag_file", *_USAGE_COLUMNS, "duration_seconds"),
        "dag_file",
        compute_timings,
        schema,
    )


def reach(usage: DataFrame) -> DataFrame:
    """Count each job's transitive ``upstream_jobs`` and ``downstream_jobs`` within its DAG."""

    def count_ancestors(graph: JobDependencyGraph) -> pa.Array:
        return graph.count_jobs(
            lambda self_mask: graph.inherited(self_mask) ^ self_mask
        )

    def count_reachable_jobs(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "dag_file")
        return (
            graph.jobs.select(_MEMBER_KEYS)
            .append_column("upstream_jobs", count_ancestors(graph))
            .append_column("downstream_jobs", count_ancestors(graph.reversed()))
        )

    schema = (
        "dag_file string, job_id string, upstream_jobs bigint, downstream_jobs bigint"
    )
    return map_small_groups(
        usage.select("dag_file", *_USAGE_COLUMNS),
        "dag_file",
        count_reachable_jobs,
        schema,
    )


def dependents(usage: DataFrame, open_jobs: DataFrame) -> DataFrame:
    """For each run, return the other jobs downstream of its ``open_jobs`` (``run_id``, ``dag_file``, ``job_id``).

    Runs of a DAG with the same open jobs are deduplicated into one ``case``. Each case is traversed once,
    on its own replica of the DAG.
    """

    def find_dependents(batch: pa.Table) -> pa.Table:
        graph = JobDependencyGraph.of(batch, "case")
        is_open = np.bincount(graph.job, weights=batch["is_open"].to_numpy()) > 0
        return graph.jobs.select(["case", "job_id"]).filter(
            graph.inherited(is_open) & ~is_open
        )

    runs = open_jobs.groupBy("run_id", "dag_file").agg(
        sort_array(collect_list("job_id")).alias("open")
    )
    runs = checkpoint_rows(
        runs.withColumn("case", unhex(sha2(to_json(struct("dag_file", "open")), 256)))
    )
    cases = runs.drop("run_id").distinct()
    case_usage = fan_out_join(
        cases.drop("open"), usage.select("dag_file", *_USAGE_COLUMNS), ["dag_file"]
    )
    open_flags = cases.selectExpr(
        "case",
        "explode(open) AS job_id",
        "false AS reads",
        "false AS writes",
        "true AS is_open",
    )
    graph_rows = case_usage.selectExpr(
        "case", *_USAGE_COLUMNS, "false AS is_open"
    ).unionByName(open_flags, allowMissingColumns=True)
    dependent_jobs = checkpoint_rows(
        map_small_groups(
            graph_rows, "case", find_dependents, "case binary, job_id string"
        )
    )
    return fan_out_join(runs.select("case", "run_id"), dependent_jobs, ["case"]).drop(
        "case"
    )
