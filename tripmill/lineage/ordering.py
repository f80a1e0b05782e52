"""Job ordering within each DAG: topological levels, cycles, reachability and critical path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr

from tripmill.lineage.dags import Dags
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.ordered import exact_percentiles


def lineage_levels(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return the topological level of each unblocked job. In level order, every job runs after its producers."""
    return Dags.of(dag_manifests, job_manifests).levels().filter("level IS NOT NULL")


def blocked_jobs(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return the jobs in or downstream of a cycle, each with its number of blocked producers."""
    return Dags.of(dag_manifests, job_manifests).blocked()


def job_reach(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Count each job's transitive upstream and downstream jobs within its DAG, excluding itself."""
    return Dags.of(dag_manifests, job_manifests).reach()


def median_durations(task_runs: DataFrame) -> DataFrame:
    """Return each job's median successful attempt duration in whole seconds (lower median for even counts)."""
    succeeded = task_runs.filter("outcome = 'success' AND ended_at >= started_at")
    durations = succeeded.selectExpr(
        "job_id", "bigint(ended_at - started_at) AS seconds"
    )
    medians = exact_percentiles(durations, ["job_id"], {"median": ("seconds", 50)})
    return medians.selectExpr("job_id", "bigint(median) AS duration_seconds")


def critical_path(
    dag_manifests: DataFrame, job_manifests: DataFrame, task_runs: DataFrame
) -> DataFrame:
    """Return the earliest start and slack of every job, skipping DAGs that contain a cycle.

    Each job uses its median duration, or zero if it has never succeeded. Slack is the DAG's finish
    time minus the longest path through the job, so jobs on the critical path have zero slack.
    """
    timings = Dags.of(dag_manifests, job_manifests).timings(median_durations(task_runs))
    path_lengths = checkpoint_rows(
        timings.withColumn("through", expr("before + duration_seconds + after"))
    )
    finish_times = path_lengths.groupBy("dag_file").agg(
        F.max("through").alias("finish"),
        bool_and(col("through").isNotNull()).alias("acyclic"),
    )
    acyclic_timings = LookupTable.of(finish_times.filter("acyclic")).join(
        path_lengths, ["dag_file"]
    )
    return acyclic_timings.selectExpr(
        "dag_file",
        "job_id",
        "duration_seconds",
        "before AS earliest_start",
        "finish - through AS slack_seconds",
    )
