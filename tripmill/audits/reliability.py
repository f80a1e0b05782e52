"""Reliability metrics for each DAG's jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from tripmill.functions.times import elapsed_seconds
from tripmill.operators.joins import LookupTable
from tripmill.operators.ordered import assign_range_slices, with_preceding_aggregates

COUNTS = ["run_count", "attempt_count", "failed_runs", "recovered_runs", "lost_seconds"]


def _summarize_executions(task_runs: DataFrame) -> DataFrame:
    """Aggregate attempts into the ``COUNTS`` metrics per run and job. The last attempt determines the outcome."""
    is_failed = col("outcome") == "failed"
    start = col("started_at")
    end = col("ended_at")
    final_outcome = max_by("outcome", struct("try_number", "attempt_id"))
    return task_runs.groupBy("run_id", "job_id").agg(
        lit(1).alias("run_count"),
        count("*").alias("attempt_count"),
        final_outcome.eqNullSafe("failed").cast("int").alias("failed_runs"),
        (final_outcome.eqNullSafe("success") & (count_if(is_failed) > 0))
        .cast("int")
        .alias("recovered_runs"),
        F.sum(
            when(is_failed & (end >= start), elapsed_seconds(start, end)).otherwise(0)
        ).alias("lost_seconds"),
    )


def job_reliability(dag_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Count runs, attempts, failed runs, recoveries on retry and seconds spent on failed attempts per DAG and job.

    ``longest_failure_streak`` counts consecutive failed runs, skipping runs that never attempted the job.
    Failures in a streak share the same count of preceding non-failed runs. Attempts with no matching run are ignored.
    """
    job_keys = ["dag_file", "job_id"]
    order_cols = ["run_after", "run_id"]
    executions = LookupTable.of(dag_runs.select("dag_file", *order_cols)).join(
        _summarize_executions(task_runs), ["run_id"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in COUNTS]
    return (
        with_preceding_aggregates(
            assign_range_slices(executions, [*job_keys, *order_cols]),
            job_keys,
            order_cols,
            sums={"streak": 1 - col("failed_runs")},
        )
        .groupBy(*job_keys, "streak")
        .agg(*sum_exprs)
        .groupBy(*job_keys)
        .agg(*sum_exprs, F.max("failed_runs").alias("longest_failure_streak"))
    )
