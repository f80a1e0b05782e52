"""Analyze DAG run and task attempt history against DAG lineage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    struct,
)

from tripmill.functions.text import first_matching_label
from tripmill.lineage.assets import job_assets, lineage_edges
from tripmill.lineage.dags import Dags
from tripmill.operators.joins import LookupTable, fan_out_join, null_safe_join
from tripmill.operators.materialize import checkpoint_rows


def premature_starts(
    dag_manifests: DataFrame,
    job_manifests: DataFrame,
    dag_runs: DataFrame,
    task_runs: DataFrame,
) -> DataFrame:
    """Return task attempts that started before all of their producers had succeeded in the same run."""
    first_successes = (
        task_runs.filter("outcome = 'success'")
        .groupBy("run_id", col("job_id").alias("producer"))
        .agg(F.min("ended_at").alias("ready_at"))
    )
    edges = checkpoint_rows(
        lineage_edges(dag_manifests, job_manifests).withColumnRenamed(
            "consumer", "job_id"
        )
    )
    attempts = task_runs.filter("started_at IS NOT NULL").select(
        "attempt_id", "run_id", "job_id", "started_at"
    )
    dependencies = fan_out_join(
        attempts.join(dag_runs.select("run_id", "dag_file"), "run_id"),
        edges,
        ["dag_file", "job_id"],
    )
    # The other two joins do not fan out, so AQE handles their skewed keys. AQE only splits a skewed join when
    # both sides read directly from a shuffle; the null-safe join keys force a shuffle after the aggregation.
    return (
        null_safe_join(dependencies, first_successes, ["run_id", "producer"], "left")
        .filter("ready_at IS NULL OR ready_at > started_at")
        .groupBy("attempt_id", "run_id", "job_id")
        .agg(
            count("*").alias("unready_count"), F.min("producer").alias("first_unready")
        )
    )


def jobs_to_resume(
    dag_manifests: DataFrame,
    job_manifests: DataFrame,
    dag_runs: DataFrame,
    task_runs: DataFrame,
) -> DataFrame:
    """Return the minimal set of jobs to rerun for each run to complete consistently, with a reason per job.

    A job is ``not_started`` if it has no attempts and ``unfinished`` if its latest attempt did not succeed.
    A successful job is also rerun, with reason ``upstream``, if it depends on such a job directly or transitively.
    """
    dags = Dags.of(dag_manifests, job_manifests)
    last_attempt = F.max(
        struct(
            "try_number",
            "attempt_id",
            col("outcome").eqNullSafe("success").alias("succeeded"),
        )
    )
    outcomes = task_runs.groupBy("run_id", "job_id").agg(
        last_attempt["succeeded"].alias("succeeded")
    )
    reason = first_matching_label(
        {"not_started": col("succeeded").isNull(), "unfinished": ~col("succeeded")}
    )
    dag_jobs = dags.usage.select("dag_file", "job_id").distinct()
    incomplete_jobs = checkpoint_rows(
        fan_out_join(dag_runs.select("dag_file", "run_id"), dag_jobs, ["dag_file"])
        .join(outcomes, ["run_id", "job_id"], "left")
        .select("run_id", "dag_file", "job_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
    dependent_jobs = dags.dependents(incomplete_jobs).withColumn(
        "reason", lit("upstream")
    )
    return incomplete_jobs.drop("dag_file").unionByName(dependent_jobs)


def stale_jobs(job_manifests: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return jobs with an input written after their last successful attempt started, across all DAGs.

    Their outputs are stale until they rerun. A job's own writes are ignored; otherwise every job that
    updates a table in place would mark itself stale. To support this, the two latest writers of each asset
    are kept (map-side first), and each reader is compared with the latest writer other than itself.
    """
    last_successes = (
        task_runs.filter("outcome = 'success'")
        .groupBy("job_id")
        .agg(
            F.max("started_at").alias("last_read_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )
    usage = LookupTable.of(last_successes).join(job_assets(job_manifests), ["job_id"])
    writer_rank = row_number().over(
        Window.partitionBy("asset").orderBy(desc("last_ended_at"), "job_id")
    )
    latest_writes = (
        usage.filter("writes")
        .withColumn("place", writer_rank)
        .filter("place <= 2")
        .groupBy("asset")
        .agg(
            min_by("job_id", "place").alias("last_writer"),
            F.max("last_ended_at").alias("last_write"),
            expr("max(last_ended_at) FILTER (WHERE place = 2) AS previous_write"),
        )
    )
    return (
        LookupTable.of(latest_writes)
        .join(usage.filter("reads"), ["asset"])
        .withColumn(
            "written_at", expr("if(job_id = last_writer, previous_write, last_write)")
        )
        .filter("written_at > last_read_at")
        .groupBy("job_id", "last_read_at")
        .agg(
            count("*").alias("newer_inputs"),
            F.max("written_at").alias("last_written_at"),
        )
    )
