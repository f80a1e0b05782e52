"""Compile DAG manifests into validated task and edge tables for a scheduler to load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    size,
)

from tripmill.functions.text import (
    first_matching_label,
    has_blank,
    is_blank,
    array_or_empty,
)
from tripmill.functions.times import parse_iso_time
from tripmill.lineage.assets import build_dependency_edges, listed_jobs
from tripmill.lineage.catalog import content_error_conditions
from tripmill.lineage.dags import Dags
from tripmill.lineage.faults import find_output_conflicts
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows
from tripmill.sources.tables import DAG_EXTRAS_SCHEMA, write_table

# DAG manifest validation errors, in order of reporting precedence.
ERROR_CODES = [
    "bad_field",
    "no_jobs",
    "unknown_job",
    "repeated_job",
    "bad_asset",
    "producer_conflict",
    "cycle",
    "bad_settings",
]

# Default task launch settings, used when the DAG manifest omits them.
LAUNCH_DEFAULTS = {
    "conn_id": "spark_default",
    "driver_memory": "1g",
    "executor_memory": "1g",
}


def _dag_manifest_error() -> Column:
    """Return the first validation error detectable from the DAG manifest alone."""
    jobs = array_or_empty(col("jobs"))
    required_fields = array("spark.jars_env", "start_date", "schedule")
    array_cols = [
        array_or_empty(col(name))
        for name in ("tags", "spark.env_vars.var_name", "spark.env_vars.var_text")
    ]
    error_conditions = {
        "bad_field": is_blank(col("dag_id")) | has_blank(jobs),
        "no_jobs": size(jobs) == 0,
        "repeated_job": size(array_distinct(jobs)) < size(jobs),
        "bad_settings": has_blank(concat(required_fields, *array_cols)),
    }
    return first_matching_label(error_conditions)


def _find_listed_job_errors(
    dag_manifests: DataFrame, job_manifests: DataFrame
) -> DataFrame:
    """Return the first validation error, if any, that each listed job causes in its DAG."""
    content_errors = content_error_conditions()
    error_conditions = {
        "repeated_job": count("*") > 1,
        "bad_asset": bool_or(content_errors["bad_asset"]),
        "bad_settings": bool_or(
            content_errors["missing_application"] | content_errors["bad_argument"]
        ),
    }
    job_errors = job_manifests.groupBy("job_id").agg(
        first_matching_label(error_conditions).alias("fault"),
        lit(True).alias("is_defined"),
    )
    dag_jobs = LookupTable.of(job_errors).join(
        listed_jobs(dag_manifests), ["job_id"], "left"
    )
    return dag_jobs.selectExpr(
        "dag_file", "if(is_defined, fault, 'unknown_job') AS fault"
    )


def _find_first_errors(
    dag_manifests: DataFrame, job_manifests: DataFrame, dags: Dags
) -> DataFrame:
    """Return each manifest's ``dag_id``, listed job count and highest-precedence error (``fault``), if any."""
    job_and_graph_errors = (
        _find_listed_job_errors(dag_manifests, job_manifests)
        .unionByName(
            find_output_conflicts(dags.usage).selectExpr(
                "dag_file", "'producer_conflict' AS fault"
            )
        )
        .unionByName(
            dags.levels()
            .filter("level IS NULL")
            .selectExpr("dag_file", "'cycle' AS fault")
        )
    )
    manifest_errors = dag_manifests.select(
        "dag_file",
        "dag_id",
        size("jobs").alias("listed"),
        _dag_manifest_error().alias("fault"),
    )
    first_error = get(
        lit(ERROR_CODES),
        F.min(array_position(lit(ERROR_CODES), col("fault"))).cast("int") - 1,
    )
    return (
        manifest_errors.unionByName(job_and_graph_errors, allowMissingColumns=True)
        .groupBy("dag_file")
        .agg(
            F.max("dag_id").alias("dag_id"),
            F.max("listed").alias("listed"),
            first_error.alias("fault"),
        )
    )


def _build_tasks(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    array_cols = [
        array_or_empty(col(name)).alias(name)
        for name in ("arguments", "inputs", "outputs")
    ]
    return (
        listed_jobs(dag_manifests)
        .join(job_manifests, "job_id")
        .select("dag_file", "job_id", "description", "application", *array_cols)
    )


def launch_settings() -> list[Column]:
    """Return a DAG manifest's connection and memory settings as columns, with defaults applied."""
    return [
        coalesce(f"spark.{name}", lit(default)).alias(name)
        for name, default in LAUNCH_DEFAULTS.items()
    ]


def _dag_settings(dag_manifests: DataFrame) -> DataFrame:
    return dag_manifests.select(
        "dag_file",
        "dag_id",
        "description",
        "schedule",
        "start_date",
        parse_iso_time(col("start_date")).alias("starts_at"),
        coalesce("catchup", lit(False)).alias("catchup"),
        array_or_empty(col("tags")).alias("tags"),
        *launch_settings(),
        "spark.jars_env",
        "spark.env_vars",
        *[name for name in DAG_EXTRAS_SCHEMA if name in dag_manifests.columns],
    )


def compile_dags(
    dag_manifests: DataFrame, job_manifests: DataFrame, folder: str
) -> DataFrame:
    """Validate the manifests, write four tables under the new directory ``folder`` and return the report.

    ``dags``, ``tasks`` and ``edges`` describe the valid DAGs, with defaults applied. ``report`` contains
    the status of every file and, for valid ones, the number of tasks and edges written. An invalid manifest
    does not block the others. Valid manifests are deduplicated by ``dag_id``: the last file in sort order
    is kept and the others are marked ``replaced``.
    """
    dags = Dags.of(dag_manifests, job_manifests)
    validation_results = checkpoint_rows(
        _find_first_errors(dag_manifests, job_manifests, dags)
    )
    deduped_files = (
        validation_results.filter("fault IS NULL")
        .groupBy("dag_id")
        .agg(F.max("dag_file").alias("dag_file"))
    )
    valid_dags = write_table(
        _dag_settings(dag_manifests.join(deduped_files, "dag_file", "left_semi")),
        f"{folder}/dags",
    )
    valid_dags = valid_dags.select("dag_file", lit(0).alias("edges"))
    write_table(
        _build_tasks(
            dag_manifests.join(valid_dags, "dag_file", "left_semi"), job_manifests
        ),
        f"{folder}/tasks",
    )
    edges = write_table(
        build_dependency_edges(
            dags.usage.join(valid_dags, "dag_file", "left_semi"), DataFrame.join
        ),
        f"{folder}/edges",
    )
    edge_counts = (
        valid_dags.union(edges.select("dag_file", lit(1)))
        .groupBy("dag_file")
        .agg(F.sum("edges").alias("edge_count"))
    )
    report = validation_results.join(edge_counts, "dag_file", "left").selectExpr(
        "dag_file",
        "dag_id",
        "coalesce(fault, if(edge_count IS NULL, 'replaced', 'ok')) AS status",
        "if(edge_count IS NULL, NULL, bigint(listed)) AS task_count",
        "edge_count",
    )
    return write_table(report, f"{folder}/report")
