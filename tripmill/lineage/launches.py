"""Launch configurations for each recorded run: every job's application, arguments and Spark settings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    lit,
    min_by,
    replace,
    struct,
    transform,
)

from tripmill.functions.text import is_blank, array_or_empty
from tripmill.lineage.assets import listed_jobs
from tripmill.lineage.catalog import escapes_repository
from tripmill.lineage.task_graphs import launch_settings
from tripmill.operators.joins import LookupTable, fan_out_join
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.run_periods import filter_valid_runs, with_periods
from tripmill.sources.tables import write_table


@dataclass(frozen=True)
class Launches:
    """Output tables: ready launches, launches with an invalid application, and runs with an invalid period."""

    ready: DataFrame
    refused: DataFrame
    refused_runs: DataFrame


def launch_templates(dag_manifests: DataFrame, job_manifests: DataFrame) -> DataFrame:
    """Return one launch template per DAG and job. If a job has multiple definitions, the first file is used.

    ``application_ok`` is false if the path is blank or escapes the repository. Environment variables
    are passed through unchanged: the launcher resolves connection details, so no password is stored.
    """
    application = col("application")
    definition = struct(
        application, array_compact(array_or_empty(col("arguments"))).alias("arguments")
    )
    jobs = job_manifests.groupBy("job_id").agg(
        min_by(definition, "job_file").alias("first")
    )
    jobs = jobs.select("job_id", "first.*").withColumn(
        "application_ok", ~(is_blank(application) | escapes_repository(application))
    )
    env_vars = array_or_empty(col("spark.env_vars")).alias("env_vars")
    dag_jobs = listed_jobs(
        dag_manifests, *launch_settings(), col("spark.jars_env"), env_vars
    ).drop("position")
    return LookupTable.of(jobs).join(dag_jobs, ["job_id"])


def _substitute_period(argument: Column) -> Column:
    for placeholder, bound in {
        "{first}": "period_start",
        "{last}": "period_end",
    }.items():
        argument = replace(argument, lit(placeholder), col(bound).cast("string"))
    return argument


def build_launches(dag_runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Join runs with a valid period to their DAG's templates, substituting ``{first}`` and ``{last}`` in arguments."""
    runs = filter_valid_runs(dag_runs).select(
        "dag_file", "run_id", "period_start", "period_end"
    )
    return (
        fan_out_join(runs, templates, ["dag_file"])
        .withColumn("arguments", transform("arguments", _substitute_period))
        .withColumn("argument_line", array_join("arguments", " "))
    )


def prepare_launches(
    dag_manifests: DataFrame,
    job_manifests: DataFrame,
    dag_runs: DataFrame,
    output_dir: str,
) -> Launches:
    """Write ``launches``, ``refused_launches`` and ``refused_runs`` to a new ``output_dir``.

    Rejected launches go to a separate table so that a launcher cannot start one by accident.
    """
    templates = checkpoint_rows(launch_templates(dag_manifests, job_manifests))
    invalid_runs = with_periods(dag_runs).filter("status != 'ok'")
    tables = {
        "launches": build_launches(dag_runs, templates.filter("application_ok")),
        "refused_launches": build_launches(
            dag_runs, templates.filter("NOT application_ok")
        ),
        "refused_runs": invalid_runs.select(
            "run_id", "dag_file", "first_date", "last_date", "status"
        ),
    }
    return Launches(
        *[write_table(df, f"{output_dir}/{name}") for name, df in tables.items()]
    )
