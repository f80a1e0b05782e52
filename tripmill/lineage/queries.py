"""Entry points that run the lineage analyses on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.lineage import (
    assets,
    catalog,
    faults,
    impact,
    launches,
    ordering,
    provenance,
    run_history,
    schedules,
    task_graphs,
)
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import read_table, write_table

TRIPS_ASSET = "warehouse://store.invalid/rides/trips"
NOW = datetime(2015, 12, 1, 3)


def _read_manifests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dag_manifests"), read_table(
        spark, data_dir, "job_manifests"
    )


def _read_run_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dag_runs"), read_table(
        spark, data_dir, "task_runs"
    )


def load_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid job manifests as a catalog and return the status of every manifest."""
    return catalog.publish_catalog(
        read_table(spark, data_dir, "job_manifests"), make_unique_path(spark, "catalog")
    )


def compile_dags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid DAG manifests as tasks and edges and return the status of every manifest."""
    return task_graphs.compile_dags(
        *_read_manifests(spark, data_dir), make_unique_path(spark, "dags")
    )


def producer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that the jobs of one DAG declare as an output more than once."""
    return faults.producer_conflicts(*_read_manifests(spark, data_dir))


def unknown_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs listed in a DAG but not defined in any manifest."""
    return faults.unknown_jobs(*_read_manifests(spark, data_dir))


def duplicate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs defined more than once or listed more than once in a DAG."""
    return faults.duplicate_jobs(*_read_manifests(spark, data_dir))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DAG's producer-to-consumer edges, derived from its jobs' inputs and outputs."""
    return assets.lineage_edges(*_read_manifests(spark, data_dir))


def asset_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and DAGs that use each asset, and identify external sources and unread assets."""
    return assets.asset_usage(*_read_manifests(spark, data_dir))


def cross_dag_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependencies between DAGs, which job ordering within a DAG does not enforce."""
    return assets.cross_dag_dependencies(*_read_manifests(spark, data_dir))


def lineage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topological level at which each job in a DAG can run, after all its producers."""
    return ordering.lineage_levels(*_read_manifests(spark, data_dir))


def blocked_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that can never start because they are in or downstream of a dependency cycle."""
    return ordering.blocked_jobs(*_read_manifests(spark, data_dir))


def job_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's transitive upstream and downstream jobs within its DAG."""
    return ordering.job_reach(*_read_manifests(spark, data_dir))


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's earliest start and slack within its DAG, based on median job durations."""
    return ordering.critical_path(
        *_read_manifests(spark, data_dir), read_table(spark, data_dir, "task_runs")
    )


def downstream_impact(
    spark: SparkSession, data_dir: str, changed_asset: str = TRIPS_ASSET
) -> DataFrame:
    """Return the jobs to rerun after ``changed_asset`` (the trips table by default) is corrected."""
    return impact.downstream_impact(
        read_table(spark, data_dir, "job_manifests"), changed_asset
    )


def upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external source tables upstream of each job, with their distance in hops."""
    return impact.upstream_sources(read_table(spark, data_dir, "job_manifests"))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that form dependency cycles, within or across DAGs."""
    return impact.lineage_cycles(read_table(spark, data_dir, "job_manifests"))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into connected components that can be scheduled or migrated independently."""
    return impact.lineage_components(read_table(spark, data_dir, "job_manifests"))


def premature_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task attempts that started before their producers succeeded and therefore read stale tables."""
    return run_history.premature_starts(
        *_read_manifests(spark, data_dir), *_read_run_history(spark, data_dir)
    )


def resume_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs to rerun so that each failed or stopped run completes consistently."""
    return run_history.jobs_to_resume(
        *_read_manifests(spark, data_dir), *_read_run_history(spark, data_dir)
    )


def stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose outputs are stale because their inputs were rewritten after their last success."""
    job_manifests = read_table(spark, data_dir, "job_manifests")
    task_runs = read_table(spark, data_dir, "task_runs")
    return run_history.stale_jobs(job_manifests, task_runs)


def run_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's job launches, including those rejected for an invalid application."""
    runs = read_table(spark, data_dir, "dag_runs")
    output_dir = make_unique_path(spark, "launches")
    launch_tables = launches.prepare_launches(
        *_read_manifests(spark, data_dir), runs, output_dir
    )
    return launch_tables.ready.unionByName(launch_tables.refused).select(
        "run_id",
        "job_id",
        "application",
        "application_ok",
        "argument_line",
        *task_graphs.LAUNCH_DEFAULTS
    )


def read_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the provenance of each attempt's inputs: source write, and failed and active write counts."""
    job_manifests = read_table(spark, data_dir, "job_manifests")
    task_runs = read_table(spark, data_dir, "task_runs")
    return write_table(
        provenance.read_provenance(job_manifests, task_runs),
        make_unique_path(spark, "provenance"),
    )


def dag_schedules(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each DAG's first, latest and next scheduled run, and how many runs a scheduler would start at ``now``."""
    return schedules.dag_schedules(read_table(spark, data_dir, "dag_manifests"), now)
