"""Audit queries that run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import mart, reliability, runs, sample, trips
from tripmill.operators.daily_stats import compute_daily_trip_stats, filter_loaded_as_of
from tripmill.operators.run_periods import with_periods
from tripmill.sources.monthly_table import Mart
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import read_table

LAST_BUILD = datetime(2015, 10, 16, 3)
LAST_RUN_DAY = date(2015, 11, 1)


def reconcile_mart(
    spark: SparkSession, data_dir: str, built_at: datetime = LAST_BUILD
) -> DataFrame:
    """Build a mart as of ``built_at`` and reconcile its daily totals against all trips loaded so far."""
    source_trips = read_table(spark, data_dir, "trips")
    stored_mart = Mart(spark, make_unique_path(spark, "mart"))
    stored_mart.append(
        compute_daily_trip_stats(
            filter_loaded_as_of(source_trips, built_at), processed_at=built_at
        )
    )
    return mart.reconcile_days(source_trips, stored_mart.read())


def mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full rebuild by flagging missing, orphaned, duplicate and miscounted mart rows."""
    return mart.mart_drift(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "stored_stats"),
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart date ranges that need a backfill, with the reason for each."""
    return mart.backfill_plan(
        read_table(spark, data_dir, "trips"),
        read_table(spark, data_dir, "stored_stats"),
    )


def resolve_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate each recorded run's date range from its parameters."""
    resolved_runs = with_periods(read_table(spark, data_dir, "dag_runs"))
    return resolved_runs.select(
        "run_id", "status", "period_start", "period_end", "day_count"
    )


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected mart row and trip counts for each run, and flag runs with no data."""
    return runs.control_totals_by_run(
        read_table(spark, data_dir, "dag_runs"), read_table(spark, data_dir, "trips")
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same DAG that overwrote the same dates."""
    return runs.overlapping_runs(read_table(spark, data_dir, "dag_runs"))


def uncovered_days(
    spark: SparkSession, data_dir: str, as_of: date = LAST_RUN_DAY
) -> DataFrame:
    """Find date ranges that each DAG's daily schedule skipped and that have not been backfilled."""
    dag_manifests = read_table(spark, data_dir, "dag_manifests")
    dag_runs = read_table(spark, data_dir, "dag_runs")
    return runs.uncovered_days(dag_manifests, dag_runs, as_of)


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the mart's input measures by day: nulls, NaNs, zeros, negatives and value range."""
    return trips.trip_profile(read_table(spark, data_dir, "trips"))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, keeping the most recently loaded record for each trip ID."""
    return trips.latest_deliveries(read_table(spark, data_dir, "trips"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late-arriving trips the nightly run misses and the lookback a rebuild needs to include them."""
    return trips.late_arrivals(read_table(spark, data_dir, "trips"))


def unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognised zone spellings that split mart rows, with the likely match in the zone lookup table."""
    return trips.unknown_zones(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "city_zones")
    )


def outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose length or cost is an outlier for their zone and distorts its averages."""
    return trips.outlier_trips(read_table(spark, data_dir, "trips"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted random sample of 20 trips per zone and month."""
    return sample.audit_sample(read_table(spark, data_dir, "trips"))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, recoveries on retry, time lost and the longest failure streak per DAG and job."""
    dag_runs = read_table(spark, data_dir, "dag_runs")
    task_runs = read_table(spark, data_dir, "task_runs")
    return reliability.job_reliability(dag_runs, task_runs)
