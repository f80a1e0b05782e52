"""Run the write jobs end to end against a directory of input tables.

Each function is a dry run: it leaves the inputs unchanged, writes to a new directory on shared
storage and returns the stored output. Use the command line to run the same jobs against
tables of your choice.
"""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.operators.daily_stats import compute_daily_trip_stats
from tripmill.period import Period
from tripmill.plans import (
    chain,
    compact,
    corrections,
    history,
    intake,
    payments,
    refresh,
    replay,
)
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import (
    DAILY_STATS_SCHEMA,
    MART_KEY_SCHEMA,
    TRIP_RECORD_SCHEMA,
    read_table,
)

log = logging.getLogger(__name__)

RUN_TIME = datetime(2015, 12, 1, 3)
NIGHTLY_RUN_TIMES = (
    datetime(2015, 8, 31, 3),
    datetime(2015, 9, 1, 3),
    datetime(2015, 9, 2, 3),
)
REFRESH_TIMES = (datetime(2015, 10, 1, 3), datetime(2015, 10, 2, 3))


def create_mart_working_copy(spark: SparkSession, data_dir: str) -> Mart:
    """Copy the ``stored_stats`` table into a new mart that is safe to modify."""
    mart = Mart(spark, make_unique_path(spark, "mart"))
    mart.append(read_table(spark, data_dir, "stored_stats"))
    return mart


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_times: Iterable[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Return a new mart after an initial full build and incremental refreshes of dates with newly loaded trips."""
    work_dir = make_unique_path(spark, "refresh")
    mart = Mart(spark, f"{work_dir}/mart")
    for run_time in run_times:
        refresh.refresh(
            read_table(spark, data_dir, "trips"), mart, f"{work_dir}/ledger", run_time
        )
    return mart.read().select(*DAILY_STATS_SCHEMA)


def delete_period(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2015-07-25",
    last_date: str = "2015-09-07",
) -> DataFrame:
    """Return the mart after deleting an inclusive date range."""
    period = Period.parse(first_date, last_date)
    mart = create_mart_working_copy(spark, data_dir)
    mart.delete_period(period)
    return mart.read()


def compact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after deduplicating it to the latest row per date and zone."""
    mart = create_mart_working_copy(spark, data_dir)
    compact.compact(mart)
    return mart.read()


def replay_runs(
    spark: SparkSession, data_dir: str, dag_file: str = "dags/zone_stats.yaml"
) -> DataFrame:
    """Replay all recorded runs of a DAG and return the mart, with the ID of the run that wrote each row."""
    runs = read_table(spark, data_dir, "dag_runs").filter(col("dag_file") == dag_file)
    mart = Mart(spark, make_unique_path(spark, "mart"), replay.REPLAYED_STATS_SCHEMA)
    rejected_runs = replay.replay_runs(runs, read_table(spark, data_dir, "trips"), mart)
    log.info("refused %d runs of %s for their period", rejected_runs.count(), dag_file)
    return mart.read().select(
        *MART_KEY_SCHEMA, "trip_count", "avg_total_amount", "run_id"
    )


def chained_marts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the daily and monthly marts in dependency order and return the monthly mart."""
    work_dir = make_unique_path(spark, "chain")
    daily_mart = Mart(spark, f"{work_dir}/daily")
    monthly_mart = Mart(spark, f"{work_dir}/monthly", chain.MONTHLY_STATS_SCHEMA)
    chain.run_in_dependency_order(
        chain.build_mart_jobs(
            read_table(spark, data_dir, "trips"), daily_mart, monthly_mart, run_time
        )
    )
    return (
        monthly_mart.read()
        .select("pickup_month", *chain.MONTHLY_STATS_SCHEMA)
        .drop("pickup_date")
    )


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines and return each with its status and, if parsing succeeded, its typed trip columns."""
    table = intake.ParsedLineTable(spark, make_unique_path(spark, "loaded"))
    table.load(read_table(spark, data_dir, "trip_lines"))
    return table.read().select(*intake.LINE_KEY, "status", *TRIP_RECORD_SCHEMA)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store all trips, then return the rejected trips with their rule violation flags."""
    table = intake.ValidatedTripTable(spark, make_unique_path(spark, "screened"))
    table.screen(read_table(spark, data_dir, "trips"))
    return table.rejected()


def merge_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after merging inserts, updates and deletes into it."""
    work_dir = make_unique_path(spark, "merge")
    table = TripTable(spark, f"{work_dir}/trips")
    table.append(read_table(spark, data_dir, "trips"))
    corrections.merge_changes(
        table, read_table(spark, data_dir, "trip_changes"), f"{work_dir}/unusable"
    )
    return table.read().select(*TRIP_RECORD_SCHEMA)


def mart_corrections(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the mart rows inserted, updated or deleted by trip corrections, with their old and new metrics."""
    work_dir = make_unique_path(spark, "corrections")
    trips = read_table(spark, data_dir, "trips")
    changes = read_table(spark, data_dir, "trip_changes")
    mart = Mart(spark, f"{work_dir}/mart")
    mart.append(compute_daily_trip_stats(trips, processed_at=run_time))
    return corrections.correct_mart(trips, changes, mart, f"{work_dir}/feed", run_time)


def payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the revenue breakdown and reconciliation metrics per day, zone and payment type."""
    mart = Mart(
        spark,
        make_unique_path(spark, "payments"),
        payments.PAYMENT_STATS_SCHEMA,
        payments.PAYMENT_KEY_SCHEMA,
    )
    payments.rebuild_payments(read_table(spark, data_dir, "trips"), mart)
    return mart.read().select(*payments.PAYMENT_STATS_SCHEMA)


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each trip, with its validity interval."""
    trips = read_table(spark, data_dir, "trips")
    changes = read_table(spark, data_dir, "trip_changes")
    table = TripTable(
        spark, make_unique_path(spark, "history"), history.TRIP_VERSION_SCHEMA
    )
    table.overwrite(history.build_trip_versions(trips, changes))
    return table.read().select(*history.TRIP_VERSION_SCHEMA)
