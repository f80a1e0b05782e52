"""CLI command handlers. Each takes a SparkSession and the command's options, and returns a summary to print."""

import importlib
import inspect
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmill.audits.mart import backfill_plan
from tripmill.errors import SettingsError
from tripmill.functions.times import utc_now
from tripmill.lineage.catalog import publish_catalog
from tripmill.lineage.launches import prepare_launches
from tripmill.lineage.schedules import dag_schedules
from tripmill.lineage.task_graphs import compile_dags
from tripmill.operators.materialize import checkpoint_rows
from tripmill.period import Period
from tripmill.plans.backfill import backfill
from tripmill.plans.chain import (
    MONTHLY_STATS_SCHEMA,
    build_mart_jobs,
    run_in_dependency_order,
)
from tripmill.plans.compact import compact
from tripmill.plans.corrections import correct_mart, merge_changes
from tripmill.plans.extract import extract_trips
from tripmill.plans.history import TRIP_VERSION_SCHEMA, build_trip_versions
from tripmill.plans.intake import ParsedLineTable, ValidatedTripTable
from tripmill.plans.payments import (
    PAYMENT_KEY_SCHEMA,
    PAYMENT_STATS_SCHEMA,
    rebuild_payments,
)
from tripmill.plans.publish import REFUSED_STATS, publish_stats
from tripmill.plans.rebuild import scheduled_run
from tripmill.plans.refresh import refresh
from tripmill.sources.database import Database, DatabaseSettings
from tripmill.sources.database_tables import (
    DEFAULT_READERS,
    DatabaseMart,
    scan_valid_trips,
)
from tripmill.sources.manifest_files import read_dag_manifests, read_job_manifests
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.tables import (
    DAILY_METRICS_SCHEMA,
    TABLE_SCHEMAS,
    TRIPS_SCHEMA,
    cast_to_schema,
    read_table,
    write_table,
)
from tripmill.sources.text_files import read_lines
from tripmill.streaming import daily, feed, zone_activity
from tripmill.streaming.corrections import apply_correction_stream
from tripmill.streaming.ingest import ingest_trips

DATABASE_PREFIX = "db:"
BATCH_SIZE = "64g"
QUERY_PACKAGES = ("reports", "audits", "lineage", "models", "plans", "streaming")


def _get_database(spark: SparkSession) -> Database:
    return Database(spark, DatabaseSettings.from_environment(os.environ))


def _read_parquet(spark: SparkSession, path: str, table: str = "trips") -> DataFrame:
    return cast_to_schema(spark.read.parquet(path), TABLE_SCHEMAS[table])


def _read_trips(
    spark: SparkSession, table: str, period: Period | None, readers: int
) -> DataFrame:
    if table.startswith(DATABASE_PREFIX):
        return scan_valid_trips(
            _get_database(spark), table.removeprefix(DATABASE_PREFIX), period, readers
        ).rows
    return _read_parquet(spark, table)


def _open_mart(spark: SparkSession, table: str) -> Mart | DatabaseMart:
    if table.startswith(DATABASE_PREFIX):
        return DatabaseMart(_get_database(spark), table.removeprefix(DATABASE_PREFIX))
    return Mart(spark, table)


def _parse_optional_period(first_date: str, last_date: str) -> Period | None:
    return (
        Period.parse(first_date, last_date or first_date)
        if first_date or last_date
        else None
    )


def _status_counts(report: DataFrame) -> dict[str, int]:
    return dict(sorted(report.groupBy("status").count().collect()))


def _run_streams(writers: list[DataStreamWriter], every: str) -> str:
    if every:
        feed.run_at_interval(writers, every)
        return "the stream was stopped"
    feed.run_available_now(writers)
    return "caught up with the inbox"


def rebuild_mart(
    spark: SparkSession,
    trips: str,
    mart: str,
    first_date: str = "",
    last_date: str = "",
    run_time: datetime | None = None,
    interval_start: datetime | None = None,
    readers: int = DEFAULT_READERS,
) -> str:
    """Rebuild and verify a period of the mart, by default yesterday. Either table may be db:NAME."""
    run_args = (run_time or utc_now(), first_date, last_date, interval_start)
    return str(
        scheduled_run(
            _read_trips(spark, trips, Period.for_run(*run_args), readers),
            _open_mart(spark, mart),
            *run_args,
        )
    )


def backfill_mart(
    spark: SparkSession,
    trips: str,
    mart: str,
    first_date: str,
    last_date: str,
    ledger: str,
    readers: int = DEFAULT_READERS,
) -> str:
    """Backfill a period month by month; rerun the command to resume. Either table may be db:NAME."""
    period = Period.parse(first_date, last_date)
    reports = backfill(
        _read_trips(spark, trips, period, readers),
        _open_mart(spark, mart),
        period,
        ledger,
    )
    return "\n".join(map(str, reports)) or "every month was already verified"


def refresh_mart(
    spark: SparkSession,
    trips: str,
    mart: str,
    ledger: str,
    run_time: datetime | None = None,
) -> str:
    """Rebuild the days that have received trips since the last refresh."""
    return f"refreshed {refresh(_read_parquet(spark, trips), Mart(spark, mart), ledger, run_time or utc_now())}"


def plan_repairs(
    spark: SparkSession, trips: str, mart: str, readers: int = DEFAULT_READERS
) -> str:
    """List the periods of the mart that need a rebuild, and why. Either table may be db:NAME."""
    periods = sorted(
        backfill_plan(
            _read_trips(spark, trips, None, readers), _open_mart(spark, mart).read()
        ).collect()
    )
    lines = [
        f"{first}..{last}: {reason}, {trip_count} trips"
        for first, last, reason, trip_count in periods
    ]
    return "\n".join(lines) or "no period needs a rebuild"


def delete_from_mart(
    spark: SparkSession, mart: str, first_date: str, last_date: str
) -> str:
    """Delete a period from the mart, which may be db:NAME."""
    period = Period.parse(first_date, last_date)
    mart_table = _open_mart(spark, mart)
    totals_before = mart_table.totals(period)
    mart_table.delete_period(period)
    return f"{period}: deleted {totals_before}"


def compact_mart(spark: SparkSession, mart: str) -> str:
    """Deduplicate the mart, keeping the latest row for each date and zone."""
    mart_table = Mart(spark, mart)
    compact(mart_table)
    return f"kept {mart_table.totals()}"


def build_marts(spark: SparkSession, trips: str, mart: str, monthly_mart: str) -> str:
    """Build the daily mart from all trips, and then the monthly mart from the daily one."""
    jobs = build_mart_jobs(
        _read_parquet(spark, trips),
        Mart(spark, mart),
        Mart(spark, monthly_mart, MONTHLY_STATS_SCHEMA),
    )
    return "ran " + ", then ".join(run_in_dependency_order(jobs))


def publish_to_database(
    spark: SparkSession,
    trips: str,
    table: str,
    quarantine: str,
    first_date: str = "",
    last_date: str = "",
    retries: int = 2,
) -> str:
    """Publish statistics for a period, by default all dates, to a database table with NOT NULL columns."""
    mart = DatabaseMart(
        _get_database(spark),
        table.removeprefix(DATABASE_PREFIX),
        nullable=False,
        retries=retries,
    )
    period = _parse_optional_period(first_date, last_date)
    return str(
        publish_stats(
            _read_parquet(spark, trips),
            mart,
            Mart(spark, quarantine, REFUSED_STATS),
            period,
        )
    )


def build_payments(
    spark: SparkSession,
    trips: str,
    mart: str,
    first_date: str = "",
    last_date: str = "",
) -> str:
    """Rebuild and verify a period of the revenue mart, by default all dates that have trips."""
    mart_table = Mart(spark, mart, PAYMENT_STATS_SCHEMA, PAYMENT_KEY_SCHEMA)
    period = _parse_optional_period(first_date, last_date)
    return f"stored {rebuild_payments(_read_parquet(spark, trips), mart_table, period)}"


def build_history(spark: SparkSession, trips: str, changes: str, history: str) -> str:
    """Rebuild the trip version history from the original trips and all subsequent changes."""
    table = TripTable(spark, history, TRIP_VERSION_SCHEMA)
    table.overwrite(
        build_trip_versions(
            _read_parquet(spark, trips), _read_parquet(spark, changes, "trip_changes")
        )
    )
    return f"stored {table.read().count()} versions"


def apply_corrections(
    spark: SparkSession, trips: str, changes: str, mart: str, output: str
) -> str:
    """Apply trip changes to the mart and publish a change log of inserted, updated and deleted rows."""
    changed_rows = correct_mart(
        _read_parquet(spark, trips),
        _read_parquet(spark, changes, "trip_changes"),
        Mart(spark, mart),
        output,
    )
    return f"corrected {changed_rows.count()} mart rows"


def extract_table(
    spark: SparkSession, table: str, output: str, readers: int = DEFAULT_READERS
) -> str:
    """Export valid trips from a database table to a directory partitioned by month."""
    table_name = table.removeprefix(DATABASE_PREFIX)
    return f"exported {extract_trips(_get_database(spark), table_name, TripTable(spark, output), readers)} trips"


def load_files(spark: SparkSession, landing: str, output: str) -> str:
    """Load tab-separated trip files, quarantining malformed lines and skipping lines already loaded."""
    line_table = ParsedLineTable(spark, output)
    line_table.load(read_lines(spark, landing))
    return f"{line_table.trips().count()} trips and {line_table.quarantine().count()} quarantined lines are stored"


def screen_trips(spark: SparkSession, trips: str, output: str) -> str:
    """Split trips into valid and rejected records."""
    valid_count, rejected_count = ValidatedTripTable(spark, output).screen(
        _read_parquet(spark, trips)
    )
    return f"{valid_count} valid and {rejected_count} rejected trips"


def merge_into_trips(
    spark: SparkSession, trips: str, changes: str, unusable: str
) -> str:
    """Merge changes into a trip table partitioned by month, such as the output of the extract command."""
    months = merge_changes(
        TripTable(spark, trips), _read_parquet(spark, changes, "trip_changes"), unusable
    )
    return f"rewrote the months {sorted(months)}"


def compile_manifests(spark: SparkSession, jobs: str, dags: str, output: str) -> str:
    """Validate directories of YAML job and DAG manifests, and publish the catalog and task graphs to a new directory."""
    job_manifests = checkpoint_rows(read_job_manifests(spark, jobs))
    if job_manifests.isEmpty():
        raise SettingsError(f"there is no job manifest in {jobs}")
    dag_manifests = checkpoint_rows(read_dag_manifests(spark, dags))
    reports = {
        "jobs": publish_catalog(job_manifests, f"{output}/catalog"),
        "dags": compile_dags(dag_manifests, job_manifests, f"{output}/graphs"),
    }
    return "\n".join(
        f"{kind}: {_status_counts(report)}" for kind, report in reports.items()
    )


def write_launches(spark: SparkSession, tables: str, output: str) -> str:
    """Write each run's job launches to a new directory, using the dag_runs, dag_manifests and job_manifests tables."""
    dags, jobs, runs = (
        read_table(spark, tables, name)
        for name in ("dag_manifests", "job_manifests", "dag_runs")
    )
    if jobs.isEmpty():
        raise SettingsError(f"there is no job manifest in {tables}")
    launches = prepare_launches(dags, jobs, runs, output)
    return (
        f"{launches.ready.count()} launches are ready; refused {launches.refused.count()} for their application"
        f" and {launches.refused_runs.count()} runs for their period"
    )


def write_schedules(
    spark: SparkSession, tables: str, output: str, run_time: datetime | None = None
) -> str:
    """Write the first, latest and next run of each DAG in the dag_manifests table, by default as of now."""
    schedules = dag_schedules(
        read_table(spark, tables, "dag_manifests"), run_time or utc_now()
    )
    return f"dags: {_status_counts(write_table(schedules, output))}"


def stream_trips(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    every: str = "",
    batch_size: str = BATCH_SIZE,
) -> str:
    """Stream new trip files to the stats, close, final, ingest or zones job in micro-batches of --batch_size.

    Runs once unless a trigger interval is set, such as --every "15 minutes".
    """
    trips = feed.read_parquet_stream(spark, inbox, TRIPS_SCHEMA, batch_size)
    state_path = f"{output}/state/{job}"
    writer_factories = {
        "stats": lambda: daily.maintain_daily_stats(
            trips, Mart(spark, f"{output}/stats", DAILY_METRICS_SCHEMA), state_path
        ),
        "close": lambda: daily.close_days(
            trips,
            Mart(spark, f"{output}/on_time", DAILY_METRICS_SCHEMA),
            f"{output}/backlog",
            state_path,
        ),
        "final": lambda: daily.final_days(
            trips, f"{output}/final", f"{output}/broken_clocks", state_path
        ),
        "ingest": lambda: ingest_trips(
            trips,
            TripTable(spark, f"{output}/trips"),
            f"{output}/quarantine",
            state_path,
        ),
        "zones": lambda: zone_activity.build_zone_activity_writers(
            trips,
            zone_activity.get_slot_table(spark, f"{output}/zone_slots"),
            state_path,
            zone_activity.get_window_table(spark, f"{output}/zone_windows"),
            zone_activity.get_session_table(spark, f"{output}/zone_spells"),
        ),
    }
    if job not in writer_factories:
        raise SettingsError(
            f"there is no streaming job {job!r}; choose from {', '.join(writer_factories)}"
        )
    return _run_streams(writer_factories[job](), every)


def stream_changes(
    spark: SparkSession,
    trips: str,
    inbox: str,
    output: str,
    every: str = "",
    batch_size: str = BATCH_SIZE,
) -> str:
    """Incrementally update a trip mart from change files in the inbox, once or at the --every interval."""
    changes = feed.read_parquet_stream(
        spark, inbox, TABLE_SCHEMAS["trip_changes"], batch_size
    )
    mart = Mart(spark, f"{output}/corrected", DAILY_METRICS_SCHEMA)
    state_path = f"{output}/state/changes"
    return _run_streams(
        apply_correction_stream(
            changes, _read_parquet(spark, trips), mart, f"{output}/working", state_path
        ),
        every,
    )


def save_query(spark: SparkSession, name: str, tables: str, output: str) -> str:
    """Run a named query, such as reports.top_zones, on a directory of input tables and save its result."""
    package, _, function_name = name.partition(".")
    module = (
        importlib.import_module(f"tripmill.{package}.queries")
        if package in QUERY_PACKAGES
        else None
    )
    query = (
        None if function_name.startswith("_") else getattr(module, function_name, None)
    )
    if not inspect.isfunction(query) or inspect.getmodule(query) is not module:
        raise SettingsError(f"there is no query {name!r}")
    query(spark, tables).write.parquet(output)
    return f"wrote {output}"
