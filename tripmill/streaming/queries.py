"""Run the streaming jobs against a directory of input tables.

Each function replays a table in three micro-batches, restarting the job between them, and returns the
output that the job wrote to a new directory on shared storage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tripmill.sources.keyed_table import KeyedTable
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import (
    DAILY_METRICS_SCHEMA,
    MART_KEY_SCHEMA,
    TRIP_RECORD_SCHEMA,
    to_ddl,
    read_table,
)
from tripmill.streaming import corrections, daily, ingest, zone_activity
from tripmill.streaming.feed import StreamJob, replay_as_stream

DELIVERY_CUTOFFS = (datetime(2015, 8, 10, 12), datetime(2015, 9, 20, 12))


def _replay_trips(
    spark: SparkSession, data_dir: str, work_dir: str, job: StreamJob
) -> None:
    """Replay trips by load time, falling back to pickup time so that trips without one do not all arrive first."""
    trips = read_table(spark, data_dir, "trips").select(
        *TRIP_RECORD_SCHEMA, "loaded_at"
    )
    replay_as_stream(
        trips,
        coalesce("loaded_at", "pickup_datetime"),
        DELIVERY_CUTOFFS,
        f"{work_dir}/feed",
        job,
    )


def _track_zones(
    spark: SparkSession, data_dir: str, work_dir: str, **derived_tables: KeyedTable
) -> None:
    slot_table = zone_activity.get_slot_table(spark, f"{work_dir}/slots")
    checkpoint_dir = f"{work_dir}/state"
    _replay_trips(
        spark,
        data_dir,
        work_dir,
        lambda trips: zone_activity.build_zone_activity_writers(
            trips, slot_table, checkpoint_dir, **derived_tables
        ),
    )


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart built from the trip stream, including late trips."""
    work_dir = make_unique_path(spark, "live-stats")
    mart = Mart(spark, f"{work_dir}/mart", DAILY_METRICS_SCHEMA)
    _replay_trips(
        spark,
        data_dir,
        work_dir,
        lambda trips: daily.maintain_daily_stats(trips, mart, f"{work_dir}/state"),
    )
    return mart.read().select(*DAILY_METRICS_SCHEMA)


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day and zone, the trips loaded by the 03:00 cutoff and those sent to the backlog."""
    work_dir = make_unique_path(spark, "day-close")
    mart = Mart(spark, f"{work_dir}/mart", DAILY_METRICS_SCHEMA)
    backlog_path = f"{work_dir}/backlog"
    _replay_trips(
        spark,
        data_dir,
        work_dir,
        lambda trips: daily.close_days(trips, mart, backlog_path, f"{work_dir}/state"),
    )
    return daily.build_day_close_report(
        mart.read(),
        spark.read.schema(to_ddl(daily.BACKLOG_SCHEMA)).parquet(backlog_path),
    )


def stream_final_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the days finalized by the watermark, excluding trips that arrived afterwards."""
    work_dir = make_unique_path(spark, "final-days")
    output_path = f"{work_dir}/days"
    quarantine_path = f"{work_dir}/quarantine"
    checkpoint_dir = f"{work_dir}/state"
    _replay_trips(
        spark,
        data_dir,
        work_dir,
        lambda trips: daily.final_days(
            trips, output_path, quarantine_path, checkpoint_dir
        ),
    )
    return (
        Mart(spark, output_path, DAILY_METRICS_SCHEMA)
        .read()
        .select(*DAILY_METRICS_SCHEMA)
    )


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated trip records ingested from the stream."""
    work_dir = make_unique_path(spark, "ingest")
    table = TripTable(spark, f"{work_dir}/trips")
    quarantine_path = f"{work_dir}/quarantine"
    _replay_trips(
        spark,
        data_dir,
        work_dir,
        lambda trips: ingest.ingest_trips(
            trips, table, quarantine_path, f"{work_dir}/state"
        ),
    )
    return table.read().select(*TRIP_RECORD_SCHEMA)


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's trip count and revenue over one-hour windows that slide every 15 minutes."""
    work_dir = make_unique_path(spark, "zone-windows")
    window_table = zone_activity.get_window_table(spark, f"{work_dir}/windows")
    _track_zones(spark, data_dir, work_dir, windows=window_table)
    return window_table.read()


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickup sessions. Gaps between sessions indicate inactivity or feed outages."""
    work_dir = make_unique_path(spark, "zone-spells")
    session_table = zone_activity.get_session_table(spark, f"{work_dir}/spells")
    _track_zones(spark, data_dir, work_dir, day_spells=session_table)
    return zone_activity.merge_sessions_across_midnight(session_table.read())


def stream_mart_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart after applying the full stream of trip corrections."""
    work_dir = make_unique_path(spark, "live-corrections")
    trips = read_table(spark, data_dir, "trips")
    mart = Mart(spark, f"{work_dir}/mart", DAILY_METRICS_SCHEMA)
    replay_as_stream(
        read_table(spark, data_dir, "trip_changes"),
        col("changed_at"),
        DELIVERY_CUTOFFS,
        f"{work_dir}/feed",
        lambda changes: corrections.apply_correction_stream(
            changes, trips, mart, f"{work_dir}/tables", f"{work_dir}/state"
        ),
    )
    return mart.read().select(
        *MART_KEY_SCHEMA, "trip_count", "avg_distance", "avg_total_amount"
    )
