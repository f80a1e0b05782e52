"""Maintain per-zone sliding windows and activity sessions from pickups pre-aggregated into 15-minute slots.

Aggregating by slot rather than by window or session has two benefits. A trip updates one state entry instead
of four overlapping ones. It also avoids skew: a busy zone is spread over many keys, whereas a session would
send it to one task. A late trip just updates its slot, so no data is dropped. All tables are partitioned by
day, and a batch rewrites only the days whose slots, windows or sessions it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.trips import is_valid
from tripmill.operators.joins import null_safe_join
from tripmill.operators.materialize import checkpoint_rows
from tripmill.sources.keyed_table import KeyedTable
from tripmill.sources.tables import MART_KEY_SCHEMA

SLOT_MINUTES = 15
WINDOW_DURATION_MINUTES = 60
SESSION_GAP_MINUTES = 30

SLOT_KEY = MART_KEY_SCHEMA | {"slot_start": "timestamp_ntz"}
ZONE_SLOTS_SCHEMA = SLOT_KEY | {
    "trip_count": "bigint",
    "revenue": "double",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
}
WINDOW_KEY = {"window_start": "timestamp_ntz", "pickup_ntaname": "string"}
ZONE_WINDOWS_SCHEMA = WINDOW_KEY | {"trip_count": "bigint", "revenue": "double"}
ZONE_SESSIONS_SCHEMA = {
    name: ZONE_SLOTS_SCHEMA[name]
    for name in ("pickup_ntaname", "first_pickup", "last_pickup", "trip_count")
}


def _minutes_to_interval(minutes: int) -> Column:
    return expr(f"INTERVAL {minutes} MINUTES")


def get_slot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of valid trip count, revenue, and first and last pickup per zone and 15-minute slot."""
    return KeyedTable(spark, path, ZONE_SLOTS_SCHEMA, list(SLOT_KEY))


def get_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ``aggregate_sliding_windows`` results, partitioned by window start date."""
    return KeyedTable(
        spark,
        path,
        ZONE_WINDOWS_SCHEMA,
        list(WINDOW_KEY),
        "unix_date(date(window_start))",
    )


def get_session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of sessions, split at midnight so that a new trip never rewrites an entire long-running session."""
    return KeyedTable(
        spark,
        path,
        ZONE_SESSIONS_SCHEMA,
        ["pickup_ntaname", "first_pickup"],
        "unix_date(date(first_pickup))",
    )


def build_zone_activity_writers(
    trips: DataFrame,
    slot_table: KeyedTable,
    checkpoint_dir: str,
    windows: KeyedTable | None = None,
    day_spells: KeyedTable | None = None,
) -> list[DataStreamWriter]:
    """Build writers that maintain the slot table and, if given, the window and session tables. Retries are idempotent."""
    slot_start = window("pickup_datetime", f"{SLOT_MINUTES} minutes")["start"]
    slots = (
        trips.filter(is_valid())
        .groupBy("pickup_ntaname", slot_start.alias("slot_start"))
        .agg(
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("revenue"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        .withColumn("pickup_date", to_date("slot_start"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint_rows(batch_df)
        affected_days = slot_table.upsert(batch_df)
        if affected_days and windows:
            _refresh_windows(windows, slot_table, batch_df)
        if affected_days and day_spells:
            day_spells.replace(
                affected_days,
                _merge_sessions(
                    slot_table.read(affected_days), SESSION_GAP_MINUTES, "pickup_date"
                ),
            )

    for table in filter(None, (slot_table, windows, day_spells)):
        table.create()
    return [
        slots.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    ]


def _refresh_windows(
    window_table: KeyedTable, slot_table: KeyedTable, changed_slots: DataFrame
) -> None:
    """Upsert the windows that contain a changed slot. They extend less than one window duration either side of it."""
    max_offset = _minutes_to_interval(WINDOW_DURATION_MINUTES - SLOT_MINUTES)
    dates_to_read = explode(
        array(
            to_date(col("slot_start") - max_offset),
            to_date(col("slot_start") + max_offset),
        )
    )
    recomputed_df = aggregate_sliding_windows(
        slot_table.read(
            slot_table.partitions_of(
                changed_slots.select(dates_to_read.alias("pickup_date"))
            )
        )
    )
    window_table.upsert(
        null_safe_join(
            recomputed_df,
            aggregate_sliding_windows(changed_slots),
            window_table.key,
            "left_semi",
        )
    )


def aggregate_sliding_windows(
    slots: DataFrame, length_minutes: int = WINDOW_DURATION_MINUTES
) -> DataFrame:
    """Aggregate each zone's trip count and revenue over windows of ``length_minutes`` that slide every 15 minutes."""
    if length_minutes <= 0 or length_minutes % SLOT_MINUTES:
        raise ValueError(
            f"a window must last a positive multiple of {SLOT_MINUTES} minutes"
        )
    window_starts = [
        col("slot_start") - _minutes_to_interval(offset)
        for offset in range(0, length_minutes, SLOT_MINUTES)
    ]
    return (
        slots.withColumn("window_start", explode(array(*window_starts)))
        .groupBy("window_start", "pickup_ntaname")
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("revenue").alias("revenue"))
    )


def sessionize_slots(
    slots: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each zone's slots into sessions in which consecutive pickups are at most ``gap_minutes`` apart.

    The gap must be at least one slot long, so session boundaries fall only between slots.
    """
    if gap_minutes < SLOT_MINUTES:
        raise ValueError(f"a gap must be at least {SLOT_MINUTES} minutes")
    return merge_sessions_across_midnight(
        _merge_sessions(slots, gap_minutes, "pickup_date"), gap_minutes
    )


def merge_sessions_across_midnight(
    day_spells: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge sessions that were split at midnight. Only those near midnight are shuffled: at most two per zone and day."""
    gap = _minutes_to_interval(gap_minutes)
    is_within_day = to_date(col("first_pickup") - gap) == to_date(
        col("last_pickup") + gap
    )
    return day_spells.filter(is_within_day).unionByName(
        _merge_sessions(day_spells.filter(~is_within_day), gap_minutes)
    )


def _merge_sessions(
    intervals: DataFrame, gap_minutes: int, *partition_cols: str
) -> DataFrame:
    """Merge each zone's non-overlapping pickup intervals that are at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy("pickup_ntaname", *partition_cols).orderBy(
        "first_pickup"
    )
    is_new_session = col("first_pickup") > lag("last_pickup").over(
        window_spec
    ) + _minutes_to_interval(gap_minutes)
    return (
        intervals.withColumn("after_a_lull", is_new_session)
        .withColumn("spell", count_if("after_a_lull").over(window_spec))
        .groupBy("pickup_ntaname", *partition_cols, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
        .select(*ZONE_SESSIONS_SCHEMA)
    )
