"""Validate, deduplicate and apply a change data capture (CDC) feed of trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from tripmill.operators.joins import LookupTable
from tripmill.sources.tables import TABLE_SCHEMAS, TRIP_RECORD_SCHEMA


def is_valid_change() -> Column:
    """Return whether a change has a trip id, a timestamp and a known change type. Never null."""
    is_known_type = "(change_type IN ('insert', 'update', 'delete')) IS TRUE"
    return expr(f"trip_id IS NOT NULL AND changed_at IS NOT NULL AND {is_known_type}")


def get_latest_changes(changes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest valid change for each trip, breaking ties by the highest ``change_id``.

    Uses an aggregate rather than a window, so trips with many changes are reduced before the shuffle.
    Any ``aggregates`` are computed over all of a trip's valid changes and added as extra columns.
    """
    order_cols = ["changed_at", "change_id"]
    payload_cols = [
        name
        for name in TABLE_SCHEMAS["trip_changes"]
        if name not in (*order_cols, "trip_id")
    ]
    latest = F.max(struct(*order_cols, *payload_cols)).alias("winner")
    return (
        changes.filter(is_valid_change())
        .groupBy("trip_id")
        .agg(latest, *aggregates)
        .select("*", "winner.*")
        .drop("winner")
    )


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate valid changes by trip and timestamp, keeping the one with the highest ``change_id``."""
    key_cols = ["trip_id", "changed_at"]
    payload = struct(
        *[name for name in TABLE_SCHEMAS["trip_changes"] if name not in key_cols]
    )
    deduped = (
        changes.filter(is_valid_change())
        .groupBy(*key_cols)
        .agg(max_by(payload, "change_id").alias("winner"))
    )
    return deduped.select(*key_cols, "winner.*")


def get_upsert_records(changes: DataFrame) -> DataFrame:
    """Return the trip records to upsert. Inserts and updates both contain the full new record."""
    return changes.filter("change_type != 'delete'").selectExpr(*TRIP_RECORD_SCHEMA)


def apply_latest_changes(trips: DataFrame, latest_changes: LookupTable) -> DataFrame:
    """Merge the output of ``get_latest_changes`` into ``trips``, replacing or deleting all rows with a matching id."""
    unchanged_trips = latest_changes.join(
        trips.selectExpr(*TRIP_RECORD_SCHEMA), ["trip_id"], "left_anti"
    )
    return unchanged_trips.unionByName(get_upsert_records(latest_changes.rows))
