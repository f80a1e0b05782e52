"""Trip version history with validity intervals (SCD Type 2), used to reproduce point-in-time metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.functions.times import time_literal
from tripmill.operators.changes import is_valid_change, get_effective_changes
from tripmill.operators.joins import LookupTable
from tripmill.operators.ordered import with_next_value
from tripmill.sources.tables import TRIP_RECORD_SCHEMA, Schema

TRIP_VERSION_SCHEMA: Schema = TRIP_RECORD_SCHEMA | {
    "change_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


def build_trip_versions(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one version per source record, valid or not, plus one per effective insert or update.

    A version covers ``[valid_from, valid_to)``, where ``valid_to`` is the time of the trip's next change.
    A null bound is open-ended. A delete only closes the previous version. Source trips are joined to the
    time of their first change, which avoids sorting them.
    """
    first_changes = (
        changes.filter(is_valid_change())
        .groupBy("trip_id")
        .agg(F.min("changed_at").alias("valid_to"))
    )
    initial_versions = LookupTable.of(first_changes).join(
        trips.select(*TRIP_RECORD_SCHEMA), ["trip_id"], "left"
    )
    effective_changes = get_effective_changes(changes).withColumnRenamed(
        "changed_at", "valid_from"
    )
    upsert_versions = with_next_value(
        effective_changes, ["trip_id"], "valid_from", "valid_to"
    ).filter("change_type != 'delete'")
    return upsert_versions.select(*TRIP_VERSION_SCHEMA).unionByName(
        initial_versions, allowMissingColumns=True
    )


def trips_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the trips at ``as_of``, including changes made at exactly that time."""
    as_of_ts = time_literal(as_of)
    start = col("valid_from")
    end = col("valid_to")
    snapshot = versions.filter(
        (start.isNull() | (start <= as_of_ts)) & (end.isNull() | (end > as_of_ts))
    )
    return snapshot.drop("change_id", "valid_from", "valid_to")
