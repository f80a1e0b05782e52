"""Update the mart from a stream of trip corrections that may arrive out of order.

The trips are snapshotted once, by date, and never rewritten. Two small tables track later changes.
``versions``, bucketed by trip ID, holds each trip's latest change and the dates it contributes to.
``overlay``, partitioned by day, holds new records and tombstones that override the snapshot.
A batch reads only the buckets of its trip IDs and the days that gain or lose a trip.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.trips import is_valid, pickup_date
from tripmill.operators.changes import get_latest_changes
from tripmill.operators.daily_stats import compute_daily_metrics, filter_valid_trips
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows
from tripmill.period import Days
from tripmill.sources.keyed_table import KeyedTable
from tripmill.sources.ledger import Ledger
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.tables import TRIP_RECORD_SCHEMA

VERSIONS_SCHEMA = {
    "trip_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
    "pickup_date": "date",
}
OVERLAY_SCHEMA = TRIP_RECORD_SCHEMA | {"pickup_date": "date"}

TRIPS_PER_BUCKET = 5_000_000
MIN_BUCKETS = 16


@dataclass(frozen=True)
class CorrectedTrips:
    """The initial snapshot of valid trips and the two tables that track changes to it."""

    original: TripTable
    versions: KeyedTable
    overlay: KeyedTable

    @classmethod
    def open(cls, trips: DataFrame, mart: Mart, work_dir: str) -> Self:
        """Open the tables in ``work_dir``. On first use, initialize them and the mart from ``trips``."""
        spark = trips.sparkSession
        original = TripTable(spark, f"{work_dir}/trips")
        layout = Ledger(spark, f"{work_dir}/layout", {"buckets": "int"})
        if saved_layout := layout.read().first():
            num_buckets = saved_layout.buckets
        else:
            original.overwrite(trips.filter(is_valid()))
            num_buckets = max(
                MIN_BUCKETS, math.ceil(original.read().count() / TRIPS_PER_BUCKET)
            )
        versions = KeyedTable(
            spark,
            f"{work_dir}/versions",
            VERSIONS_SCHEMA,
            ["trip_id"],
            f"pmod(hash(trip_id), {num_buckets})",
        )
        overlay = KeyedTable(
            spark, f"{work_dir}/overlay", OVERLAY_SCHEMA, ["pickup_date", "trip_id"]
        )
        versions.create()
        overlay.create()
        if not saved_layout:
            null_change_cols = {
                name: lit(None).cast(VERSIONS_SCHEMA[name])
                for name in ("changed_at", "change_id")
            }
            trip_dates = (
                original.read().select("trip_id", "pickup_date").dropna().distinct()
            )
            versions.replace(
                range(num_buckets), trip_dates.withColumns(null_change_cols)
            )
            mart.overwrite(compute_daily_metrics(filter_valid_trips(original.read())))
            layout.record(buckets=num_buckets)
        return cls(original, versions, overlay)

    def apply(self, changes: DataFrame, mart: Mart) -> None:
        """Apply the ``changes`` that are newer than the stored versions, and recompute the affected days.

        A deleted trip keeps its version, so an older, late-arriving change cannot restore it. Versions
        are written last, so a failed batch is retried in full. Days are recomputed rather than adjusted:
        subtracting a huge incorrect amount from a floating-point sum would not recover the lost precision.
        """
        incoming = LookupTable.of(get_latest_changes(changes))
        stored_versions = incoming.join(
            self.versions.read(self.versions.partitions_of(incoming.rows)),
            ["trip_id"],
            "left_semi",
        )
        version = struct("changed_at", "change_id")
        old_dates = collect_set("pickup_date").alias("old")
        prior_state = stored_versions.groupBy("trip_id").agg(
            F.max(version).alias("held"), old_dates
        )
        new_date = when(is_valid() & (col("change_type") != "delete"), pickup_date())
        newer_changes = incoming.rows.join(prior_state, "trip_id", "left").filter(
            isnull("held") | (version > col("held"))
        )
        newer_changes = checkpoint_rows(
            newer_changes.withColumn("pickup_date", new_date)
        )

        removed_date = explode(array_except("old", array("pickup_date"))).alias(
            "pickup_date"
        )
        new_records = newer_changes.filter("pickup_date IS NOT NULL").select(
            *OVERLAY_SCHEMA
        )
        overlay_updates = new_records.unionByName(
            newer_changes.select("trip_id", removed_date), allowMissingColumns=True
        )
        if affected_days := Days.of(overlay_updates):
            overlay = LookupTable.of(
                self.overlay.read(self.overlay.upsert(overlay_updates))
            )
            unchanged_df = overlay.join(
                self.original.read(affected_days).select(*OVERLAY_SCHEMA),
                ["trip_id"],
                "left_anti",
            )
            mart.replace_period(
                affected_days,
                compute_daily_metrics(
                    filter_valid_trips(unchanged_df.unionByName(overlay.rows))
                ),
            )
        self.versions.upsert(newer_changes)


def apply_correction_stream(
    changes: DataFrame, trips: DataFrame, mart: Mart, work_dir: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Apply a stream of ``changes`` to the mart of the static ``trips`` table, with working tables in ``work_dir``."""
    corrected_trips = CorrectedTrips.open(trips, mart, work_dir)
    writer = changes.writeStream.option("checkpointLocation", checkpoint_dir)
    return [
        writer.foreachBatch(lambda batch_df, _: corrected_trips.apply(batch_df, mart))
    ]
