"""Detect data quality issues in trips that pass validation but still distort the mart."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    nanvl,
    struct,
)

from tripmill.functions.text import normalize_name
from tripmill.functions.trips import pickup_date, wait_days
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.joins import LookupTable
from tripmill.operators.ordered import exact_percentiles
from tripmill.sources.tables import TRIP_RECORD_SCHEMA

MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
OUTLIER_FLAGS = {
    "trip_distance": "long_distance",
    "total_amount": "high_total",
    "duration_seconds": "long_duration",
}


def trip_profile(trips: DataFrame) -> DataFrame:
    """Compute null, NaN, zero and negative counts and min/max per pickup date and measure, including invalid trips."""

    def profile_column(name: str) -> Column:
        value = col(name).cast("double")
        non_nan_value = nanvl(value, lit(None))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(value == 0).alias("zero_count"),
            count_if(value < 0).alias("negative_count"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
        )

    daily_profiles = trips.groupBy(pickup_date().alias("pickup_date")).agg(
        array(*map(profile_column, MEASURES)).alias("profiles")
    )
    return daily_profiles.select("pickup_date", inline("profiles"))


def latest_deliveries(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip id, keeping the most recently loaded record and the record count as ``deliveries``.

    Ties are broken by taking the greatest record in column order, so the result does not depend on
    row order. Records with a null id cannot be deduplicated; they are all kept and bypass the shuffle.
    """
    version = struct(
        "loaded_at", *[name for name in TRIP_RECORD_SCHEMA if name != "trip_id"]
    )
    latest_trips = (
        trips.filter(col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max(version).alias("latest"), count("*").alias("deliveries"))
        .select("trip_id", "latest.*", "deliveries")
    )
    null_id_trips = trips.filter(col("trip_id").isNull()).select(
        *TRIP_RECORD_SCHEMA, "loaded_at", lit(1).alias("deliveries")
    )
    return null_id_trips.unionByName(latest_trips)


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Count valid trips by pickup date and days until they are first available to a nightly run.

    ``covered_share`` is the fraction of the date's trips that a rebuild with a ``wait_days`` lookback would include.
    """
    counts_by_delay = (
        filter_valid_trips(trips)
        .groupBy("pickup_date", wait_days().alias("wait_days"))
        .agg(count("*").alias("trip_count"))
    )
    date_window = Window.partitionBy("pickup_date")
    covered_share = F.sum("trip_count").over(date_window.orderBy("wait_days")) / F.sum(
        "trip_count"
    ).over(date_window)
    return counts_by_delay.withColumn("covered_share", covered_share)


def unknown_zones(trips: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Find pickup zone names missing from ``city_zones`` and suggest matches by normalized name."""
    zone_counts = trips.groupBy("pickup_ntaname").agg(count("*").alias("trip_count"))
    unmatched_zones = zone_counts.join(
        city_zones, col("pickup_ntaname") == col("ntaname"), "left"
    ).filter("ntaname IS NULL")
    suggestions = (
        city_zones.withColumn("plain", normalize_name(col("ntaname")))
        .groupBy("plain")
        .agg(F.min("ntaname").alias("suggestion"))
    )
    return (
        unmatched_zones.withColumn("plain", normalize_name(col("pickup_ntaname")))
        .join(suggestions, "plain", "left")
        .select("pickup_ntaname", "trip_count", "suggestion")
    )


def outlier_trips(
    trips: DataFrame, factor: float = 8, min_zone_trips: int = 20
) -> DataFrame:
    """Find valid trips whose distance, total or duration exceeds ``factor`` times their zone's exact median.

    Zones with fewer than ``min_zone_trips`` valid trips have no reliable median and are excluded.
    """
    valid_trips = filter_valid_trips(trips)
    medians = exact_percentiles(
        valid_trips,
        ["pickup_ntaname"],
        {f"median_{name}": (name, 50) for name in OUTLIER_FLAGS},
    )
    trips_with_medians = LookupTable.of(
        medians.filter(col("row_count") >= min_zone_trips)
    ).join(valid_trips, ["pickup_ntaname"])
    flags = [
        (col(name) > factor * col(f"median_{name}")).alias(flag)
        for name, flag in OUTLIER_FLAGS.items()
    ]
    flagged_trips = trips_with_medians.select(
        "trip_id", "pickup_datetime", "pickup_ntaname", *OUTLIER_FLAGS, *flags
    )
    return flagged_trips.filter(reduce(or_, map(col, OUTLIER_FLAGS.values())))
