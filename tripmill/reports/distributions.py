"""Distribution reports: percentiles of trip metrics and peak trip concurrency."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    to_date,
    when,
)

from tripmill.functions.trips import pickup_month
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.joins import shuffle_partitions
from tripmill.operators.ordered import exact_percentiles
from tripmill.sources.tables import MART_KEY_SCHEMA

DAILY_PERCENTILES = {
    "median_distance": ("trip_distance", 50),
    "median_total": ("total_amount", 50),
    "median_minutes": ("duration_minutes", 50),
    "p90_minutes": ("duration_minutes", 90),
}
MONTHLY_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# Target number of trips per task when sorting pickup and dropoff events.
TRIPS_PER_TASK = 200_000

_QUARTER_HOUR_KEY = [*MART_KEY_SCHEMA, "quarter_hour"]


def daily_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact medians and the 90th percentile of trip duration per pickup date and zone."""
    percentiles = exact_percentiles(
        filter_valid_trips(trips), MART_KEY_SCHEMA, DAILY_PERCENTILES
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")


def approx_duration_quantiles(
    trips: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate duration quantiles per month and zone using mergeable sketches.

    Each estimate is an actual trip duration whose rank is off by at most ``relative_error`` times the group size.
    """
    estimates = percentile_approx(
        "duration_minutes", list(MONTHLY_QUANTILES.values()), int(1 / relative_error)
    )
    grouped_trips = filter_valid_trips(trips).groupBy(
        pickup_month().alias("pickup_month"), "pickup_ntaname"
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(MONTHLY_QUANTILES)
    ]
    return grouped_trips.agg(count("*").alias("trip_count"), *quantile_columns)


def _compute_concurrency_deltas(
    valid_trips: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute pickups minus dropoffs per zone and timestamp, repartitioned by zone and 15-minute bucket.

    Aggregation runs after the shuffle. Few trips share a timestamp, so map-side aggregation would save little
    and force each scan task to buffer nearly all of its input.
    """

    def build_event(timestamp_column: str, delta: int) -> Column:
        return struct(
            col(timestamp_column).alias("instant"), lit(delta).alias("change")
        )

    events = array(
        build_event("pickup_datetime", +1), build_event("dropoff_datetime", -1)
    )
    return (
        valid_trips.select("pickup_ntaname", inline(events))
        .withColumn("pickup_date", to_date("instant"))
        .withColumn("quarter_hour", expr("hour(instant) * 4 + minute(instant) DIV 15"))
        .repartition(num_partitions, *_QUARTER_HOUR_KEY)
        .groupBy(*_QUARTER_HOUR_KEY, "instant")
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") > 0).alias("has_pickup"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and when it was first reached, per date and zone with a pickup.

    Running totals are computed in 15-minute buckets to spread a skewed zone across many tasks. Trips are
    counted first so that the partition count, rather than the partition size, grows with the input. Each
    bucket is then reduced to its net change and peak. Only those rows, whose count is bounded by the
    date range, feed the running total over the zone's full timeline.
    """
    num_partitions = max(
        shuffle_partitions(trips), math.ceil(trips.count() / TRIPS_PER_TASK)
    )
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucket_window = cumulative_window.partitionBy(*_QUARTER_HOUR_KEY).orderBy("instant")
    zone_window = cumulative_window.partitionBy("pickup_ntaname").orderBy(
        "pickup_date", "quarter_hour"
    )
    peak_aggregates = [
        F.max("under_way").alias("under_way"),
        min_by("instant", struct(-col("under_way"), "instant")).alias("instant"),
        F.min("first_instant").alias("first_instant"),
        bool_or("has_pickup").alias("has_pickup"),
    ]

    bucket_peaks = (
        _compute_concurrency_deltas(filter_valid_trips(trips), num_partitions)
        .withColumns(
            {
                "under_way": F.sum("change").over(bucket_window),
                "first_instant": col("instant"),
            }
        )
        .groupBy(*_QUARTER_HOUR_KEY)
        .agg(*peak_aggregates, F.sum("change").alias("change"))
    )
    daily_peaks = (
        bucket_peaks.withColumn(
            "carried_in", F.sum("change").over(zone_window) - col("change")
        )
        .withColumn("under_way", col("under_way") + col("carried_in"))
        .groupBy(*MART_KEY_SCHEMA)
        .agg(*peak_aggregates, min_by("carried_in", "quarter_hour").alias("overnight"))
        .filter("has_pickup")
    )
    # Trips carried over from earlier dates are active from midnight to the day's first event and can set its peak.
    midnight = col("pickup_date").cast("timestamp_ntz")
    is_peak_at_midnight = (col("first_instant") > midnight) & (
        col("overnight") >= col("under_way")
    )
    return daily_peaks.select(
        *MART_KEY_SCHEMA,
        when(is_peak_at_midnight, col("overnight"))
        .otherwise(col("under_way"))
        .alias("peak_trips"),
        when(is_peak_at_midnight, midnight).otherwise(col("instant")).alias("peak_at"),
    )
