"""Entry points that run each report against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators import daily_stats
from tripmill.period import Period
from tripmill.reports import distinct_trips, distributions, routes, zones
from tripmill.sources.monthly_table import Mart
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import TRIP_RECORD_SCHEMA, read_table

RUN_TIME = datetime(2015, 12, 1, 3)


def daily_trip_stats(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return trip and passenger counts and mean distance, fare, tip, total and duration per day and pickup zone."""
    return daily_stats.compute_daily_trip_stats(
        read_table(spark, data_dir, "trips"), processed_at=run_time
    )


def valid_trips(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2015-09-01",
    last_date: str = "2015-09-07",
) -> DataFrame:
    """Return a period's valid trips with pickup date and duration, the shared input of every trip mart."""
    valid_df = daily_stats.filter_valid_trips(
        read_table(spark, data_dir, "trips"), Period.parse(first_date, last_date)
    )
    return valid_df.select(*TRIP_RECORD_SCHEMA, "pickup_date", "duration_minutes")


def zone_trends(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2015-07-01",
    last_date: str = "2015-10-31",
) -> DataFrame:
    """Return gap-filled daily trip counts per zone, with rolling seven-day metrics and week-over-week change."""
    return zones.compute_zone_trends(
        read_table(spark, data_dir, "trips"), Period.parse(first_date, last_date)
    )


def volume_alerts(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2015-07-29",
    last_date: str = "2015-10-31",
) -> DataFrame:
    """Return the days when a zone's trip count deviated sharply from the same weekday in previous weeks."""
    return zones.detect_volume_alerts(
        read_table(spark, data_dir, "trips"), Period.parse(first_date, last_date)
    )


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten busiest pickup zones, with their share of daily trips and previous day's rank."""
    return zones.rank_top_zones(read_table(spark, data_dir, "trips"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's demand, trip duration and speed by weekday and hour."""
    return zones.compute_hourly_profile(read_table(spark, data_dir, "trips"))


def borough_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts, revenue and tips at zone, borough and city level, plus a grand total."""
    return zones.compute_borough_rollup(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "city_zones")
    )


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip count, mean total and mean duration per route, with the reverse route's trip count."""
    return routes.compute_route_stats(read_table(spark, data_dir, "trips"))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all valid trips."""
    return routes.find_frequent_routes(read_table(spark, data_dir, "trips"))


def daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact medians and 90th percentiles per day and zone. These are robust to outliers."""
    return distributions.daily_percentiles(read_table(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trip duration per month and zone."""
    return distributions.approx_duration_quantiles(read_table(spark, data_dir, "trips"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent trip count and its timestamp per day and pickup zone."""
    return distributions.compute_peak_concurrency(read_table(spark, data_dir, "trips"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per day, per month and overall from stored daily sketches."""
    sketch_mart = Mart(
        spark,
        make_unique_path(spark, "sketches"),
        distinct_trips.DAILY_SKETCHES_SCHEMA,
        key=["pickup_date"],
    )
    sketch_mart.append(
        distinct_trips.build_daily_sketches(read_table(spark, data_dir, "trips"))
    )
    return distinct_trips.estimate_distinct_trips_by_level(sketch_mart.read())
