"""Reports on demand per zone. Trips are aggregated first, so window functions process only summary rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    desc,
    greatest,
    grouping,
    lag,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tripmill.functions.text import first_matching_label
from tripmill.functions.trips import pickup_hour, pickup_month, pickup_weekday
from tripmill.operators.daily_stats import (
    count_daily_trips,
    mean_duration_minutes,
    filter_valid_trips,
)
from tripmill.operators.series import lag_by_days, explode_dates, build_zone_series
from tripmill.period import Period
from tripmill.sources.tables import MART_KEY_SCHEMA

DAYS_PER_WEEK = 7


def compute_zone_trends(trips: DataFrame, period: Period) -> DataFrame:
    """Build a gap-filled daily series per zone, with rolling seven-day metrics and week-over-week change.

    Only trips within ``period`` are included, so its first week has partial windows and a null ``week_change``.
    """
    daily_totals = (
        filter_valid_trips(trips, period)
        .groupBy(*MART_KEY_SCHEMA)
        .agg(count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
    )
    trips_7d = sum(lag_by_days("trip_count", days) for days in range(DAYS_PER_WEEK))
    revenue_7d = sum(lag_by_days("revenue", days) for days in range(DAYS_PER_WEEK))
    week_change = lag_by_days("trip_count") - lag_by_days("trip_count", DAYS_PER_WEEK)
    return explode_dates(
        build_zone_series(daily_totals, period, "trip_count", "revenue"), period
    ).select(
        *MART_KEY_SCHEMA,
        lag_by_days("trip_count").alias("trip_count"),
        trips_7d.alias("trips_7d"),
        try_divide(revenue_7d, trips_7d).alias("avg_total_7d"),
        when(
            period.has_date(date_sub("pickup_date", DAYS_PER_WEEK)), week_change
        ).alias("week_change"),
    )


def detect_volume_alerts(
    trips: DataFrame, period: Period, lookback_weeks: int = 4
) -> DataFrame:
    """Detect surges and drops in each zone's daily trip count within ``period``, including days with no trips.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks``. A count triggers an alert
    when it deviates from the baseline by more than 50% and by more than three Poisson standard deviations.
    """
    history_period = Period(period.first - timedelta(weeks=lookback_weeks), period.last)
    series = build_zone_series(
        count_daily_trips(filter_valid_trips(trips, history_period)),
        history_period,
        "trip_count",
    )
    baseline = (
        sum(
            lag_by_days("trip_count", DAYS_PER_WEEK * weeks)
            for weeks in range(1, lookback_weeks + 1)
        )
        / lookback_weeks
    )
    daily_counts = explode_dates(series, period).select(
        *MART_KEY_SCHEMA,
        lag_by_days("trip_count").alias("trip_count"),
        baseline.alias("expected"),
    )
    deviation = col("trip_count") - col("expected")
    is_anomaly = F.abs(deviation) > greatest(
        col("expected") / 2, 3 * sqrt(col("expected") + 1)
    )
    return daily_counts.filter(is_anomaly).withColumn(
        "direction", when(deviation > 0, "surge").otherwise("drop")
    )


def rank_top_zones(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` zones by trip count, with their share of daily trips and previous day's rank.

    Ties are broken by zone name. Null and empty names count towards the daily total but are not ranked.
    """
    day_window = Window.partitionBy("pickup_date")
    zone_window = Window.partitionBy("pickup_ntaname").orderBy("pickup_date")
    has_previous_day_rank = lag("pickup_date").over(zone_window) == date_sub(
        "pickup_date", 1
    )
    return (
        count_daily_trips(filter_valid_trips(trips))
        .withColumn(
            "day_share", col("trip_count") / F.sum("trip_count").over(day_window)
        )
        .filter(col("pickup_ntaname") != "")
        .withColumn(
            "place",
            row_number().over(day_window.orderBy(desc("trip_count"), "pickup_ntaname")),
        )
        .withColumn(
            "previous_place",
            when(has_previous_day_rank, lag("place").over(zone_window)),
        )
        .filter(col("place") <= top_n)
        .select(
            "pickup_date",
            "place",
            "pickup_ntaname",
            "trip_count",
            "day_share",
            "previous_place",
        )
    )


def compute_hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip count, mean duration and speed (mph) by pickup weekday and hour."""
    hourly_stats = (
        filter_valid_trips(trips)
        .groupBy(
            "pickup_ntaname",
            pickup_weekday().alias("pickup_weekday"),
            pickup_hour().alias("pickup_hour"),
        )
        .agg(
            count("*").alias("trip_count"),
            mean_duration_minutes().alias("avg_duration_minutes"),
            try_divide(avg("trip_distance"), mean_duration_minutes() / 60).alias(
                "speed"
            ),
        )
    )
    zone_trip_count = F.sum("trip_count").over(Window.partitionBy("pickup_ntaname"))
    return hourly_stats.withColumn("zone_share", col("trip_count") / zone_trip_count)


def compute_borough_rollup(trips: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Compute monthly trip counts, revenue and tips per zone, with borough and month subtotals and a grand total.

    ``level`` distinguishes subtotal rows from groups whose zone or borough is null in the data.
    """
    zone_totals = (
        filter_valid_trips(trips)
        .groupBy(pickup_month().alias("pickup_month"), "pickup_ntaname")
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tip_sum"),
            count("tip_amount").alias("tips"),
        )
    )
    rollup_columns = {
        "all": "pickup_month",
        "month": "borough",
        "borough": "pickup_ntaname",
    }
    level = first_matching_label(
        {name: grouping(column) == 1 for name, column in rollup_columns.items()}, "zone"
    )
    return (
        zone_totals.join(
            city_zones.withColumnRenamed("ntaname", "pickup_ntaname"),
            "pickup_ntaname",
            "left",
        )
        .rollup(*rollup_columns.values())
        .agg(
            level.alias("level"),
            F.sum("trips").alias("trip_count"),
            F.sum("revenue").alias("revenue"),
            try_divide(F.sum("tip_sum"), F.sum("tips")).alias("avg_tip_amount"),
        )
        .select(
            "level", *rollup_columns.values(), "trip_count", "revenue", "avg_tip_amount"
        )
    )
