"""Forecast daily trip counts per zone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    floor,
    lit,
    median,
    try_divide,
    when,
)

from tripmill.functions.times import date_literal
from tripmill.operators.daily_stats import count_daily_trips, filter_valid_trips
from tripmill.operators.joins import null_safe_join
from tripmill.operators.materialize import checkpoint_rows
from tripmill.operators.series import lag_by_days, explode_dates, build_zone_series
from tripmill.period import Period

WEEKDAYS = range(7)
HALF_LIFE_DAYS = 35
CITY_LEVEL_WEEKS = 6

# Pseudo-count, in trips, for shrinking a zone's weekday pattern towards the city-wide pattern.
PRIOR_TRIPS = 15


def forecast_by_weekday(daily_counts: DataFrame) -> DataFrame:
    """Return an array of expected trip counts by weekday, Monday first, for each zone.

    ``daily_counts`` has each zone's ``trip_count`` on dates ``age`` days before the forecast starts. The
    forecast is the recent city-wide median for the weekday times the zone's share of that weekday.
    Shares are robust to outages and city-wide fluctuations, which would bias a simple mean of the counts.
    """
    weighted = daily_counts.withColumns(
        {
            "weekday": F.weekday("pickup_date"),
            "weighted": col("trip_count") * 0.5 ** (col("age") / HALF_LIFE_DAYS),
        }
    )
    city_daily = weighted.groupBy("weekday", "age").agg(
        F.sum("trip_count").alias("trips"), F.sum("weighted").alias("weighted")
    )
    recent_trips = when(col("age") <= 7 * CITY_LEVEL_WEEKS, col("trips"))
    by_weekday = city_daily.groupBy("weekday").agg(
        F.sum("weighted"), median(recent_trips)
    )
    city_stats = {
        weekday: (volume, level or 0.0)
        for weekday, volume, level in by_weekday.collect()
    }

    share = coalesce(
        try_divide(
            F.sum("weighted"), lit(sum(volume for volume, _ in city_stats.values()))
        ),
        lit(0.0),
    )
    forecasts = []
    for weekday in WEEKDAYS:
        volume, level = city_stats.get(weekday, (0.0, 0.0))
        observed = F.sum(
            when(col("weekday") == weekday, col("weighted")).otherwise(0.0)
        )
        forecasts.append(
            level * share * (observed + PRIOR_TRIPS) / (share * volume + PRIOR_TRIPS)
        )
    return weighted.groupBy("pickup_ntaname").agg(array(*forecasts).alias("by_weekday"))


def forecast_demand(trips: DataFrame, horizon: Period) -> DataFrame:
    """Forecast daily trips over ``horizon`` from earlier trips, alongside actuals and a seasonal naive baseline.

    The baseline repeats the last week before the horizon. Every zone with an earlier trip is included.
    """
    age = datediff(date_literal(horizon.first), "pickup_date")
    daily_counts = checkpoint_rows(count_daily_trips(filter_valid_trips(trips)))
    forecasts = forecast_by_weekday(
        daily_counts.withColumn("age", age).filter(col("age") > 0)
    )
    observed = build_zone_series(
        daily_counts,
        Period(horizon.first - timedelta(weeks=1), horizon.last),
        "trip_count",
    )
    baseline_lag_days = (7 * (floor(-age / 7) + 1)).cast("int")
    return explode_dates(
        null_safe_join(forecasts, observed, ["pickup_ntaname"]), horizon
    ).select(
        "pickup_date",
        "pickup_ntaname",
        lag_by_days("trip_count").alias("actual_trips"),
        lag_by_days("trip_count", baseline_lag_days).alias("baseline_trips"),
        col("by_weekday")[F.weekday("pickup_date")].alias("forecast_trips"),
    )
