"""Estimate each zone's effective fare rates with ordinary least squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tripmill.models.features import MAX_FARE, MAX_MILES, MAX_MINUTES
from tripmill.operators.daily_stats import filter_valid_trips

MAX_SQUARED_CORRELATION = 0.9999


def fit_zone_fares(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` to each zone's plausible trips.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation fits
    all zones. The coefficients and RMSE are null if either predictor is constant or the two are nearly
    collinear.
    """
    miles = col("trip_distance")
    minutes = col("duration_minutes")
    fare = col("fare_amount")
    trips_by_zone = (
        filter_valid_trips(trips)
        .filter(
            (fare > 0)
            & (fare <= MAX_FARE)
            & (miles <= MAX_MILES)
            & (minutes <= MAX_MINUTES)
        )
        .groupBy("pickup_ntaname")
    )
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_miles_fare = covar_pop(miles, fare)
    cov_minutes_fare = covar_pop(minutes, fare)

    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    is_identifiable = both_vary & (
        cov_miles_minutes**2 <= MAX_SQUARED_CORRELATION * var_miles * var_minutes
    )
    determinant = when(is_identifiable, var_miles * var_minutes - cov_miles_minutes**2)
    per_mile = try_divide(
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes, determinant
    )
    per_minute = try_divide(
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes, determinant
    )
    residual_variance = (
        var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return trips_by_zone.agg(
        count("*").alias("trip_count"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    ).filter(col("trip_count") >= min_trips)
