"""Queries that train and apply the models on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.functions.times import time_literal
from tripmill.models import anomalies, fares, forecast, zone_types
from tripmill.models.predictors import DurationModel, TipModel, was_tipped
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.period import Period
from tripmill.sources.tables import read_table

SCORING_STARTS = datetime(2015, 10, 1)


def _split_by_time(
    valid_trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_datetime") < time_literal(cutoff)
    return valid_trips.filter(is_before_cutoff), valid_trips.filter(~is_before_cutoff)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's effective base fare, per-mile rate and per-minute rate, with the RMSE of the fit."""
    return fares.fit_zone_fares(read_table(spark, data_dir, "trips"))


def duration_model(
    spark: SparkSession, data_dir: str, scoring_starts: datetime = SCORING_STARTS
) -> DataFrame:
    """Train on trips before ``scoring_starts`` and return actual and predicted minutes for the rest."""
    train, holdout = _split_by_time(
        filter_valid_trips(read_table(spark, data_dir, "trips")), scoring_starts
    )
    scored = DurationModel.fit(train).predict(holdout)
    return scored.selectExpr(
        "trip_id",
        "pickup_datetime",
        "duration_minutes AS actual_minutes",
        "predicted_minutes",
    )


def tip_model(
    spark: SparkSession, data_dir: str, scoring_starts: datetime = SCORING_STARTS
) -> DataFrame:
    """Predict tip probability for card trips from ``scoring_starts`` onwards, including those with an unknown tip."""
    card_trips = filter_valid_trips(read_table(spark, data_dir, "trips")).filter(
        col("payment_type") == "card"
    )
    train, holdout = _split_by_time(card_trips, scoring_starts)
    scored = TipModel.fit(train).predict(holdout)
    return scored.select(
        "trip_id", "pickup_datetime", was_tipped().alias("tipped"), "tip_probability"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2015-10-18",
    last_date: str = "2015-10-31",
) -> DataFrame:
    """Forecast each zone's daily trips for a period, alongside actuals and a baseline from the preceding week."""
    return forecast.forecast_demand(
        read_table(spark, data_dir, "trips"), Period.parse(first_date, last_date)
    )


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their distribution of pickup hours."""
    return zone_types.cluster_zones(read_table(spark, data_dir, "trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid trip for anomalous combinations of route, time, distance and price."""
    return anomalies.score_anomalies(read_table(spark, data_dir, "trips"))
