"""From raw trips to the rows of the daily mart: one scan and one shuffle of partial aggregates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr

from tripmill.functions.times import time_literal, utc_now
from tripmill.functions.trips import duration_seconds, is_valid, loaded_by, pickup_date
from tripmill.period import Days, Period
from tripmill.sources.tables import DAILY_METRICS_SCHEMA, MART_KEY_SCHEMA


def filter_valid_trips(
    trips: DataFrame, period: Period | Days | None = None
) -> DataFrame:
    """The valid trips of ``period``, or of all time, with their date and duration added.

    Nothing else is filtered: repeated records, empty zones and negative fares all stay.
    """
    if period is not None:
        trips = period.select(trips)
    return (
        trips.filter(is_valid())
        .withColumns(
            {"pickup_date": pickup_date(), "duration_seconds": duration_seconds()}
        )
        .withColumn("duration_minutes", col("duration_seconds") / 60)
    )


def filter_loaded_as_of(trips: DataFrame, moment: datetime) -> DataFrame:
    """The trips that a run starting at ``moment`` finds. Without load times that is all of them."""
    return (
        trips.filter(loaded_by(time_literal(moment)))
        if "loaded_at" in trips.columns
        else trips
    )


def mean_duration_minutes() -> Column:
    """The mean duration. Whole seconds add up exactly, so the order of the rows cannot change it."""
    return avg("duration_seconds") / 60


def metric_aggregates(counted: str | None = None) -> list[Column]:
    """The mart's count, passenger sum and means, over all of a group's trips or those that meet ``counted``.

    Sums and means skip nulls, so the mean fare and tip can rest on fewer trips than ``trip_count``.
    """
    only = f"FILTER (WHERE {counted})" if counted else ""
    figures = {
        "trip_count": f"count(*) {only}",
        "passenger_count": f"sum(passenger_count) {only}",
        "avg_distance": f"avg(trip_distance) {only}",
        "avg_fare_amount": f"avg(fare_amount) {only}",
        "avg_tip_amount": f"avg(tip_amount) {only}",
        "avg_total_amount": f"avg(total_amount) {only}",
        "avg_duration_minutes": f"avg(duration_seconds) {only} / 60",
    }
    return [
        expr(f"CAST({figure} AS {DAILY_METRICS_SCHEMA[name]}) AS {name}")
        for name, figure in figures.items()
    ]


def compute_daily_metrics(valid: DataFrame) -> DataFrame:
    """The figures per pickup date and zone, from a table or a stream of ``valid_trips``.

    Zones are compared exactly, and null is a zone of its own.
    """
    return valid.groupBy(*MART_KEY_SCHEMA).agg(*metric_aggregates())


def count_daily_trips(valid: DataFrame) -> DataFrame:
    """Only the ``trip_count`` of ``daily_figures``."""
    return valid.groupBy(*MART_KEY_SCHEMA).agg(count("*").alias("trip_count"))


def with_processed_at(
    figures: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the run's time, by default now, as a constant that stays the same in every action."""
    return figures.withColumn("processed_at", time_literal(processed_at or utc_now()))


def compute_daily_trip_stats(
    trips: DataFrame,
    period: Period | Days | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """The mart's rows for ``period``, or for all time."""
    return with_processed_at(
        compute_daily_metrics(filter_valid_trips(trips, period)), processed_at
    )
