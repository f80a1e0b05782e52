"""Tests for dates at and beyond the limits of Python's date range."""

from pyspark.sql.functions import expr, year

from tests.support import (
    CLUSTER_LIKE_CONFIG,
    at,
    change,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.operators import joins
from tripmill.plans.refresh import refresh
from tripmill.plans.replay import REPLAYED_STATS_SCHEMA, replay_runs
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.tables import DAILY_METRICS_SCHEMA
from tripmill.streaming.corrections import CorrectedTrips
from tripmill.streaming.ingest import append_new_records


def make_extreme_date_trips(spark, loaded_at="2015-09-01"):
    """Build trips in the years 15 BC, 2015 and 10015, using the year offset from 2015 as the trip ID."""
    rows = [
        make_trip(trip_id=year_offset, loaded_at=at(loaded_at))
        for year_offset in (-2029, 0, 8000)
    ]
    shifted_cols = {
        name: expr(f"{name} + make_ym_interval(trip_id)")
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    return make_df(spark, "trips", rows).withColumns(shifted_cols)


def trips_by_year(mart):
    return sorted(collect_sorted_rows(mart.read(), year("pickup_date"), "trip_count"))


def test_refresh_overwrites_extreme_dates(spark, tmp_path):
    mart = Mart(spark, f"{tmp_path}/mart")
    trips = make_extreme_date_trips(spark).union(
        make_extreme_date_trips(spark, "2015-09-03")
    )
    for run_time, count in [("2015-09-02", 1), ("2015-09-04", 2)]:
        refresh(trips, mart, f"{tmp_path}/ledger", at(run_time))
        assert trips_by_year(mart) == [(-14, count), (2015, count), (10015, count)]


def test_streaming_handles_extreme_dates(spark, tmp_path):
    table = TripTable(spark, f"{tmp_path}/trips")
    mart = Mart(spark, f"{tmp_path}/mart", DAILY_METRICS_SCHEMA)
    table.create()
    for _ in range(2):
        append_new_records(table, make_extreme_date_trips(spark))
    corrected_trips = CorrectedTrips.open(table.read(), mart, f"{tmp_path}/working")
    corrected_trips.apply(
        make_df(spark, "trip_changes", [change(1, "update", "2015-10-01", 8000)]), mart
    )

    assert trips_by_year(mart) == [(-14, 1), (2015, 2)]


def test_replay_of_max_date_range_does_not_shuffle_trips(
    spark, tmp_path, configure, monkeypatch
):
    configure(CLUSTER_LIKE_CONFIG)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    monkeypatch.delattr(joins, "salted_join")
    run = {
        "run_id": 1,
        "run_after": at("2015-10-01"),
        "first_date": "0001-01-01",
        "last_date": "9999-12-31",
    }
    mart = Mart(spark, f"{tmp_path}/mart", REPLAYED_STATS_SCHEMA)
    replay_runs(make_df(spark, "dag_runs", [run]), make_extreme_date_trips(spark), mart)

    assert trips_by_year(mart) == [(2015, 1)]
