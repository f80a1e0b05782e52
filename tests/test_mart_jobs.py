"""Tests for the write scope and failure modes of Parquet mart rebuilds, backfills, refreshes and maintenance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.edge_trips import EDGE_TRIPS
from tests.support import (
    assert_rows,
    at,
    list_data_files,
    day,
    make_df,
    mart_row,
    collect_sorted_rows,
    make_trip,
)
from tripmill.errors import EmptyPeriodError, LineageError, VerificationError
from tripmill.operators.totals import Totals
from tripmill.period import Period
from tripmill.plans.backfill import backfill
from tripmill.plans.chain import Job, run_in_dependency_order
from tripmill.plans.compact import compact
from tripmill.plans.refresh import refresh
from tripmill.plans.replay import REPLAYED_STATS_SCHEMA, replay_runs
from tripmill.sources.monthly_table import Mart
from tripmill.sources.tables import read_table


@pytest.fixture
def trips(spark):
    return make_df(spark, "trips", EDGE_TRIPS)


@pytest.fixture
def mart(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))
    mart.append(
        make_df(
            spark,
            "stored_stats",
            map(mart_row, ["2015-08-31", "2015-09-01", "2015-09-02", "2015-09-04"]),
        )
    )
    return mart


def month_files(mart, month):
    return list_data_files(f"{mart.path}/pickup_month={month}")


def trips_by_day(mart):
    return {
        str(date): trip_count
        for date, trip_count in collect_sorted_rows(
            mart.read().groupBy("pickup_date").sum("trip_count")
        )
    }


def with_corrupting_writer(mart, transform):
    """Return a mart at the same path that applies `transform` to the data before overwriting partitions."""

    class CorruptingMart(Mart):
        def replace_months(self, months, df):
            super().replace_months(months, transform(df))

    return CorruptingMart(mart.spark, mart.path)


def test_delete_physically_removes_rows_and_preserves_other_partitions(mart):
    september_files = month_files(mart, 201509)
    for _ in range(2):
        mart.delete_period(Period.parse("2015-07-01", "2015-08-31"))

    assert (
        sum(
            pq.read_metadata(Path(mart.path, name)).num_rows
            for name in list_data_files(mart.path)
        )
        == 3
    )
    assert month_files(mart, 201509) == september_files


@pytest.mark.parametrize("writers", [None, 4])
def test_compaction_writes_each_date_to_one_sorted_file(
    spark, hostile_dir, tmp_path, writers
):
    mart = Mart(spark, str(tmp_path), writers=writers)
    for _ in range(2):
        mart.append(read_table(spark, hostile_dir, "stored_stats"))
    compact(mart)
    first_pass_rows = collect_sorted_rows(mart.read())
    compact(mart)

    assert_rows(mart.read(), first_pass_rows)
    seen_dates = set()
    for name in list_data_files(tmp_path):
        keys = [
            (row["pickup_date"], row["pickup_ntaname"])
            for row in pq.read_table(tmp_path / name).to_pylist()
        ]
        dates = {date for date, _ in keys}
        assert keys == sorted(set(keys))
        assert {f"pickup_month={date:%Y%m}" for date in dates} == {
            Path(name).parent.name
        }
        assert not dates & seen_dates
        seen_dates |= dates


def test_restarted_backfill_skips_only_verified_months(spark, trips, mart, tmp_path):
    class FailingMart(Mart):
        def replace_period(self, period, df):
            if period.first.month == 9:
                self.append(df.limit(1))
                raise InterruptedError
            super().replace_period(period, df)

    mart.append(
        make_df(spark, "stored_stats", [mart_row("2015-10-05"), mart_row("2015-10-06")])
    )
    period = Period.parse("2015-08-15", "2015-10-05")
    ledger_path = str(tmp_path / "ledger")
    with pytest.raises(InterruptedError):
        backfill(trips, FailingMart(spark, mart.path), period, ledger_path)
    august_files = month_files(mart, 201508)
    reports = backfill(trips, mart, period, ledger_path)

    assert [str(report.period) for report in reports] == [
        "2015-09-01..2015-09-30",
        "2015-10-01..2015-10-05",
    ]
    assert trips_by_day(mart) == {
        "2015-08-31": 1,
        "2015-09-01": 4,
        "2015-09-03": 1,
        "2015-09-04": 1,
        "2015-10-06": 99,
    }
    assert month_files(mart, 201508) == august_files
    assert backfill(trips, mart, period, ledger_path) == []


def test_backfill_raises_on_empty_period(trips, mart, tmp_path):
    with pytest.raises(EmptyPeriodError):
        backfill(
            trips,
            mart,
            Period.parse("2015-09-02", "2015-09-02"),
            str(tmp_path / "ledger"),
        )


def test_refresh_updates_only_dates_with_new_trips_and_retries_unverified_writes(
    spark, tmp_path
):
    rows = [
        make_trip("2015-07-01 10:00"),
        make_trip("2015-07-02 10:00"),
        make_trip("2015-08-01 10:00", loaded_at=None),
    ]
    rows += [make_trip("2015-07-01 11:00", zone="B", loaded_at=at("2015-09-02"))]
    rows += [
        make_trip("2015-08-01 11:00", total_amount=0.0, loaded_at=at("2015-09-02"))
    ]
    trips = make_df(spark, "trips", rows)
    mart = Mart(spark, str(tmp_path / "mart"))
    ledger_path = str(tmp_path / "ledger")

    assert refresh(trips, mart, ledger_path, at("2015-09-01")) == Totals(3, 3)
    august_files = month_files(mart, 201508)
    with pytest.raises(VerificationError):
        refresh(
            trips,
            with_corrupting_writer(mart, lambda df: df.filter("pickup_ntaname = 'A'")),
            ledger_path,
            at("2015-09-02"),
        )
    assert refresh(trips, mart, ledger_path, at("2015-09-03")) == Totals(2, 2)
    assert refresh(trips, mart, ledger_path, at("2015-09-04")) == Totals(0, 0)
    assert refresh(trips, mart, ledger_path, at("2015-08-01")) == Totals(0, 0)

    assert month_files(mart, 201508) == august_files
    assert collect_sorted_rows(mart.read(), "pickup_date", "processed_at") == [
        (day("2015-07-01"), at("2015-09-03")),
        (day("2015-07-01"), at("2015-09-03")),
        (day("2015-07-02"), at("2015-09-01")),
        (day("2015-08-01"), at("2015-09-01")),
    ]


def test_replay_rejects_invalid_runs_and_keeps_latest_valid_run(spark, tmp_path):
    def make_run(run_id, run_after, first_date, last_date):
        return {
            "run_id": run_id,
            "run_after": at(run_after),
            "first_date": first_date,
            "last_date": last_date,
        }

    runs = [
        make_run(1, "2015-09-05", "0001-01-01", "9999-12-31"),
        make_run(2, "2015-09-05", "2015-09-02", ""),
    ]
    runs += [
        make_run(3, "2015-09-09", "2015-09-03", "2015-09-01"),
        make_run(4, "2015-09-09", "soon", ""),
    ]
    trips = [
        make_trip("2015-09-01 10:00"),
        make_trip("2015-09-02 10:00"),
        make_trip("2015-09-02 11:00", loaded_at=at("2015-09-06")),
    ]
    mart = Mart(spark, str(tmp_path), REPLAYED_STATS_SCHEMA)
    rejected_runs = replay_runs(
        make_df(spark, "dag_runs", runs), make_df(spark, "trips", trips), mart
    )

    assert collect_sorted_rows(rejected_runs, "run_id", "status") == [
        (3, "reversed"),
        (4, "bad_date"),
    ]
    assert collect_sorted_rows(mart.read(), "run_id", "trip_count") == [(1, 1), (2, 1)]


def test_jobs_run_in_dependency_order_and_stop_on_failure():
    executed_jobs = []

    def make_job(name, inputs, outputs):
        return Job(name, inputs, outputs, lambda: executed_jobs.append(name))

    jobs = [
        make_job("yearly", ["m", "y"], ["y"]),
        make_job("monthly", ["d"], ["m"]),
        make_job("daily", ["trips"], ["d"]),
    ]
    assert (
        run_in_dependency_order(jobs) == executed_jobs == ["daily", "monthly", "yearly"]
    )

    executed_jobs.clear()
    with pytest.raises(ZeroDivisionError):
        run_in_dependency_order([*jobs, Job("load", [], ["trips"], lambda: 1 / 0)])
    with pytest.raises(LineageError, match="cycle"):
        run_in_dependency_order([*jobs, make_job("loop", ["y"], ["trips"])])
    with pytest.raises(LineageError, match="more than once"):
        run_in_dependency_order([*jobs, make_job("rival", [], ["d"])])
    assert executed_jobs == []
