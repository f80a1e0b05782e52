from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.hostile_tables import EDGE_CASE_DATES
from tests.support import at, day, collect_sorted_rows
from tripmill.errors import PeriodError
from tripmill.operators.run_periods import with_periods
from tripmill.period import MAX_SCAN_RANGES, Days, Period
from tripmill.sources.tables import read_table

RUN_TIME = at("2015-09-10 03:00")


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (None, None, "2015-09-09..2015-09-09"),
        ("", "", "2015-09-09..2015-09-09"),
        ("2015-09-01", "", "2015-09-01..2015-09-01"),
        ("2015-09-01", "2015-09-07", "2015-09-01..2015-09-07"),
        ("", "2015-09-12", "2015-09-09..2015-09-12"),
    ],
)
def test_unset_parameters_use_defaults(first, last, expected):
    assert str(Period.for_run(RUN_TIME, first, last)) == expected


def test_interval_start_determines_period_start():
    assert Period.for_run(RUN_TIME, interval_start=at("2015-09-05 03:00")).first == day(
        "2015-09-05"
    )


def test_timezone_aware_run_time_is_converted_to_utc():
    assert Period.for_run(at("2015-09-10 02:00+03:00")).first == day("2015-09-08")


@pytest.mark.parametrize("text", EDGE_CASE_DATES)
def test_rejects_malformed_dates(text):
    with pytest.raises(PeriodError):
        Period.parse(text, "2016-01-01")


def test_rejects_end_before_default_start():
    with pytest.raises(PeriodError, match="ends before"):
        Period.for_run(RUN_TIME, "", "2015-09-07")


@given(st.dates(), st.integers(0, 800))
def test_by_month_covers_period_without_gaps_or_overlaps(end_date, span_days):
    period = Period(
        end_date - timedelta(days=min(span_days, (end_date - date.min).days)), end_date
    )
    months = list(period.by_month())

    assert (months[0].first, months[-1].last) == (period.first, period.last)
    assert all(
        month.first.replace(day=1) == month.last.replace(day=1) for month in months
    )
    assert all(
        (later.first - earlier.last).days == 1 and later.first.day == 1
        for earlier, later in pairwise(months)
    )


@given(st.frozensets(st.dates(date(2015, 1, 1), date(2015, 3, 1)), max_size=30))
def test_covering_periods_include_each_date_once_within_range_limit(dates):
    periods = Days(dates).covering_periods()

    assert len(periods) <= MAX_SCAN_RANGES
    assert all({period.first, period.last} <= dates for period in periods)
    assert all(
        sum(period.first <= input_date <= period.last for period in periods) == 1
        for input_date in dates
    )


def test_with_periods_matches_period_for_run(spark, hostile_dir):
    runs = with_periods(read_table(spark, hostile_dir, "dag_runs"))
    columns = [
        "status",
        "period_start",
        "period_end",
        "run_after",
        "first_date",
        "last_date",
        "data_interval_start",
    ]
    for status, start, end, *parameters in collect_sorted_rows(runs, *columns):
        if status == "ok":
            assert Period.for_run(*parameters) == Period(start, end)
        else:
            with pytest.raises(PeriodError):
                Period.for_run(*parameters)
