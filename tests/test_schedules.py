import random
from datetime import datetime, time, timedelta

from tests.support import (
    assert_rows,
    at,
    dag,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tripmill.lineage import queries
from tripmill.lineage.schedules import dag_schedules
from tripmill.sources.tables import read_table

NOW = at("2015-12-01 03:00")


def compute_schedules(spark, cases, catchup=True):
    """Run ``dag_schedules`` on (start date, cron expression) pairs, numbering the DAG files from 0."""
    dags = [
        dag(str(i), [], start_date=start, schedule=cron, catchup=catchup)
        for i, (start, cron) in enumerate(cases)
    ]
    return dag_schedules(make_df(spark, "dag_manifests", dags), NOW)


def test_schedule_tick_edge_cases(spark):
    expected = {
        ("2015-11-29T00:00:00+03:00", "0 3 * * *"): (
            "2015-11-29",
            "2015-12-01",
            "2015-12-02",
            3,
        ),
        ("2015-11-30T22:00:00-05:00", "0 22 * * *"): (
            "2015-12-01 03:00",
            "2015-12-01 03:00",
            "2015-12-02 03:00",
            1,
        ),
        ("2015-12-01T03:00:01Z", "* * * * *"): (
            "2015-12-01 03:01",
            None,
            "2015-12-01 03:01",
            0,
        ),
        ("2015-11-30T23:59:30", "* * * * *"): (
            "2015-12-01",
            "2015-12-01 03:00",
            "2015-12-01 03:01",
            181,
        ),
        ("2015-10-04T02:10:00", "30 2 4 10 *"): (
            "2015-10-04 02:30",
            "2015-10-04 02:30",
            "2016-10-04 02:30",
            1,
        ),
        ("2096-02-29T00:00:01", "0 0 29 2 *"): ("2104-02-29", None, "2104-02-29", 0),
        ("2015-01-01", "0 0 30 2 *"): (None, None, None, 0),
        ("0001-01-01", "* * * * *"): (
            "0001-01-01",
            "2015-12-01 03:00",
            "2015-12-01 03:01",
            735_932 * 1440 + 181,
        ),
    }
    result = compute_schedules(spark, expected).select(
        "dag_file", "first_tick", "last_tick", "next_tick", "due_runs"
    )

    expected_rows = [
        (str(i), *[tick and at(tick) for tick in ticks], due_runs)
        for i, (*ticks, due_runs) in enumerate(expected.values())
    ]
    assert_rows(result, expected_rows)


def test_only_latest_run_is_due_without_catchup(spark):
    cases = [
        ("2015-01-01", "0 3 * * *"),
        ("2016-01-01", "0 3 * * *"),
        (None, "0 3 * * *"),
    ]
    for catchup in (False, None):
        assert collect_sorted_rows(
            compute_schedules(spark, cases, catchup), "dag_file", "due_runs"
        ) == [("0", 1), ("1", 0), ("2", None)]


def test_reports_malformed_start_dates_and_cron_expressions(spark):
    starts = [
        None,
        "",
        "2015-02-29",
        "2015-1-1",
        "0000-01-01",
        "2015-01-01Z",
        "2015-01-01 00:00:00",
        "2015-01-01\n",
    ]
    starts += [
        "2015-01-01T24:00:00",
        "2015-01-01T00:00",
        "2015-01-01T00:00:00+0300",
        "2015-01-01T00:00:00+24:00",
    ]
    crons = [
        None,
        "",
        "@daily",
        "* * * *",
        "* * * * * *",
        "60 * * * *",
        "* * 0 * *",
        "* * * 13 *",
        "* * * * 8",
    ]
    crons += [
        "*/0 * * * *",
        "5-1 * * * *",
        "1, * * * *",
        "x,1 * * * *",
        "* * * * MON",
        "99999999999999999999 * * * *",
    ]
    result = compute_schedules(
        spark,
        [(start, None) for start in starts] + [("2015-01-01", cron) for cron in crons],
    )

    bad_start = ("unparsed_start", *[None] * 5)
    bad_cron = ("unparsed_schedule", at("2015-01-01"), *[None] * 4)
    assert_rows(
        result.drop("dag_file"), [bad_start] * len(starts) + [bad_cron] * len(crons)
    )


def random_cron_field(rng, min_value, max_value):
    """Return a random cron field expression and the set of values it matches."""
    if rng.random() < 0.3:
        return "*", set(range(min_value, max_value + 1))
    (low, high), step = sorted(
        rng.choices(range(min_value, max_value + 1), k=2)
    ), rng.randint(2, 9)
    candidates = [(f"{low}", [low]), (f"{low}-{high}", range(low, high + 1))]
    candidates += [
        (f"*/{step}", range(min_value, max_value + 1, step)),
        (f"{low}-{high}/{step}", range(low, high + 1, step)),
    ]
    expressions, values = zip(*rng.sample(candidates, rng.randint(1, 2)))
    return ",".join(expressions), set().union(*values)


def test_random_schedules_match_brute_force(spark):
    rng, cases, expected = random.Random(1), [], []
    for i in range(60):
        fields = [
            random_cron_field(rng, *bounds)
            for bounds in [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]
        ]
        expressions, (minutes, hours, days, months, weekdays) = zip(*fields)
        start = NOW + timedelta(seconds=rng.randint(-20_000_000, 2_000_000))
        start_iso = start.isoformat() + rng.choice(
            ["Z", "+05:45", "-00:30", "-11:00", "+23:59"]
        )
        utc_offset, combine_matches = at(start_iso).utcoffset(), (
            all if "*" in (expressions[2], expressions[4]) else any
        )
        ticks = [
            tick - utc_offset
            for day in (
                start.date() + timedelta(days=day_offset) for day_offset in range(700)
            )
            if day.month in months
            and combine_matches(
                [day.day in days, {day.isoweekday(), day.isoweekday() % 7} & weekdays]
            )
            for hour in hours
            for minute in minutes
            if (tick := datetime.combine(day, time(hour, minute))) >= start
        ]
        due_ticks = [tick for tick in ticks if tick <= NOW]
        future_ticks = [tick for tick in ticks if tick > NOW]
        boundary_ticks = (
            min(ticks, default=None),
            max(due_ticks, default=None),
            min(future_ticks, default=None),
        )
        cases.append((start_iso, " ".join(expressions)))
        expected.append(
            (str(i), "ok", start - utc_offset, *boundary_ticks, len(due_ticks))
        )

    assert_rows(compute_schedules(spark, cases), expected)


def test_returns_one_row_per_manifest_without_python_udfs(spark, data_dir):
    result = queries.dag_schedules(spark, data_dir)

    assert [row[:1] for row in collect_sorted_rows(result)] == collect_sorted_rows(
        read_table(spark, data_dir, "dag_manifests"), "dag_file"
    )
    assert "Python" not in get_physical_plan(result)
