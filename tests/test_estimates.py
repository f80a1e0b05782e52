"""Tests that validate sketch estimates and the audit sample against exact results."""

import math
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count_if, lit

from tests.support import (
    at,
    connect_duckdb,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_trip,
)
from tripmill.audits import queries as audits
from tripmill.audits.sample import audit_sample
from tripmill.period import Period
from tripmill.reports import queries as reports
from tripmill.reports.distinct_trips import (
    build_daily_sketches,
    estimate_distinct_trips,
)
from tripmill.sources.tables import TRIPS_SCHEMA, cast_to_schema, read_table
from tripmill.sql import PICKUP_MONTH_EXPR, TRIP_COLUMNS, VALID_TRIPS_CTE


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"WITH {VALID_TRIPS_CTE} SELECT {PICKUP_MONTH_EXPR}, pickup_ntaname, list_sort(list(duration_minutes)) FROM valid GROUP BY ALL"
    exact = {
        (month, zone): durations
        for month, zone, durations in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    result = collect_sorted_rows(reports.approx_duration_quantiles(spark, data_dir))

    assert len(result) == len(exact)
    for month, zone, count, *estimates in result:
        durations = exact[month, zone]
        assert count == len(durations)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_distinct_trip_estimates_are_within_three_percent(spark, data_dir):
    sql = f"""
        WITH {VALID_TRIPS_CTE}, dated AS (SELECT *, date_trunc('month', pickup_date)::DATE AS month FROM valid)
        SELECT ['day', 'month', NULL, 'all'][grouping(month, pickup_date) + 1],
               coalesce(pickup_date, month, min(pickup_datetime)::DATE), count(*), count(DISTINCT trip_id)
        FROM dated GROUP BY ROLLUP (month, pickup_date) HAVING count(*) > 0"""
    exact = {
        (level, start): counts
        for level, start, *counts in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    result = collect_sorted_rows(reports.approx_distinct_trips(spark, data_dir))

    assert len(result) == len(exact)
    for level, start, row_count, estimate in result:
        expected_row_count, distinct_count = exact[level, start]
        assert row_count == expected_row_count
        assert abs(estimate - distinct_count) <= max(2, 0.03 * distinct_count)


def test_merged_sketches_deduplicate_trip_ids_across_days(spark):
    trips = [
        make_trip(f"2015-09-0{day} 10:00", trip_id=trip_id)
        for day in (1, 2, 3)
        for trip_id in (1, day, None)
    ]
    sketches = build_daily_sketches(make_df(spark, "trips", trips))

    assert collect_sorted_rows(
        estimate_distinct_trips(sketches, Period.parse("2015-09-01", "2015-09-02"))
    ) == [(6, 2)]
    assert collect_sorted_rows(
        estimate_distinct_trips(sketches, Period.parse("2016-01-01", "2016-01-02"))
    ) == [(0, 0)]


def test_sample_is_stratified_and_unbiased(spark, data_dir):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {VALID_TRIPS_CTE} SELECT {PICKUP_MONTH_EXPR}, {TRIP_COLUMNS} FROM valid"
        )
        .fetchall()
    ):
        strata[row[0], row[-1]].append(row)
    for *row, weight in collect_sorted_rows(audits.audit_sample(spark, data_dir)):
        stratum_size = len(strata[row[0], row[-1]])
        assert weight == stratum_size / min(stratum_size, 20)
        samples[row[0], row[-1]].append(tuple(row))

    relative_ranks = []
    for stratum, rows in strata.items():
        assert len(samples[stratum]) == min(len(rows), 20)
        assert Counter(map(repr, samples[stratum])) <= Counter(map(repr, rows))
        if len(rows) > 20:
            times = sorted(row[2] for row in rows)
            ranks = [
                (bisect_left(times, row[2]) + bisect_right(times, row[2])) / 2
                for row in samples[stratum]
            ]
            relative_ranks += [rank / len(rows) for rank in ranks]
    if relative_ranks:
        assert abs(statistics.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(relative_ranks)
        )


def test_sample_depends_on_seed_but_not_row_order(spark, hostile_dir):
    trips = read_table(spark, hostile_dir, "trips")
    baseline = repr(collect_sorted_rows(audit_sample(trips)))

    assert (
        repr(
            collect_sorted_rows(
                audit_sample(trips.repartition(5).sortWithinPartitions("fare_amount"))
            )
        )
        == baseline
    )
    assert repr(collect_sorted_rows(audit_sample(trips, seed=1))) != baseline


def test_duplicate_rows_are_sampled_proportionally(spark):
    trips = [
        make_trip(at("2015-09-01"), zone=f"zone {zone}", trip_id=0 if i < 100 else i)
        for zone in range(60)
        for i in range(300)
    ]
    ids = [
        trip_id
        for (trip_id,) in collect_sorted_rows(
            audit_sample(make_df(spark, "trips", trips)), "trip_id"
        )
    ]

    assert len(ids) == 60 * 20
    assert abs(ids.count(0) / len(ids) - 1 / 3) < 0.05


def test_sampled_duplicate_counts_match_hypergeometric_mean_and_variance(spark):
    num_zones = 1_000
    rows_per_zone = 100
    num_duplicates = 30
    sample_size = 20
    ids = spark.range(num_zones * rows_per_zone).selectExpr(
        f"greatest(id % {rows_per_zone} - {num_duplicates - 1}, 0) AS n",
        f"id DIV {rows_per_zone} AS z",
    )
    trips = ids.select(
        *[lit(value).alias(name) for name, value in make_trip().items()], "n", "z"
    )
    trips = cast_to_schema(trips, TRIPS_SCHEMA).withColumns(
        {"trip_id": col("n"), "pickup_ntaname": col("z").cast("string")}
    )
    sample = audit_sample(trips, sample_size)
    duplicate_counts = [
        count
        for _, count in collect_sorted_rows(
            sample.groupBy("pickup_ntaname").agg(count_if(col("trip_id") == 0))
        )
    ]

    duplicate_rate = num_duplicates / rows_per_zone
    assert statistics.mean(duplicate_counts) == pytest.approx(
        sample_size * duplicate_rate, abs=0.25
    )
    hypergeometric_variance = (
        sample_size
        * duplicate_rate
        * (1 - duplicate_rate)
        * (rows_per_zone - sample_size)
        / (rows_per_zone - 1)
    )
    assert statistics.variance(duplicate_counts) == pytest.approx(
        hypergeometric_variance, rel=0.2
    )
    assert "Partial" in re.findall(
        r"WindowGroupLimit .*, (\w+)", get_physical_plan(sample)
    )
