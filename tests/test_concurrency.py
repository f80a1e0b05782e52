"""Tests for peak trip concurrency: day boundaries, 15-minute bucket boundaries and partitioning."""

import random
import re
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql.functions import col, concat, expr, lit, timestamp_add

from tests.support import (
    CLUSTER_LIKE_CONFIG,
    arrow_table,
    assert_rows,
    at,
    day,
    make_df,
    get_physical_plan,
    make_trip,
)
from tripmill.reports.distributions import compute_peak_concurrency
from tripmill.reports.sql import PEAK_CONCURRENCY
from tripmill.sources.tables import TRIPS_SCHEMA


def make_trips_per_second(spark, num_trips):
    start = expr("TIMESTAMP_NTZ '2015-09-01'")
    return spark.range(num_trips).select(
        timestamp_add("SECOND", col("id"), start).alias("pickup_datetime"),
        timestamp_add("SECOND", col("id") + 600, start).alias("dropoff_datetime"),
        lit(2.0).alias("trip_distance"),
        lit(10.0).alias("total_amount"),
        concat(lit("zone "), col("id") % 2).alias("pickup_ntaname"),
    )


def get_first_stage_plan(df):
    """Return the physical plan from the first shuffle down to the source."""
    return get_physical_plan(df).rpartition("Exchange")[2]


def test_scan_stage_has_no_buffering_operators(spark):
    assert not re.search(
        "Aggregate|Sort|Window",
        get_first_stage_plan(
            compute_peak_concurrency(make_trips_per_second(spark, 100))
        ),
    )


@pytest.mark.parametrize(
    ("trips", "tasks"), [(0, 8), (2_000_000, 10), (20_000_000, 100)]
)
def test_shuffle_partitions_scale_with_trip_count(spark, trips, tasks):
    shuffle = get_first_stage_plan(
        compute_peak_concurrency(make_trips_per_second(spark, trips))
    ).splitlines()[0]

    assert int(re.search(r", (\d+)\)", shuffle)[1]) == tasks


def test_overnight_trips_count_only_while_active(spark):
    trips = [
        *[make_trip("2015-09-01 23:50:00", "beyond midnight", 60)] * 2,
        make_trip("2015-09-02 10:00:00", "beyond midnight"),
        *[make_trip("2015-09-01 23:50:00", "until midnight", 10)] * 2,
        make_trip("2015-09-02 10:00:00", "until midnight"),
        make_trip("2015-09-01 23:50:00", "tied", 11),
        make_trip("2015-09-02 00:05:00", "tied"),
        make_trip("2015-09-01 23:50:00", None, 3 * 24 * 60),
        make_trip("2015-09-03 00:00:00", None),
    ]

    assert_rows(
        compute_peak_concurrency(make_df(spark, "trips", trips)),
        [
            (day("2015-09-01"), "beyond midnight", 2, at("2015-09-01 23:50:00")),
            (day("2015-09-02"), "beyond midnight", 2, at("2015-09-02 00:00:00")),
            (day("2015-09-01"), "until midnight", 2, at("2015-09-01 23:50:00")),
            (day("2015-09-02"), "until midnight", 1, at("2015-09-02 10:00:00")),
            (day("2015-09-01"), "tied", 1, at("2015-09-01 23:50:00")),
            (day("2015-09-02"), "tied", 1, at("2015-09-02 00:00:00")),
            (day("2015-09-01"), None, 1, at("2015-09-01 23:50:00")),
            (day("2015-09-03"), None, 2, at("2015-09-03 00:00:00")),
        ],
    )


def test_matches_reference_sql_at_15_minute_boundaries(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    rng = random.Random(0)

    def sample_boundary_offset(num_buckets):
        return timedelta(
            minutes=15 * rng.randrange(num_buckets),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )

    starts = [
        at("2015-10-03 23:00:00") + sample_boundary_offset(16) for _ in range(1_000)
    ]
    rows = [
        make_trip(
            start,
            f"zone {rng.randrange(100)}",
            dropoff_datetime=start + sample_boundary_offset(8),
        )
        for start in starts
    ]
    expected = (
        duckdb.connect()
        .register("trips", arrow_table(rows, TRIPS_SCHEMA))
        .sql(PEAK_CONCURRENCY)
        .fetchall()
    )

    assert_rows(compute_peak_concurrency(make_df(spark, "trips", rows)), expected)
