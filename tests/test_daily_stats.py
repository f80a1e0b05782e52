import re

from pyspark.sql.functions import col, timestamp_micros

from tests.edge_trips import EXPECTED_EDGE_STATS, EDGE_TRIPS, PERIOD, RUN_TIME
from tests.support import (
    assert_rows,
    at,
    day,
    get_final_plan,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.functions.times import epoch_micros
from tripmill.operators.daily_stats import compute_daily_trip_stats, filter_valid_trips
from tripmill.operators.totals import Totals
from tripmill.period import Days, Period
from tripmill.sources.monthly_table import TripTable
from tripmill.sources.tables import (
    DAILY_STATS_SCHEMA,
    TRIPS_SCHEMA,
    cast_to_schema,
    read_table,
)


def test_edge_cases(spark):
    stats = compute_daily_trip_stats(
        make_df(spark, "trips", EDGE_TRIPS), PERIOD, RUN_TIME
    )

    assert stats.dtypes == list(DAILY_STATS_SCHEMA.items())
    assert_rows(stats, EXPECTED_EDGE_STATS)


def test_duration_truncates_pickup_and_dropoff_to_seconds(spark):
    trips = [
        make_trip(
            "2015-09-01 00:00:00.9",
            trip_id=1,
            dropoff_datetime=at("2015-09-01 00:00:01.1"),
        ),
        make_trip(
            "2015-09-01 00:00:00.1",
            trip_id=2,
            dropoff_datetime=at("2015-09-01 00:00:00.9"),
        ),
        make_trip(
            "1969-12-31 23:59:59.5",
            trip_id=3,
            dropoff_datetime=at("1970-01-01 00:00:00.5"),
        ),
        make_trip("2015-10-04 01:59:00", trip_id=4, minutes=62),
    ]
    assert collect_sorted_rows(
        filter_valid_trips(make_df(spark, "trips", trips)),
        "trip_id",
        "pickup_date",
        "duration_seconds",
    ) == [
        (1, day("2015-09-01"), 1),
        (2, day("2015-09-01"), 0),
        (3, day("1969-12-31"), 1),
        (4, day("2015-10-04"), 3720),
    ]


def test_stats_match_after_casting_source_types(spark):
    ltz_columns = {
        name: timestamp_micros(epoch_micros(col(name)))
        for name in ("pickup_datetime", "dropoff_datetime")
    }
    narrow_types = {
        "passenger_count": "tinyint",
        "trip_distance": "float",
        "fare_amount": "decimal(9,2)",
    }
    source_df = make_df(spark, "trips", EDGE_TRIPS).withColumns(
        ltz_columns
        | {name: col(name).cast(dtype) for name, dtype in narrow_types.items()}
    )

    assert_rows(
        compute_daily_trip_stats(
            cast_to_schema(source_df, TRIPS_SCHEMA), PERIOD, RUN_TIME
        ),
        EXPECTED_EDGE_STATS,
    )


def test_default_processed_at_has_second_precision_and_is_stable_across_actions(spark):
    timestamps = (
        compute_daily_trip_stats(make_df(spark, "trips", EDGE_TRIPS))
        .select("processed_at")
        .distinct()
    )
    [(processed_at,)] = collect_sorted_rows(timestamps)

    assert processed_at.microsecond == 0
    assert collect_sorted_rows(timestamps) == [(processed_at,)]


def test_period_stats_equal_union_of_monthly_results(spark, hostile_dir):
    trips = read_table(spark, hostile_dir, "trips")
    period = Period.parse("2015-08-30", "2015-10-04")
    monthly_rows = [
        row
        for month in period.by_month()
        for row in collect_sorted_rows(compute_daily_trip_stats(trips, month, RUN_TIME))
    ]

    assert_rows(compute_daily_trip_stats(trips, period, RUN_TIME), monthly_rows)
    assert Totals.of(compute_daily_trip_stats(trips, period)) == Totals(
        len(monthly_rows), filter_valid_trips(trips, period).count()
    )


def test_plan_has_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, hostile_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(
        compute_daily_trip_stats(read_table(spark, hostile_dir, "trips"), PERIOD)
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()

    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert (
        "GreaterThanOrEqual(pickup_datetime" in pushed_filters
        and "GreaterThan(trip_distance" in pushed_filters
    )
    assert "trip_id" not in read_schema and "loaded_at" not in read_schema


def test_period_filter_prunes_source_partitions(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    table = TripTable(spark, str(tmp_path))
    table.append(make_df(spark, "trips", EDGE_TRIPS))
    stats = compute_daily_trip_stats(table.read(), PERIOD, RUN_TIME)

    assert_rows(stats, EXPECTED_EDGE_STATS)
    pruning_pattern = r"PartitionFilters: .*pickup_month#\d+ >= 201509.*GreaterThanOrEqual\(pickup_date"
    assert re.search(pruning_pattern, get_final_plan(stats))


def test_non_contiguous_days_select_only_matching_trips(spark, hostile_dir):
    valid_trips = filter_valid_trips(read_table(spark, hostile_dir, "trips"))
    every_third_day = Days(frozenset(sorted(Days.of(valid_trips).dates)[::3]))
    expected = [
        row
        for row in collect_sorted_rows(valid_trips, "pickup_date", "trip_id")
        if row[0] in every_third_day.dates
    ]

    assert (
        collect_sorted_rows(
            filter_valid_trips(valid_trips.drop("pickup_date"), every_third_day),
            "pickup_date",
            "trip_id",
        )
        == expected
    )
    assert Days(frozenset()).select(valid_trips).isEmpty()


def test_non_contiguous_days_prune_intermediate_month_partitions(spark, tmp_path):
    table = TripTable(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "trips",
            [make_trip("2015-01-01"), make_trip("2015-05-01"), make_trip("2015-09-01")],
        )
    )
    for file in (tmp_path / "pickup_month=201505").glob("*.parquet"):
        file.write_text("made unreadable, so that any scan of it fails")

    assert (
        filter_valid_trips(
            table.read(), Days(frozenset([day("2015-01-01"), day("2015-09-01")]))
        ).count()
        == 2
    )
