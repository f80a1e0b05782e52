from pyspark.sql.functions import desc

from tests.edge_trips import EDGE_TRIPS
from tests.support import (
    assert_rows,
    at,
    change,
    list_data_files,
    day,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.operators.daily_stats import compute_daily_trip_stats, filter_valid_trips
from tripmill.plans.corrections import correct_mart, merge_changes
from tripmill.plans.intake import ParsedLineTable, ValidatedTripTable
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.tables import DAILY_METRICS_SCHEMA, TRIP_RECORD_SCHEMA, read_table


def test_reload_appends_only_new_lines(spark, hostile_dir, tmp_path):
    lines = read_table(spark, hostile_dir, "trip_lines")
    table = ParsedLineTable(spark, str(tmp_path))
    for batch in (lines.filter("line_no < 40"), lines, lines):
        table.load(batch)

    data_lines = lines.filter("line_no != 1")
    assert collect_sorted_rows(
        table.read(), "file_name", "line_no"
    ) == collect_sorted_rows(data_lines, "file_name", "line_no")
    assert table.trips().count() + table.quarantine().count() == data_lines.count()
    assert set(collect_sorted_rows(table.quarantine().drop("status"))) < set(
        collect_sorted_rows(data_lines)
    )


def test_validation_splits_input_and_overwrites_previous_output(spark, tmp_path):
    table = ValidatedTripTable(spark, str(tmp_path))
    trips = make_df(spark, "trips", EDGE_TRIPS)
    (tmp_path / "_notes.txt").write_text("not the job's own file")

    assert table.screen(trips) == (7, 6)
    assert_rows(
        table.valid(),
        collect_sorted_rows(filter_valid_trips(trips), *TRIP_RECORD_SCHEMA),
    )
    assert table.screen(make_df(spark, "trips", [make_trip()])) == (1, 0)
    assert table.rejected().isEmpty()
    assert (tmp_path / "_notes.txt").exists()


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    existing_trips = [
        make_trip("2015-06-01", trip_id=None),
        make_trip("2015-07-01", trip_id=1),
        make_trip("2015-08-01", trip_id=1),
    ]
    existing_trips += [
        make_trip(trip_id=2, pickup_datetime=None),
        make_trip("2015-08-02", trip_id=3),
    ]
    changes = [
        change(1, "update", "2015-10-02", 1, pickup="2015-09-01"),
        change(2, "delete", "2015-10-01", 1),
        change(3, "insert", "2015-10-01", 2),
        change(4, "delete", "2015-10-01", 2),
        *[change(5, "DELETE", "2015-10-01", 3)] * 2,
        change(6, "delete", None, 3),
    ]
    table = TripTable(spark, str(tmp_path / "trips"))
    quarantine_path = str(tmp_path / "unusable")
    table.append(make_df(spark, "trips", existing_trips))
    june_files = list_data_files(f"{table.path}/pickup_month=201506")

    assert merge_changes(
        table, make_df(spark, "trip_changes", changes), quarantine_path
    ) == {0, 201507, 201508, 201509}
    assert merge_changes(
        table, make_df(spark, "trip_changes", changes), quarantine_path
    ) == {201509}
    assert collect_sorted_rows(table.read(), "trip_id", "pickup_month") == [
        (1, 201509),
        (3, 201508),
        (None, 201506),
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "change_id") == [
        (5,),
        (6,),
    ]
    assert list_data_files(f"{table.path}/pickup_month=201506") == june_files


def test_grouping_key_change_updates_only_old_and_new_groups(spark, tmp_path):
    trips = make_df(
        spark,
        "trips",
        [
            make_trip("2015-08-01", "A", trip_id=1),
            make_trip("2015-09-01", "B", trip_id=2),
        ],
    )
    changes = make_df(
        spark,
        "trip_changes",
        [change(1, "update", "2015-10-01", 1, pickup="2015-09-01", zone=None)],
    )
    mart = Mart(spark, str(tmp_path / "mart"))
    mart.append(compute_daily_trip_stats(trips, processed_at=at("2015-10-01")))

    for _ in range(2):
        change_feed = correct_mart(
            trips, changes, mart, str(tmp_path / "feed"), at("2015-10-02")
        )
        assert collect_sorted_rows(change_feed) == [
            (day("2015-08-01"), "A", "delete", 1, 0, 10.0, None),
            (day("2015-09-01"), None, "insert", 0, 1, None, 10.0),
        ]
        processed_timestamps = collect_sorted_rows(
            mart.read(), "pickup_ntaname", "processed_at"
        )
        assert processed_timestamps == [
            ("B", at("2015-10-01")),
            (None, at("2015-10-02")),
        ]


def test_corrected_mart_matches_full_recompute_from_merged_trips(
    spark, hostile_dir, tmp_path
):
    trips = read_table(spark, hostile_dir, "trips")
    changes = read_table(spark, hostile_dir, "trip_changes")
    mart = Mart(spark, str(tmp_path / "mart"))
    table = TripTable(spark, str(tmp_path / "trips"))
    mart.append(compute_daily_trip_stats(trips))
    table.append(trips)
    correct_mart(trips, changes, mart, str(tmp_path / "feed"))
    merge_changes(table, changes.orderBy(desc("change_id")), str(tmp_path / "unusable"))

    assert_rows(
        mart.read().select(*DAILY_METRICS_SCHEMA),
        collect_sorted_rows(
            compute_daily_trip_stats(table.read()), *DAILY_METRICS_SCHEMA
        ),
    )
