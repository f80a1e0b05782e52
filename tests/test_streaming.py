"""Test streaming jobs with restarts, replayed batches and late or out-of-order input."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.support import (
    at,
    change,
    list_data_files,
    day,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.reports.queries import daily_trip_stats
from tripmill.sources.monthly_table import Mart, TripTable
from tripmill.sources.tables import DAILY_METRICS_SCHEMA, TABLE_SCHEMAS
from tripmill.streaming import daily, zone_activity
from tripmill.streaming.corrections import apply_correction_stream
from tripmill.streaming.feed import (
    run_available_now,
    run_at_interval,
    read_parquet_stream,
)
from tripmill.streaming.ingest import ingest_trips
from tripmill.streaming.queries import stream_final_days


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends source rows, then runs a job from its checkpoint on all available input."""

    def append_and_run(job, rows, table="trips"):
        source_dir = str(tmp_path / "inbox")
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(source_dir)
        run_available_now(
            job(read_parquet_stream(spark, source_dir, TABLE_SCHEMAS[table]))
        )

    return append_and_run


def crash_once_after(monkeypatch, target, method_name):
    """Patch a method so its next call completes the write, then raises before the stream commits the batch."""
    original_write = getattr(target, method_name)

    def write_and_crash(*args):
        original_write(*args)
        monkeypatch.setattr(target, method_name, original_write)
        raise InterruptedError("killed")

    monkeypatch.setattr(target, method_name, write_and_crash)


@contextmanager
def unreadable(files):
    """Corrupt the files for the duration of the block, then assert they still exist and restore them."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


def day_partition(date_str):
    return f"part={(day(date_str) - day('1970-01-01')).days}"


def test_batch_replayed_after_crash_is_counted_once(
    spark, tmp_path, state, deliver, monkeypatch
):
    mart = Mart(spark, str(tmp_path / "mart"), DAILY_METRICS_SCHEMA)

    def job(trips):
        return daily.maintain_daily_stats(trips, mart, state)

    deliver(job, [make_trip("2015-09-01", None), make_trip("2015-09-02", "A")])
    crash_once_after(monkeypatch, mart, "upsert")
    with pytest.raises(Exception, match="killed"):
        deliver(job, [make_trip("2015-09-01", None, total_amount=20.0)])
    deliver(job, [make_trip("2015-01-01", "A")])

    assert collect_sorted_rows(
        mart.read(), "pickup_date", "trip_count", "avg_total_amount"
    ) == [
        (day("2015-01-01"), 1, 10.0),
        (day("2015-09-01"), 2, 15.0),
        (day("2015-09-02"), 1, 10.0),
    ]


def test_ingest_deduplicates_across_batches_and_crashes(
    spark, tmp_path, state, deliver, monkeypatch
):
    table = TripTable(spark, str(tmp_path / "trips"))
    quarantine_dir = str(tmp_path / "quarantine")
    valid_trip = make_trip(zone=None, tip_amount=float("nan"))
    invalid_trip = make_trip(trip_id=9, trip_distance=None)

    def job(trips):
        return ingest_trips(trips, table, quarantine_dir, state)

    deliver(job, [valid_trip, valid_trip, invalid_trip])
    crash_once_after(monkeypatch, table, "append")
    with pytest.raises(Exception, match="killed"):
        deliver(
            job,
            [
                valid_trip | {"loaded_at": at("2016-01-01")},
                valid_trip | {"total_amount": 11.0},
                invalid_trip,
            ],
        )
    deliver(job, [valid_trip])

    assert collect_sorted_rows(table.read(), "total_amount") == [(10.0,), (11.0,)]
    assert (
        collect_sorted_rows(
            spark.read.parquet(quarantine_dir), "trip_id", "bad_distance", "bad_total"
        )
        == [(9, True, False)] * 2
    )


def test_writer_failure_stops_all_streaming_queries(
    spark, tmp_path, state, monkeypatch
):
    table = TripTable(spark, str(tmp_path / "trips"))
    source_dir = str(tmp_path / "inbox")
    make_df(spark, "trips", [make_trip()]).write.parquet(source_dir)
    writers = ingest_trips(
        read_parquet_stream(spark, source_dir, TABLE_SCHEMAS["trips"]),
        table,
        str(tmp_path / "quarantine"),
        state,
    )

    crash_once_after(monkeypatch, table, "append")
    with pytest.raises(Exception, match="killed"):
        run_at_interval(writers, every="1 second")
    assert not spark.streams.active


def test_final_days_publishes_each_day_once_and_drops_late_trips(
    spark, tmp_path, state, deliver
):
    mart = Mart(spark, str(tmp_path / "days"), DAILY_METRICS_SCHEMA)

    def job(trips):
        return daily.final_days(trips, mart.path, f"{tmp_path}/quarantine", state)

    future_dated_trips = [
        make_trip("2099-01-01", loaded_at=at("2015-09-02")),
        make_trip("2099-01-02", loaded_at=None),
    ]
    deliver(
        job,
        [
            make_trip("2015-09-01 10:00"),
            make_trip("2015-09-02 02:59:59"),
            *future_dated_trips,
        ],
    )
    assert mart.read().isEmpty()
    deliver(job, [make_trip("2015-09-01 11:00"), make_trip("2015-09-02 03:00:00")])
    deliver(job, [make_trip("2015-09-01 12:00"), make_trip("2015-09-03 03:00:00")])

    assert collect_sorted_rows(mart.read(), "pickup_date", "trip_count") == [
        (day("2015-09-01"), 2),
        (day("2015-09-02"), 2),
    ]
    quarantined_trips = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantined_trips, "pickup_date") == [
        (day("2099-01-01"),),
        (day("2099-01-02"),),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_final_days_counts_match_batch_within_tolerance(spark, sample_dir, scale):
    def count_trips_by_month(query):
        daily_stats = query(spark, str(Path(sample_dir).with_name(scale)))
        closed_days = daily_stats.filter(
            "pickup_date BETWEEN '2015-07-01' AND '2015-10-30'"
        )
        return dict(
            closed_days.groupBy(F.month("pickup_date")).sum("trip_count").collect()
        )

    stream_counts = count_trips_by_month(stream_final_days)
    batch_counts = count_trips_by_month(daily_trip_stats)
    assert all(
        0.95 * batch_counts[month] <= stream_counts[month] <= batch_counts[month]
        for month in range(7, 11)
    )


def test_close_days_resumes_after_crash(spark, tmp_path, state, deliver, monkeypatch):
    mart = Mart(spark, str(tmp_path / "mart"), DAILY_METRICS_SCHEMA)
    backlog_dir = str(tmp_path / "backlog")
    on_time_trip = make_trip(loaded_at=at("2015-09-02 03:00"))
    late_trip = make_trip(loaded_at=at("2015-09-02 03:00:01"))

    def job(trips):
        return daily.close_days(trips, mart, backlog_dir, state)

    deliver(job, [on_time_trip, late_trip])
    crash_once_after(monkeypatch, mart, "upsert")
    with pytest.raises(Exception, match="killed"):
        deliver(job, [on_time_trip | {"total_amount": 20.0}, late_trip])
    deliver(job, [late_trip])

    report = daily.build_day_close_report(mart.read(), spark.read.parquet(backlog_dir))
    assert collect_sorted_rows(report) == [(day("2015-09-01"), "A", 2, 3, 15.0)]


def test_late_trip_merges_two_sessions(spark, tmp_path, state, deliver):
    slots = zone_activity.get_slot_table(spark, str(tmp_path / "slots"))

    def job(trips):
        return zone_activity.build_zone_activity_writers(trips, slots, state)

    deliver(
        job,
        [
            make_trip("2015-08-31 23:30"),
            make_trip("2015-09-01 00:30"),
            make_trip("2015-09-01 01:00:00.000001"),
        ],
    )
    assert zone_activity.sessionize_slots(slots.read()).count() == 3
    deliver(job, [make_trip("2015-09-01 00:00")])

    assert collect_sorted_rows(zone_activity.sessionize_slots(slots.read())) == [
        ("A", at("2015-08-31 23:30"), at("2015-09-01 00:30"), 3),
        ("A", at("2015-09-01 01:00:00.000001"), at("2015-09-01 01:00:00.000001"), 1),
    ]


def test_new_trip_accesses_only_affected_window_and_session_partitions(
    spark, tmp_path, state, deliver
):
    slots = zone_activity.get_slot_table(spark, f"{tmp_path}/tables/slots")
    windows = zone_activity.get_window_table(spark, f"{tmp_path}/tables/windows")
    daily_sessions = zone_activity.get_session_table(spark, f"{tmp_path}/tables/spells")

    def job(trips):
        return zone_activity.build_zone_activity_writers(
            trips, slots, state, windows, daily_sessions
        )

    deliver(
        job,
        [make_trip(f"2015-09-{day_of_month} 23:50") for day_of_month in range(10, 30)],
    )
    affected_partitions = {day_partition("2015-09-20"), day_partition("2015-09-21")}
    with unreadable(
        file
        for file in tmp_path.glob("tables/*/*/part-*")
        if file.parent.name not in affected_partitions
    ):
        deliver(job, [make_trip("2015-09-21 00:20")])

    sessions = zone_activity.merge_sessions_across_midnight(daily_sessions.read())
    assert collect_sorted_rows(sessions.filter("trip_count > 1")) == [
        ("A", at("2015-09-20 23:50"), at("2015-09-21 00:20"), 2)
    ]
    multi_trip_windows = collect_sorted_rows(
        windows.read().filter("trip_count > 1"), "window_start"
    )
    assert multi_trip_windows == [(at("2015-09-20 23:30"),), (at("2015-09-20 23:45"),)]
    assert (sessions.count(), windows.read().count()) == (20, 82)


def test_rejects_window_length_and_session_gap_incompatible_with_slot_size(spark):
    slots = make_df(spark, zone_activity.ZONE_SLOTS_SCHEMA, [])
    with pytest.raises(ValueError):
        zone_activity.aggregate_sliding_windows(slots, length_minutes=20)
    with pytest.raises(ValueError):
        zone_activity.sessionize_slots(slots, gap_minutes=10)


def test_out_of_order_change_does_not_overwrite_newer_change(
    spark, tmp_path, state, deliver, monkeypatch
):
    base_trips = [
        make_trip(zone="A", trip_id=1, trip_distance=1e300),
        make_trip(zone="A", trip_id=2),
        make_trip(zone="B", trip_id=3),
    ]
    mart = Mart(spark, str(tmp_path / "mart"), DAILY_METRICS_SCHEMA)

    def job(changes):
        return apply_correction_stream(
            changes,
            make_df(spark, "trips", base_trips),
            mart,
            str(tmp_path / "log"),
            state,
        )

    deliver(
        job,
        [
            change(1, "update", "2015-10-02", 1, zone="C"),
            change(2, "delete", "2015-10-02", 3),
        ],
        "trip_changes",
    )
    assert collect_sorted_rows(mart.read(), "pickup_ntaname", "avg_distance") == [
        ("A", 2.0),
        ("C", 2.0),
    ]
    crash_once_after(monkeypatch, mart, "replace_period")
    with pytest.raises(Exception, match="killed"):
        deliver(job, [change(3, "update", "2015-10-03", 1, zone="D")], "trip_changes")
    deliver(
        job,
        [
            change(4, "insert", "2015-10-01", 3, zone="B"),
            change(5, "delete", "2015-10-01", 1),
        ],
        "trip_changes",
    )

    assert collect_sorted_rows(mart.read(), "pickup_ntaname", "trip_count") == [
        ("A", 1),
        ("D", 1),
    ]
    files_before = list_data_files(mart.path)
    deliver(job, [change(6, "upsert", "2015-10-04", 1)], "trip_changes")
    assert list_data_files(mart.path) == files_before


def test_new_change_accesses_only_affected_bucket_and_date_partitions(
    spark, tmp_path, state, deliver
):
    pickups = {
        trip_id: f"2015-0{7 + trip_id % 3}-{10 + trip_id % 7}" for trip_id in range(90)
    }
    base_trips = make_df(
        spark,
        "trips",
        [make_trip(pickup, trip_id=trip_id) for trip_id, pickup in pickups.items()],
    )
    mart = Mart(spark, f"{tmp_path}/tables/mart", DAILY_METRICS_SCHEMA)

    def job(changes):
        return apply_correction_stream(
            changes, base_trips, mart, f"{tmp_path}/tables", state
        )

    initial_changes = [
        change(i, "update", "2015-10-01", i, pickup=pickups[i], zone="B")
        for i in range(60)
    ]
    deliver(job, initial_changes, "trip_changes")
    bucket = spark.range(1).select(pmod(F.hash("id"), lit(16))).first()[0]
    affected_partitions = {
        f"part={bucket}",
        "pickup_month=201507",
        day_partition("2015-07-10"),
        day_partition("2015-07-20"),
    }
    with unreadable(
        file
        for file in tmp_path.glob("tables/*/*/part-*")
        if file.parent.name not in affected_partitions
    ):
        deliver(
            job,
            [change(99, "update", "2015-10-02", 0, pickup="2015-07-20", zone="C")],
            "trip_changes",
        )

    assert collect_sorted_rows(
        mart.read().groupBy("pickup_ntaname").sum("trip_count")
    ) == [("A", 30), ("B", 59), ("C", 1)]
