import math
from datetime import timedelta

from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    at,
    change,
    day,
    make_df,
    collect_sorted_rows,
    make_trip,
)
from tripmill.operators.totals import Totals
from tripmill.plans.history import build_trip_versions, trips_as_of
from tripmill.plans.payments import (
    PAYMENT_KEY_SCHEMA,
    PAYMENT_STATS_SCHEMA,
    rebuild_payments,
)
from tripmill.sources.monthly_table import Mart


def make_paid_trip(pickup="2015-09-01", **overrides):
    return make_trip(pickup, **({"extra": 0.0, "tolls_amount": 0.0} | overrides))


def test_rebuild_payments_skips_invalid_amounts_and_reports_discrepancies(
    spark, tmp_path
):
    mart = Mart(spark, str(tmp_path), PAYMENT_STATS_SCHEMA, PAYMENT_KEY_SCHEMA)
    trips = [
        make_paid_trip(),
        make_paid_trip(extra=0.004),
        make_paid_trip(tolls_amount=-1.5),
        make_paid_trip(tip_amount=math.nan),
        make_paid_trip(total_amount=math.inf),
    ]
    trips += [
        make_paid_trip(payment_type=None, fare_amount=None),
        make_paid_trip(trip_distance=0.0),
    ]

    assert rebuild_payments(make_df(spark, "trips", trips), mart) == Totals(2, 6)
    assert_rows(
        mart.read().drop("pickup_date", "pickup_ntaname", "pickup_month"),
        [
            ("card", 5, 40.0, 0.004, -1.5, 8.0, 40.0, 2, 1, 1.5),
            (None, 1, 0.0, 0.0, 0.0, 2.0, 10.0, 1, 0, 0.0),
        ],
    )


def test_rebuild_payments_overwrites_only_input_dates(spark, tmp_path):
    mart = Mart(spark, str(tmp_path), PAYMENT_STATS_SCHEMA, PAYMENT_KEY_SCHEMA)
    rebuild_payments(
        make_df(spark, "trips", [make_paid_trip(), make_paid_trip("2015-09-02")]), mart
    )
    rebuild_payments(
        make_df(spark, "trips", [make_paid_trip(payment_type="cash")]), mart
    )

    stored_rows = collect_sorted_rows(mart.read(), "pickup_date", "payment_type")
    assert stored_rows == [(day("2015-09-01"), "cash"), (day("2015-09-02"), "card")]


def test_trips_as_of_returns_point_in_time_snapshot(spark):
    trips = [
        make_trip(zone="first"),
        make_trip(zone="first"),
        make_trip(zone="no id", trip_id=None),
    ]
    changes = [
        change(9, "update", "2015-10-01", 1, zone="second"),
        change(9, "update", "2015-10-01", 1, zone="second"),
        change(8, "delete", "2015-10-01", 1),
        change(3, "delete", "2015-10-02", 1),
        change(2, "update", "2015-10-03", 1, zone="back"),
        change(4, "UPDATE", "2015-09-15", 1),
        change(5, "delete", "2015-09-15", None),
    ]
    versions = build_trip_versions(
        make_df(spark, "trips", trips), make_df(spark, "trip_changes", changes)
    )
    expected = {
        "2015-09-30": ["first", "first"],
        "2015-10-01": ["second"],
        "2015-10-02": [],
        "2016-01-01": ["back"],
    }

    assert versions.count() == 5
    for as_of, zones in expected.items():
        assert_rows(
            trips_as_of(versions, at(as_of)).select("pickup_ntaname"),
            zip([*zones, "no id"]),
        )


def test_version_intervals_are_contiguous_across_range_slices(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    timestamps = [at("2015-10-01") + timedelta(minutes=i) for i in range(500)]
    changes = [
        change(i, "update", str(timestamp), 1) for i, timestamp in enumerate(timestamps)
    ]
    versions = build_trip_versions(
        make_df(spark, "trips", [make_trip()]), make_df(spark, "trip_changes", changes)
    )

    assert_rows(
        versions.select("valid_from", "valid_to"),
        zip([None, *timestamps], [*timestamps, None]),
    )
