"""Thirteen trips covering the boundary conditions of the validation rules and of one date range."""

import math

from tests.support import at, day, make_trip
from tripmill.period import Period

PERIOD = Period.parse("2015-09-01", "2015-09-03")
RUN_TIME = at("2015-12-01 03:00")


def _amounts(passengers, distance, fare, tip, total):
    columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return dict(zip(columns, (passengers, distance, fare, tip, total), strict=True))


VALID_TRIPS = [
    make_trip("2015-09-01 00:00:00", "A", 10, **_amounts(1, 2.0, 10.0, 2.0, 12.5)),
    make_trip("2015-09-01 23:59:59", "A", 20, **_amounts(2, 4.0, 20.0, None, 20.5)),
    *[make_trip("2015-09-01 08:00:00", "", 0.5, **_amounts(0, 0.5, -1.0, 0.0, 1.0))]
    * 2,
    make_trip(
        "2015-09-03 23:59:59.999999", None, 1, **_amounts(None, 1.0, 5.0, None, 5.5)
    ),
]
EXCLUDED_TRIPS = [
    make_trip("2015-09-02 09:00", trip_distance=0.0),
    make_trip("2015-09-02 09:00", trip_distance=None),
    make_trip("2015-09-02 09:00", trip_distance=math.nan),
    make_trip("2015-09-02 09:00", total_amount=0.0),
    make_trip("2015-09-02 09:00", minutes=0),
    make_trip("2015-09-02 09:00", minutes=-1),
    make_trip("2015-08-31 23:59:59.999999"),
    make_trip("2015-09-04 00:00:00"),
]
EDGE_TRIPS = VALID_TRIPS + EXCLUDED_TRIPS

EXPECTED_EDGE_STATS = [
    (day("2015-09-01"), "", 2, 0, 0.5, -1.0, 0.0, 1.0, 0.5, RUN_TIME),
    (day("2015-09-01"), "A", 2, 3, 3.0, 15.0, 2.0, 16.5, 15.0, RUN_TIME),
    (day("2015-09-03"), None, 1, None, 1.0, 5.0, None, 5.5, 1.0, RUN_TIME),
]
