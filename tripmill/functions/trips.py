"""Trip validation rules and derived columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour

from tripmill.functions.times import epoch_seconds

NIGHTLY_RUN_HOUR = 3

# Spark treats NaN as greater than any number, so checking > 0 is not enough.
_HAS_DISTANCE = "trip_distance > 0 AND NOT isnan(trip_distance)"
_HAS_TOTAL = "total_amount > 0 AND NOT isnan(total_amount)"
_ENDS_AFTER_START = "dropoff_datetime > pickup_datetime"


def is_valid() -> Column:
    """Return a predicate for trips with a positive distance and total, and a dropoff after pickup.

    Missing values yield null rather than false, to allow predicate pushdown. Use
    ``rule_violation_flags`` to select invalid trips.
    """
    return expr(f"{_HAS_DISTANCE} AND {_HAS_TOTAL} AND {_ENDS_AFTER_START}")


def rule_violation_flags() -> dict[str, Column]:
    """Return a non-null flag for each way a trip can fail ``is_valid``."""
    return {
        "bad_distance": expr(f"({_HAS_DISTANCE}) IS NOT TRUE"),
        "bad_total": expr(f"({_HAS_TOTAL}) IS NOT TRUE"),
        "missing_time": expr(f"({_ENDS_AFTER_START}) IS NULL"),
        "bad_order": expr(f"({_ENDS_AFTER_START}) IS FALSE"),
    }


def pickup_date() -> Column:
    """Return the pickup date. A trip is attributed to this date even if it ends after midnight."""
    return expr("date(pickup_datetime)")


def pickup_month() -> Column:
    """Return the month of ``pickup_date`` as a yyyyMM integer, e.g. 201509 for 2015-09-07."""
    return expr("year(pickup_date) * 100 + month(pickup_date)")


def pickup_weekday() -> Column:
    """Return the ISO weekday of ``pickup_date``, from 1 (Monday) to 7 (Sunday)."""
    return expr("weekday(pickup_date) + 1")


def pickup_hour() -> Column:
    """Return the pickup hour, from 0 to 23."""
    return hour("pickup_datetime")


def duration_seconds() -> Column:
    """Return the seconds from pickup to dropoff, truncating both timestamps to seconds first."""
    return epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")


def loaded_by(cutoff: Column) -> Column:
    """Return whether the trip was loaded at or before ``cutoff``. A null ``loaded_at`` always counts as loaded."""
    return col("loaded_at").isNull() | (col("loaded_at") <= cutoff)


def wait_days() -> Column:
    """Return the days from ``pickup_date`` to the first nightly run that includes the trip; 1 means on time."""
    # The cutoff is inclusive: a trip loaded exactly at the run time is part of that run.
    last_missed_run = (
        f"date(loaded_at - INTERVAL {NIGHTLY_RUN_HOUR} HOURS 1 MICROSECOND)"
    )
    return expr(f"greatest(datediff({last_missed_run}, pickup_date) + 1, 1)")
