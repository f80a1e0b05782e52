"""Time arithmetic on ``timestamp_ntz`` columns that hold UTC values.

All functions are independent of the session and system time zones.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_ISO_TIME_PATTERN = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return as_utc(datetime.now(UTC)).replace(microsecond=0)


def time_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, built from a string because ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp)}'")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{day}'")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time and offset to UTC. The offset defaults to UTC; invalid input yields null."""
    date_part, time_part, offset = (
        regexp_extract(text, _ISO_TIME_PATTERN, group) for group in (1, 2, 3)
    )
    normalized = concat(
        date_part, lit(" "), *map(_or_default, (time_part, offset), ("00:00", "Z"))
    )
    with_seconds = regexp_replace(normalized, r"( \d\d:\d\d)(?!:)", "$1:00")
    return when(
        date_part != "",
        from_epoch_micros(unix_micros(with_seconds.try_cast("timestamp"))),
    )


def _or_default(text: Column, default: str) -> Column:
    return when(text != "", text).otherwise(default)


def epoch_seconds(column: str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # unix_timestamp is fast but truncates towards zero, which would round pre-epoch timestamps up.
    floored_seconds = f"bigint(floor(CAST({column} - {_EPOCH} AS decimal(19, 6))))"
    return expr(
        f"if({column} >= {_EPOCH}, unix_timestamp({column}), {floored_seconds})"
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, assuming ``end >= start``."""
    return (end - start).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    # timestamp_diff uses the session time zone, which shifts timestamps that fall in a DST gap.
    return ((timestamp - expr(_EPOCH)).cast("decimal(19, 6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))
