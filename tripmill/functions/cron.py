"""Parse five-field cron expressions into bitmasks to count a month's ticks without enumerating them.

A *tick* is a whole minute that matches the schedule. Ticks are indexed from 0 within each month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    dayofweek,
    exists,
    floor,
    get,
    getbit,
    isnull,
    last_day,
    least,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from tripmill.functions.text import matches_fully

# Cron fields in expression order, with their inclusive bounds. Weekdays 0 and 7 are both Sunday.
FIELD_RANGES = {
    "minutes": (0, 59),
    "hours": (0, 23),
    "days": (1, 31),
    "months": (1, 12),
    "weekdays": (0, 7),
}

_ITEM_PATTERN = r"(?:\*|([0-9]+)(?:-([0-9]+))?)(?:/([0-9]+))?"
_SIX_WEEKS_MASK = sum(1 << 7 * week for week in range(6))


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _field_mask(field: Column, min_value: int, max_value: int) -> Column:
    """Parse a cron field's numbers, ranges and steps into a bitmask. Return null if any item is invalid."""

    def add_item_bits(mask: Column, item: Column) -> Column:
        low, high, step = (
            regexp_extract(item, _ITEM_PATTERN, group).try_cast("double")
            for group in (1, 2, 3)
        )
        first = coalesce(low, lit(min_value))
        last = coalesce(high, when(step.isNull(), low), lit(max_value))
        stride = least(coalesce(step, lit(1)), lit(max_value + 1))
        is_valid = (
            matches_fully(item, _ITEM_PATTERN)
            & first.between(min_value, last)
            & (last <= max_value)
            & (stride > 0)
        )
        values = when(
            is_valid,
            sequence(*[number.cast("int") for number in (first, last, stride)]),
        )
        return aggregate(values, mask, lambda acc, value: acc.bitwiseOR(_bit(value)))

    return aggregate(split(field, ","), lit(0).cast("long"), add_item_bits)


def parse_cron(expression: Column) -> Column:
    """Parse a numeric cron expression into a struct with a bitmask per field in ``FIELD_RANGES``, or null if invalid.

    ``either_day`` is set if neither day field is ``*``. A day then only needs to match one of them.
    """
    fields = regexp_extract_all(expression, lit(r"[^ \t]+"), 0)
    fields_by_name = {
        name: get(fields, position) for position, name in enumerate(FIELD_RANGES)
    }
    masks = [
        _field_mask(fields_by_name[name], *bounds).alias(name)
        for name, bounds in FIELD_RANGES.items()
    ]
    either_day = (
        (fields_by_name["days"] != "*") & (fields_by_name["weekdays"] != "*")
    ).alias("either_day")

    def null_if_invalid(cron: Column) -> Column:
        return when(
            ~exists(array(*[cron[name] for name in FIELD_RANGES]), isnull), cron
        )

    return when(
        size(fields) == len(FIELD_RANGES),
        transform(array(struct(*masks, either_day)), null_if_invalid)[0],
    )


def longest_wait_months(cron: Column) -> Column:
    """Return an upper bound on the months until the next tick, if any. Leap days can be eight years apart."""
    return when(cron["days"].bitwiseAND((1 << 29) - 1) != 0, 12).otherwise(8 * 12)


def matching_days(cron: Column, month_start: Column) -> Column:
    """Return a bitmask of the days that match the schedule in the month beginning on ``month_start``."""
    weekday_mask = (
        cron["weekdays"]
        .bitwiseOR(shiftright(cron["weekdays"], 7))
        .bitwiseAND(0b1111111)
    )
    weekday_matches = (
        call_function(
            "shiftright", weekday_mask * _SIX_WEEKS_MASK, dayofweek(month_start) - 1
        )
        * 2
    )
    day_mask = when(
        cron["either_day"], weekday_matches.bitwiseOR(cron["days"])
    ).otherwise(weekday_matches.bitwiseAND(cron["days"]))
    calendar_mask = _bit(F.day(last_day(month_start)) + 1) - 1
    return day_mask.bitwiseAND(calendar_mask) * getbit(
        cron["months"], month(month_start)
    )


def tick_count(cron: Column, day_mask: Column) -> Column:
    """Count the ticks in a month, given its ``matching_days`` bitmask."""
    return bit_count(day_mask) * bit_count(cron["hours"]) * bit_count(cron["minutes"])


def ticks_before(
    cron: Column, month_start: Column, day_mask: Column, timestamp: Column
) -> Column:
    """Count the month's ticks before the minute containing ``timestamp``."""
    prior_ticks, ticks_per_value = lit(0), lit(1)
    for mask, value in [
        (cron["minutes"], F.minute(timestamp)),
        (cron["hours"], F.hour(timestamp)),
        (day_mask, F.day(timestamp)),
    ]:
        prior_ticks = (
            bit_count(mask.bitwiseAND(_bit(value) - 1)) * ticks_per_value
            + getbit(mask, value) * prior_ticks
        )
        ticks_per_value *= bit_count(mask)
    day = timestamp.cast("date")
    return (
        when(day < month_start, 0)
        .when(day > last_day(month_start), tick_count(cron, day_mask))
        .otherwise(prior_ticks)
    )


def nth_tick(cron: Column, month_start: Column, index: Column) -> Column:
    """Return the timestamp of the month's tick at the zero-based ``index``."""

    def get_set_bits(mask: Column) -> Column:
        return F.filter(
            sequence(lit(0), lit(59)), lambda position: getbit(mask, position) == 1
        )

    parts = []
    for mask in (cron["minutes"], cron["hours"], matching_days(cron, month_start)):
        parts.append(get(get_set_bits(mask), (index % bit_count(mask)).cast("int")))
        index = floor(index / bit_count(mask))
    minute, hour, day = parts
    return month_start.cast("timestamp_ntz") + make_dt_interval(day - 1, hour, minute)
