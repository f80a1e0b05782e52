"""Compute each DAG's first, latest and next scheduled time (tick) from its start date and cron schedule."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_from_unix_date,
    explode_outer,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_extract,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from tripmill.functions.cron import (
    longest_wait_months,
    matching_days,
    nth_tick,
    parse_cron,
    tick_count,
    ticks_before,
)
from tripmill.functions.text import first_matching_label, matches_fully
from tripmill.functions.times import time_literal
from tripmill.period import DATE_PATTERN

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
START_PATTERN = f"{DATE_PATTERN}(?:T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
MONTH_MINUTES = 31 * 24 * 60


def _parse_schedules(dag_manifests: DataFrame) -> DataFrame:
    """Parse each DAG's cron schedule, local ``start`` time and UTC ``offset``."""
    start_date = col("start_date")
    utc_offset = regexp_extract(
        start_date, f"([+-]{_HOUR_MINUTE_PATTERN})$", 1
    ).try_cast("interval hour to minute")
    return dag_manifests.select(
        "dag_file",
        "catchup",
        parse_cron(col("schedule")).alias("cron"),
        when(
            matches_fully(start_date, START_PATTERN),
            start_date.substr(1, 19).try_cast("timestamp_ntz"),
        ).alias("start"),
        coalesce(utc_offset, expr("INTERVAL '0:0' HOUR TO MINUTE")).alias("offset"),
    )


def _count_ticks_by_month(schedules: DataFrame, now: datetime) -> DataFrame:
    """Count ticks per DAG and month: total (``ticks``), before the start (``skipped``) and up to now (``passed``).

    The month range extends far enough to include the next tick. A DAG that failed to parse gets one row of nulls.
    """
    cron = col("cron")
    month = col("month")
    days = col("days")
    first_minute = expr("start + INTERVAL 59 SECONDS")
    next_minute = time_literal(now) + expr("offset + INTERVAL 1 MINUTE")
    horizon = add_months(
        greatest(first_minute, next_minute).cast("date"), longest_wait_months(cron)
    )
    first_month = trunc(col("start").cast("date"), "month")
    month_span = (
        (year(horizon) - year(first_month)) * 12
        + F.month(horizon)
        - F.month(first_month)
    )
    return (
        schedules.withColumn(
            "step", explode_outer(when(cron.isNotNull(), sequence(lit(0), month_span)))
        )
        .withColumn("month", add_months(first_month, col("step")))
        .withColumn("days", matching_days(cron, month))
        .withColumns(
            {
                "ticks": tick_count(cron, days),
                "skipped": ticks_before(cron, month, days, first_minute),
            }
        )
        .withColumn(
            "passed", greatest("skipped", ticks_before(cron, month, days, next_minute))
        )
    )


def _tick_key(has_tick: Column, tick_index: Column) -> Column:
    """Encode a tick's month and index within that month as one integer that sorts chronologically."""
    return when(has_tick, unix_date("month").cast("long") * MONTH_MINUTES + tick_index)


def _tick_time(key: Column) -> Column:
    month = date_from_unix_date(floor(key / MONTH_MINUTES).cast("int"))
    return nth_tick(col("cron"), month, pmod(key, MONTH_MINUTES)) - col("offset")


def dag_schedules(dag_manifests: DataFrame, now: datetime) -> DataFrame:
    """Return each manifest's start and first, latest and next tick in UTC, and the number of runs due at ``now``.

    A schedule begins at its start date and is evaluated in that date's UTC offset. With catch-up enabled,
    every elapsed tick is due; otherwise only the latest is. ``status`` is ``unparsed_start``,
    ``unparsed_schedule`` or ``ok``, and only ``ok`` rows have ticks. Cost scales with the number of months
    since the start, not the number of ticks.
    """
    schedules = _parse_schedules(dag_manifests)
    skipped, passed, ticks, due = (
        col(name) for name in ("skipped", "passed", "ticks", "due")
    )
    tick_keys = {
        "first_tick": F.min(_tick_key(skipped < ticks, skipped)),
        "last_tick": F.max(_tick_key(skipped < passed, passed - 1)),
        "next_tick": F.min(_tick_key(passed < ticks, passed)),
    }
    status = first_matching_label(
        {"unparsed_start": isnull("start"), "unparsed_schedule": isnull("cron")}, "ok"
    )
    return (
        _count_ticks_by_month(schedules, now)
        .groupBy(*schedules.columns)
        .agg(
            F.sum(passed - skipped).alias("due"),
            *[key.alias(name) for name, key in tick_keys.items()],
        )
        .select(
            "dag_file",
            status.alias("status"),
            (col("start") - col("offset")).alias("start_utc"),
            *[_tick_time(col(name)).alias(name) for name in tick_keys],
            when((due > 1) & ~col("catchup").eqNullSafe(True), 1)
            .otherwise(due)
            .alias("due_runs"),
        )
    )
