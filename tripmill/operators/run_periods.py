"""Resolve the period of each recorded run: a DataFrame equivalent of ``Period.for_run`` that never raises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, when

from tripmill.functions.text import first_matching_label, matches_fully
from tripmill.period import DATE_PATTERN


def _parse_date_parameter(name: str, default: Column) -> Column:
    """Parse a date parameter, returning ``default`` if it is null or empty and null if it is malformed."""
    text = col(name)
    return when(text.isNull() | (text == ""), default).when(
        matches_fully(text, DATE_PATTERN), text.try_cast("date")
    )


def with_periods(runs: DataFrame) -> DataFrame:
    """Add ``status``, ``period_start``, ``period_end`` and ``day_count`` to each run.

    The status is ``bad_date``, ``reversed`` or ``ok``. Both dates are null if either parameter is malformed,
    and ``day_count`` is null unless the period is valid.
    """
    start = col("period_start")
    end = col("period_end")
    default_date = expr("coalesce(date(data_interval_start), date(run_after) - 1)")
    has_valid_dates = start.isNotNull() & end.isNotNull()
    return (
        runs.withColumn(
            "period_start", _parse_date_parameter("first_date", default_date)
        )
        .withColumn("period_end", _parse_date_parameter("last_date", start))
        .withColumns(
            {
                "status": first_matching_label(
                    {"bad_date": ~has_valid_dates, "reversed": start > end}, "ok"
                ),
                "period_start": when(has_valid_dates, start),
                "period_end": when(has_valid_dates, end),
                "day_count": when(start <= end, datediff(end, start) + 1),
            }
        )
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have a valid period, with the period columns added."""
    return with_periods(runs).filter(col("status") == "ok")
