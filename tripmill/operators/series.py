"""Per-zone time series of daily metrics, for reports that include days with no trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from tripmill.period import Period


def build_zone_series(
    daily_metrics: DataFrame, period: Period, *metrics: str
) -> DataFrame:
    """Return one row per zone in ``daily_metrics``, with each metric as a date-to-value map limited to ``period``.

    ``daily_metrics`` has one row per date and zone, so the map size is bounded by the length of the period.
    """
    in_period = period.has_date(col("pickup_date"))
    metric_maps = [
        map_from_entries(
            collect_list(when(in_period, struct("pickup_date", name)))
        ).alias(f"{name}_by_date")
        for name in metrics
    ]
    return daily_metrics.groupBy("pickup_ntaname").agg(*metric_maps)


def explode_dates(series: DataFrame, period: Period) -> DataFrame:
    """Explode each zone's row into one row per ``pickup_date`` in ``period``."""
    return series.withColumn("pickup_date", explode(period.dates()))


def lag_by_days(metric: str, days: int | Column = 0) -> Column:
    """Return the metric's value ``days`` before ``pickup_date``, or 0 if the zone had no trips on that date."""
    return coalesce(col(f"{metric}_by_date")[date_sub("pickup_date", days)], lit(0))
