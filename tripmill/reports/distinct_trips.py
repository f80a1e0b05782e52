"""Estimate distinct trips for any date range. The mart counts rows, so duplicate trips inflate its counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from tripmill.functions.text import first_matching_label
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.period import Period

DAILY_SKETCHES_SCHEMA = {
    "pickup_date": "date",
    "row_count": "bigint",
    "trip_ids": "binary",
}

# 2**16 HyperLogLog registers: at most 64 kB per day, and a standard error of 0.4%.
SKETCH_PRECISION = 16


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Return the valid row count and a HyperLogLog sketch of trip IDs for each pickup date."""
    return (
        filter_valid_trips(trips)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("trip_id", SKETCH_PRECISION).alias("trip_ids"),
        )
    )


def _sketch_union_aggregates() -> list[Column]:
    distinct_count = hll_sketch_estimate(hll_union_agg("trip_ids"))
    return [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        distinct_count.alias("distinct_trips"),
    ]


def estimate_distinct_trips(sketches: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the row count and estimated distinct trip count for ``period``."""
    return period.select(sketches).agg(*_sketch_union_aggregates())


def estimate_distinct_trips_by_level(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct trip counts to the ``day``, ``month`` and ``all`` levels."""
    level = first_matching_label(
        {"all": grouping("month") == 1, "month": grouping("day") == 1}, "day"
    )
    return (
        sketches.withColumns(
            {"month": trunc("pickup_date", "month"), "day": col("pickup_date")}
        )
        .rollup("month", "day")
        .agg(
            level.alias("level"),
            F.min("pickup_date").alias("earliest"),
            *_sketch_union_aggregates()
        )
        .select(
            "level",
            coalesce("day", "month", "earliest").alias("period_start"),
            "row_count",
            "distinct_trips",
        )
    )
