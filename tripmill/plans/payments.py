"""Build the revenue mart: payment totals and reconciliation metrics per day, zone and payment type."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when, zeroifnull

from tripmill.errors import EmptyPeriodError
from tripmill.functions.numbers import finite
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.totals import Totals, checkpoint_with_totals, verify
from tripmill.period import Days, Period
from tripmill.sources.monthly_table import Mart
from tripmill.sources.tables import MART_KEY_SCHEMA, Schema

# The source columns that make up a trip's total, keyed by aggregate column name.
REVENUE_COMPONENTS = {
    "fare_sum": "fare_amount",
    "extra_sum": "extra",
    "tolls_sum": "tolls_amount",
    "tip_sum": "tip_amount",
}

# Differences of up to half a cent are treated as rounding error.
TOLERANCE = 0.005

PAYMENT_KEY_SCHEMA: Schema = MART_KEY_SCHEMA | {"payment_type": "string"}
PAYMENT_STATS_SCHEMA: Schema = {
    **PAYMENT_KEY_SCHEMA,
    "trip_count": "bigint",
    **dict.fromkeys([*REVENUE_COMPONENTS, "revenue"], "double"),
    "incomplete_trips": "bigint",
    "unbalanced_trips": "bigint",
    "unbalanced_amount": "double",
}


def compute_payment_metrics(valid_trips: DataFrame) -> DataFrame:
    """Aggregate the output of ``filter_valid_trips`` into revenue mart rows, with one shuffle of partial aggregates.

    Sums exclude null, NaN and infinite amounts, and a trip with such an amount is *incomplete*. Any other
    trip is *unbalanced* if its total and the sum of its components differ by more than ``TOLERANCE``.
    """
    amounts = {
        name: finite(col(column))
        for name, column in (REVENUE_COMPONENTS | {"revenue": "total_amount"}).items()
    }
    discrepancy = F.abs(
        amounts["revenue"] - reduce(add, [amounts[name] for name in REVENUE_COMPONENTS])
    )
    unbalanced_amount = when(col("gap") > TOLERANCE, col("gap"))
    return (
        valid_trips.withColumn("gap", discrepancy)
        .groupBy(*PAYMENT_KEY_SCHEMA)
        .agg(
            count("*").alias("trip_count"),
            *[
                zeroifnull(F.sum(amount)).alias(name)
                for name, amount in amounts.items()
            ],
            count_if(isnull("gap")).alias("incomplete_trips"),
            count(unbalanced_amount).alias("unbalanced_trips"),
            zeroifnull(F.sum(unbalanced_amount)).alias("unbalanced_amount"),
        )
    )


def rebuild_payments(
    trips: DataFrame, mart: Mart, period: Period | None = None
) -> Totals:
    """Overwrite ``period`` in the revenue mart (by default, every date with a valid trip) and verify the write.

    If an explicit period has no valid trips, raises ``EmptyPeriodError`` and leaves existing rows unchanged.
    """
    mart.create()
    stats, expected_totals = checkpoint_with_totals(
        compute_payment_metrics(filter_valid_trips(trips, period))
    )
    if not expected_totals.rows:
        if period:
            raise EmptyPeriodError(f"no valid trips were picked up in {period}")
        return expected_totals
    dates = period or Days.of(stats)
    mart.replace_period(dates, stats)
    return verify("revenue mart", expected_totals, mart.totals(dates))
