"""Reconstruct the mart by replaying a history of scheduled and manual runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripmill.functions.trips import loaded_by, pickup_date
from tripmill.operators.daily_stats import metric_aggregates, filter_valid_trips
from tripmill.operators.intervals import split_into_blocks, with_enclosing_blocks
from tripmill.operators.joins import LookupTable
from tripmill.operators.run_periods import filter_valid_runs, with_periods
from tripmill.sources.monthly_table import Mart
from tripmill.sources.tables import DAILY_STATS_SCHEMA, MART_KEY_SCHEMA

REPLAYED_STATS_SCHEMA = DAILY_STATS_SCHEMA | {"run_id": "bigint"}


def get_latest_run_by_date(runs: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the latest valid run, by start time and then ID, covering each ``pickup_date`` in ``dates``.

    Dates with no such run are omitted. Runs are aggregated per calendar block and each date is joined
    to its few enclosing blocks, which avoids exploding periods into individual dates.
    """
    block_keys = ["block_days", "block_no"]
    return (
        split_into_blocks(filter_valid_runs(runs), "period_start", "period_end")
        .groupBy(*block_keys)
        .agg(F.max(struct("run_after", "run_id")).alias("run"))
        .join(with_enclosing_blocks(dates, "pickup_date"), block_keys)
        .groupBy("pickup_date")
        .agg(F.max("run").alias("run"))
        .select("pickup_date", "run.*")
    )


def replay_runs(runs: DataFrame, trips: DataFrame, mart: Mart) -> DataFrame:
    """Rebuild the mart from scratch by replaying ``runs``, and return the runs rejected for an invalid period.

    Each run overwrites its entire period, so only the latest run per date matters. A single pass over the
    trips therefore reproduces the full history: a trip is included if it was loaded by that run's start time.
    ``mart`` must have the schema ``REPLAYED_STATS_SCHEMA``.
    """
    dates = trips.select(pickup_date().alias("pickup_date")).distinct()
    trips_with_run = LookupTable.of(get_latest_run_by_date(runs, dates)).join(
        filter_valid_trips(trips), ["pickup_date"]
    )
    loaded_trips = trips_with_run.filter(loaded_by(col("run_after")))
    processed_at = col("run_after").alias("processed_at")
    mart.overwrite(
        loaded_trips.groupBy(*MART_KEY_SCHEMA, "run_id", processed_at).agg(
            *metric_aggregates()
        )
    )
    return (
        with_periods(runs)
        .filter(col("status") != "ok")
        .select("run_id", "status", "first_date", "last_date")
    )
