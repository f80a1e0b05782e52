"""Audit recorded runs for control totals, overlapping executions and gaps in date coverage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    grouping,
    least,
    lit,
    to_date,
    unix_date,
    when,
)

from tripmill.functions.times import date_literal, epoch_micros, parse_iso_time
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.intervals import (
    find_overlapping_pairs,
    split_into_blocks,
    with_enclosing_blocks,
)
from tripmill.operators.ordered import with_running_totals
from tripmill.operators.run_periods import filter_valid_runs

# Matches schedules that fire every day: cron expressions that restrict only the minute and hour, @daily and @hourly.
DAILY_SCHEDULE_PATTERN = r"\A\s*(@daily|@hourly|\S+\s+\S+(\s+\*){3})\s*\z"


def _count_arrivals(trips: DataFrame) -> DataFrame:
    """Count the valid ``trips`` and new ``mart_rows`` by pickup date and load time.

    A mart row is counted at the earliest load time of its trips. A null load time means always available.
    """
    load_keys = ["pickup_date", "load"]
    zone_keys = ["pickup_date", "pickup_ntaname"]
    is_mart_row = grouping("load") == 1
    return (
        filter_valid_trips(trips)
        .withColumn("load", col("loaded_at"))
        .groupingSets([load_keys, zone_keys], "pickup_date", "load", "pickup_ntaname")
        .agg(
            when(count("loaded_at") == count("*"), F.min("loaded_at")).alias("moment"),
            when(is_mart_row, 0).otherwise(count("*")).alias("trips"),
            is_mart_row.cast("long").alias("mart_rows"),
        )
    )


def control_totals_by_run(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the mart rows and trips in each valid run's period as of the run's start, and flag empty periods.

    Joining runs to trips would cause a row explosion. Instead, arrivals and run starts are unioned into
    one timeline per calendar block, and each run sums the running totals of the blocks in its period.
    """
    block_keys = ["block_days", "block_no"]
    count_cols = ["trips", "mart_rows"]
    arrivals = (
        with_enclosing_blocks(_count_arrivals(trips), "pickup_date")
        .groupBy(*block_keys, "moment")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    run_starts = split_into_blocks(
        filter_valid_runs(runs), "period_start", "period_end"
    ).select(
        *block_keys,
        col("run_after").alias("moment"),
        "run_id",
        *[lit(0).alias(name) for name in count_cols]
    )
    # Arrivals have a null run id and nulls sort first, so they precede run starts with the same timestamp.
    timeline = arrivals.unionByName(run_starts, allowMissingColumns=True)
    return (
        with_running_totals(timeline, block_keys, ["moment", "run_id"], count_cols)
        .filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.sum("running_mart_rows").alias("mart_rows"),
            F.sum("running_trips").alias("trip_total"),
        )
        .withColumn("refused", col("trip_total") == 0)
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find pairs of concurrent runs of the same DAG whose periods overlap.

    Such runs can duplicate or drop mart rows. A run's end time is exclusive, and runs that never
    ended are ignored.
    """
    run_intervals = filter_valid_runs(
        runs.filter(col("ended_at") > col("run_after"))
    ).select(
        "dag_file",
        "run_id",
        epoch_micros(col("run_after")).alias("first_instant"),
        (epoch_micros(col("ended_at")) - 1).alias("last_instant"),
        unix_date("period_start").alias("first_day"),
        unix_date("period_end").alias("last_day"),
    )
    range_cols = [("first_instant", "last_instant"), ("first_day", "last_day")]
    return find_overlapping_pairs(
        run_intervals, "dag_file", "run_id", range_cols
    ).select(
        "one.run_id",
        col("other.run_id").alias("other_run_id"),
        "one.dag_file",
        date_from_unix_date(greatest("one.first_day", "other.first_day")).alias(
            "shared_start"
        ),
        date_from_unix_date(least("one.last_day", "other.last_day")).alias(
            "shared_end"
        ),
    )


def uncovered_days(dag_manifests: DataFrame, runs: DataFrame, as_of: date) -> DataFrame:
    """Find date ranges that no finished run covers, for daily DAGs without catchup.

    These DAGs leave a gap after every outage until it is backfilled manually. A DAG is expected to cover
    every day from its first run's period, or its start date if later, through the day before ``as_of``,
    so a DAG that has stopped running has a trailing gap. Runs after ``as_of`` are ignored. Runs are first
    aggregated to one row per period start, so the number of dates bounds each DAG's window partition.
    """
    daily_dags = dag_manifests.filter(
        col("schedule").rlike(DAILY_SCHEDULE_PATTERN) & ~col("catchup").eqNullSafe(True)
    )
    start_dates = daily_dags.groupBy("dag_file").agg(
        F.min(parse_iso_time(col("start_date"))).cast("date").alias("starts")
    )

    # Two empty sentinel periods mark the start and end of each DAG's date range.
    as_of_date = date_literal(as_of)
    triggered_runs = filter_valid_runs(runs.filter(to_date("run_after") <= as_of_date))
    sentinels = triggered_runs.groupBy("dag_file").agg(
        explode(array(F.min("period_start"), as_of_date)).alias("mark")
    )
    periods = (
        triggered_runs.filter("ended_at IS NOT NULL")
        .select("dag_file", "period_start", "period_end")
        .union(sentinels.selectExpr("dag_file", "mark", "mark - 1"))
        .filter(col("period_start") <= as_of_date)
        .groupBy("dag_file", "period_start")
        .agg(F.max("period_end").alias("period_end"))
    )
    preceding_window = (
        Window.partitionBy("dag_file")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("covered_until", F.max("period_end").over(preceding_window))
        .filter("covered_until IS NOT NULL")
        .join(start_dates, "dag_file")
        .selectExpr(
            "dag_file",
            "greatest(covered_until + 1, starts) AS first_date",
            "period_start - 1 AS last_date",
        )
        .withColumn("day_count", datediff("last_date", "first_date") + 1)
        .filter("day_count > 0")
    )
