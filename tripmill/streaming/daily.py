"""Build the daily mart from a trip stream, with three late-data policies: include, route to a backlog or drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    timestamp_seconds,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.times import epoch_seconds, from_epoch_micros
from tripmill.functions.trips import NIGHTLY_RUN_HOUR, pickup_month, wait_days
from tripmill.operators.daily_stats import (
    compute_daily_metrics,
    metric_aggregates,
    filter_valid_trips,
)
from tripmill.sources.monthly_table import Mart
from tripmill.sources.tables import (
    DAILY_METRICS_SCHEMA,
    MART_KEY_SCHEMA,
    TRIP_RECORD_SCHEMA,
)
from tripmill.streaming.feed import file_arrival_time
from tripmill.streaming.sinks import append_to_parquet, upsert_into

BACKLOG_SCHEMA = TRIP_RECORD_SCHEMA | {
    "loaded_at": "timestamp_ntz",
    "pickup_date": "date",
}


def maintain_daily_stats(
    trips: DataFrame, mart: Mart, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Keep the mart up to date with the statistics of all trips received, however late they arrive.

    There is no watermark, so the state store holds one entry per mart row. It grows with the number
    of days, not the number of trips.
    """
    return [
        upsert_into(
            mart, compute_daily_metrics(filter_valid_trips(trips)), checkpoint_dir
        )
    ]


def close_days(
    trips: DataFrame, mart: Mart, backlog_path: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Aggregate trips loaded by the nightly cutoff into the mart, and append late trips to a backlog for rebuilds.

    Lateness is based on each trip's load time, so arrival order and batch boundaries do not matter.
    """
    valid_df = filter_valid_trips(trips)
    on_time_df = valid_df.filter(wait_days() == 1)
    late_df = valid_df.filter(wait_days() > 1)
    return [
        upsert_into(
            mart, compute_daily_metrics(on_time_df), f"{checkpoint_dir}/on_time"
        ),
        append_to_parquet(
            backlog_path, late_df.select(*BACKLOG_SCHEMA), f"{checkpoint_dir}/backlog"
        ),
    ]


def build_day_close_report(mart_df: DataFrame, backlog_df: DataFrame) -> DataFrame:
    """Return the on-time and late trip counts and the average on-time total amount per date and zone."""
    late_df = backlog_df.select(*MART_KEY_SCHEMA, lit(True).alias("late"))
    return (
        mart_df.unionByName(late_df, allowMissingColumns=True)
        .groupBy(*MART_KEY_SCHEMA)
        .agg(
            coalesce(F.sum("trip_count"), lit(0)).alias("on_time_trips"),
            count("late").alias("late_trips"),
            F.max("avg_total_amount").alias("avg_total_amount"),
        )
    )


def final_days(
    trips: DataFrame, output_path: str, quarantine_path: str, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Publish each day once, when the three-hour pickup watermark passes its end, and evict its state.

    Only open days are kept in state, and late trips for a published day are dropped. A single future
    timestamp would advance the watermark and close every earlier day, so valid trips picked up more than
    a day after their load time are quarantined, as are those before 1970. A missing load time defaults
    to the modification time of the source file.
    """
    trips = trips.withColumn("loaded_at", coalesce("loaded_at", file_arrival_time()))
    in_range = expr(
        "pickup_datetime BETWEEN TIMESTAMP_NTZ '1970-01-01' AND loaded_at + INTERVAL 1 DAY"
    )
    window_date = from_epoch_micros(unix_micros("window.start")).cast("date")
    finalized_df = (
        filter_valid_trips(trips.filter(in_range))
        .withColumn("event_time", timestamp_seconds(epoch_seconds("pickup_datetime")))
        .withWatermark("event_time", f"{NIGHTLY_RUN_HOUR} hours")
        .groupBy(window("event_time", "1 day"), "pickup_ntaname")
        .agg(*metric_aggregates())
        .withColumn("pickup_date", window_date)
        .select(*DAILY_METRICS_SCHEMA, pickup_month().alias("pickup_month"))
    )
    return [
        append_to_parquet(
            output_path, finalized_df, f"{checkpoint_dir}/days"
        ).partitionBy("pickup_month"),
        append_to_parquet(
            quarantine_path,
            filter_valid_trips(trips.filter(~in_range)).select(*BACKLOG_SCHEMA),
            f"{checkpoint_dir}/refused",
        ),
    ]
