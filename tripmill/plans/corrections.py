"""Apply late-arriving inserts, updates and deletes to the trip table and the mart.

A trip's latest change removes every row with its ID and, unless it is a delete, inserts one new row.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count_if, lit, when

from tripmill.functions.text import first_matching_label
from tripmill.functions.trips import pickup_date
from tripmill.operators.changes import (
    is_valid_change,
    get_latest_changes,
    get_upsert_records,
    apply_latest_changes,
)
from tripmill.operators.daily_stats import (
    metric_aggregates,
    with_processed_at,
    filter_valid_trips,
)
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows
from tripmill.sources import storage
from tripmill.sources.monthly_table import Mart, TripTable, collect_month_partitions
from tripmill.sources.partitions import replace_partitions
from tripmill.sources.tables import MART_KEY_SCHEMA, TRIP_RECORD_SCHEMA

FEED_ACTIONS = ("insert", "update", "delete")


def quarantine_invalid_changes(changes: DataFrame, path: str) -> None:
    """Append distinct invalid changes to ``path``, skipping any ``change_id`` that is already quarantined."""
    spark = changes.sparkSession
    storage.make_folder(spark, path)
    quarantined_changes = spark.read.schema(changes.schema).parquet(path)
    invalid_changes = changes.filter(~is_valid_change()).distinct()
    invalid_changes.join(quarantined_changes, "change_id", "left_anti").write.mode(
        "append"
    ).parquet(path)


def merge_changes(
    table: TripTable, changes: DataFrame, quarantine_path: str
) -> set[int]:
    """Merge ``changes`` into the trip table and return the rewritten month partitions.

    A column-pruned scan finds the partitions with removed or added rows. The merge is idempotent.
    """
    table.create()
    quarantine_invalid_changes(changes, quarantine_path)
    latest_changes = LookupTable.of(get_latest_changes(changes))
    upserts = get_upsert_records(latest_changes.rows).withColumn(
        "pickup_date", pickup_date()
    )
    removed_trips = latest_changes.join(
        table.read().select("trip_id", "pickup_date"), ["trip_id"], "left_semi"
    )
    affected_months = collect_month_partitions(
        removed_trips.select("pickup_date").union(upserts.select("pickup_date"))
    )
    if affected_months:
        table.replace_months(
            affected_months,
            apply_latest_changes(table.read_months(affected_months), latest_changes),
        )
    return affected_months


def recompute_affected_groups(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new metrics for each date and zone where a valid trip is removed or added.

    Each trip is flagged as present before the changes, after them or both, so a single pass computes
    both states without subtracting aggregates. A group with no remaining trips has a ``trip_count`` of 0.
    """
    latest_changes = get_latest_changes(changes)
    changed_ids = LookupTable.of(
        changes.filter(is_valid_change())
        .select("trip_id", lit(True).alias("replaced"))
        .distinct()
    )
    exists_before = col("before")
    exists_after = col("after")
    old_trips = changed_ids.join(
        filter_valid_trips(trips.select(*TRIP_RECORD_SCHEMA)), ["trip_id"], "left"
    )
    old_trips = old_trips.withColumns(
        {"before": lit(True), "after": col("replaced").isNull()}
    ).drop("replaced")
    new_trips = filter_valid_trips(get_upsert_records(latest_changes)).withColumns(
        {"before": lit(False), "after": lit(True)}
    )
    groups = (
        old_trips.unionByName(new_trips)
        .groupBy(*MART_KEY_SCHEMA)
        .agg(
            *metric_aggregates(counted="after"),
            count_if(exists_before).alias("old_trips"),
            avg(when(exists_before, col("total_amount"))).alias("old_avg_total"),
            bool_or(exists_before != exists_after).alias("touched"),
        )
    )
    return groups.filter("touched").drop("touched")


def correct_mart(
    trips: DataFrame,
    changes: DataFrame,
    mart: Mart,
    feed_path: str,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Apply ``changes`` to a mart built from the uncorrected ``trips`` and return the change feed.

    Affected rows are upserted, rows with no remaining trips are deleted, and all others are unchanged.
    The change feed is written to ``feed_path``, partitioned by action.
    """
    affected_groups = checkpoint_rows(
        with_processed_at(recompute_affected_groups(trips, changes), processed_at)
    )
    mart.upsert(affected_groups)
    action = first_matching_label(
        {"insert": col("old_trips") == 0, "delete": col("trip_count") == 0}, "update"
    )
    change_feed = affected_groups.select(
        *MART_KEY_SCHEMA,
        action.alias("action"),
        "old_trips",
        col("trip_count").alias("new_trips"),
        "old_avg_total",
        col("avg_total_amount").alias("new_avg_total"),
    )
    replace_partitions(change_feed, feed_path, "action", FEED_ACTIONS)
    return (
        mart.spark.read.schema(change_feed.schema)
        .parquet(feed_path)
        .select(*change_feed.columns)
    )
