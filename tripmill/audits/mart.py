"""Reconcile the stored mart against the current source trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number, unix_date

from tripmill.functions.text import first_matching_label
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.sources.tables import MART_KEY_SCHEMA


def _aggregate_stored_and_expected(trips: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """Aggregate stored mart totals and valid source trip counts by date and zone.

    Aggregating the union of both inputs avoids a join and treats a null zone like any other key.
    """
    loaded_at = (
        col("loaded_at")
        if "loaded_at" in trips.columns
        else lit(None).cast("timestamp_ntz")
    )
    source = filter_valid_trips(trips).select(
        *MART_KEY_SCHEMA, lit(False).alias("is_stored"), loaded_at.alias("loaded_at")
    )
    stored = mart_rows.select(
        *MART_KEY_SCHEMA, lit(True).alias("is_stored"), "trip_count", "processed_at"
    )
    return (
        source.unionByName(stored, allowMissingColumns=True)
        .groupBy(*MART_KEY_SCHEMA)
        .agg(
            count_if("is_stored").alias("stored_rows"),
            coalesce(F.sum("trip_count"), lit(0)).alias("stored_trips"),
            count_if(~col("is_stored")).alias("source_trips"),
            F.min("processed_at").alias("processed_at"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def reconcile_days(trips: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """Compare stored and recomputed control totals for each date. Averages are not compared."""
    totals_match = (col("stored_rows") == col("computed_rows")) & (
        col("stored_trips") == col("computed_trips")
    )
    return (
        _aggregate_stored_and_expected(trips, mart_rows)
        .groupBy("pickup_date")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("stored_trips").alias("stored_trips"),
            count_if(col("source_trips") > 0).alias("computed_rows"),
            F.sum("source_trips").alias("computed_trips"),
        )
        .withColumn("ok", totals_match)
    )


def mart_drift(trips: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """Classify each date and zone as ``missing``, ``orphan``, ``doubled``, ``miscounted`` or ``same`` in the mart."""
    status_conditions = {
        "missing": col("stored_rows") == 0,
        "orphan": col("source_trips") == 0,
        "doubled": col("stored_rows") > 1,
        "miscounted": col("stored_trips") != col("source_trips"),
    }
    status = first_matching_label(status_conditions, "same").alias("status")
    return _aggregate_stored_and_expected(trips, mart_rows).select(
        *MART_KEY_SCHEMA, "stored_rows", "stored_trips", "source_trips", status
    )


def backfill_plan(trips: DataFrame, mart_rows: DataFrame) -> DataFrame:
    """Return the date ranges to backfill, merging consecutive dates that share a reason.

    The reasons are ``missing`` (no mart rows), ``doubled`` (duplicate rows for a zone) and ``late`` (trips
    loaded after processing). Dates with no valid trips are excluded because a rebuild would reject them.
    """
    reason_conditions = {
        "missing": F.max("stored_rows") == 0,
        "doubled": F.max("stored_rows") > 1,
        "late": F.max("loaded_at") > F.min("processed_at"),
    }
    backfill_dates = (
        _aggregate_stored_and_expected(trips, mart_rows)
        .groupBy("pickup_date")
        .agg(
            first_matching_label(reason_conditions).alias("reason"),
            F.sum("source_trips").alias("trip_count"),
        )
        .filter(col("reason").isNotNull() & (col("trip_count") > 0))
    )
    # Gaps and islands: date minus row number is constant for consecutive dates. The window has one row per date.
    island_id = unix_date("pickup_date") - row_number().over(
        Window.partitionBy("reason").orderBy("pickup_date")
    )
    return (
        backfill_dates.withColumn("streak", island_id)
        .groupBy("reason", "streak")
        .agg(
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
            F.sum("trip_count").alias("trip_count"),
        )
        .select("first_date", "last_date", "reason", "trip_count")
    )
