"""Reports on routes. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sort_array, when

from tripmill.operators.daily_stats import mean_duration_minutes, filter_valid_trips
from tripmill.operators.materialize import checkpoint_with_metrics

ROUTE_KEY = ["pickup_ntaname", "dropoff_ntaname"]


def compute_route_stats(trips: DataFrame) -> DataFrame:
    """Compute daily trip count, mean total and mean duration per route, with the reverse route's trip count."""
    daily_routes = (
        filter_valid_trips(trips)
        .groupBy("pickup_date", *ROUTE_KEY)
        .agg(
            count("*").alias("trip_count"),
            avg("total_amount").alias("avg_total_amount"),
            mean_duration_minutes().alias("avg_duration_minutes"),
        )
    )
    # A route and its reverse share a window partition of at most two rows, which avoids a self-join.
    two_way_count = F.sum("trip_count").over(
        Window.partitionBy("pickup_date", sort_array(array(*ROUTE_KEY)))
    )
    is_same_zone = col("pickup_ntaname").eqNullSafe(col("dropoff_ntaname"))
    return daily_routes.withColumn(
        "return_trips",
        two_way_count - when(is_same_zone, 0).otherwise(col("trip_count")),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all valid trips.

    There are far fewer routes than trips, so map-side aggregation is as cheap as a
    heavy-hitter sketch and gives exact counts.
    """
    route_counts = (
        filter_valid_trips(trips)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("estimated_trips"))
    )
    checkpointed_counts, metrics = checkpoint_with_metrics(
        route_counts, trips=F.sum("estimated_trips")
    )
    return checkpointed_counts.filter(
        col("estimated_trips") / lit(metrics["trips"]) >= min_share
    )
