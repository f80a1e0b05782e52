"""Cluster zones by their distribution of pickup hours using k-means.

MLlib's k-means depends on the partitioning, stops before full convergence and may leave a cluster
empty. This implementation is deterministic and runs to a fixed point. Zone profiles stay distributed;
only the cluster centres are collected to the driver between iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tripmill.functions.trips import pickup_hour
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.materialize import checkpoint_rows

HOURS = range(24)

Centre = tuple[float, ...]


def compute_hourly_shares(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the share of trips in each pickup hour for named zones with at least ``min_trips`` valid trips."""
    shares = [count_if(col("hour") == hour) / count("*") for hour in HOURS]
    return (
        filter_valid_trips(trips)
        .filter(col("pickup_ntaname") != "")
        .withColumn("hour", pickup_hour())
        .groupBy("pickup_ntaname")
        .agg(count("*").alias("trip_count"), array(*shares).alias("profile"))
        .filter(col("trip_count") >= min_trips)
    )


def _assign_clusters(profiles: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the index of the nearest centre as ``cluster_id`` and the distance to it as ``centre_distance``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centre, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("centre_distance"), index.alias("cluster_id"))

    centres_array = lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    nearest = array_min(transform(centres_array, build_candidate)).alias("nearest")
    return profiles.select("*", nearest).select(
        *profiles.columns, "nearest.cluster_id", "nearest.centre_distance"
    )


def _add_farthest_centres(
    profiles: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Add centres by farthest-first selection, weighted by trip count.

    Stops at ``num_clusters`` centres, or earlier if no distinct profile remains.
    """
    while len(centres) < num_clusters:
        weighted_cost = col("trip_count") * coalesce(
            col("centre_distance") ** 2, lit(1)
        )
        farthest_profile = max_by("profile", struct(weighted_cost, "pickup_ntaname"))
        profile = (
            _assign_clusters(profiles, centres)
            .filter(weighted_cost > 0)
            .agg(farthest_profile)
            .first()[0]
        )
        if profile is None:
            break
        centres = [*centres, tuple(profile)]
    return centres


def _recompute_centres(profiles: DataFrame, centres: list[Centre]) -> list[Centre]:
    """Recompute the centres of the non-empty clusters, ordered by each cluster's minimum zone name."""
    # Average as decimals: their sum is order-independent, so results are exactly reproducible.
    mean = expr(
        "array("
        + ", ".join(
            f"double(avg(CAST(profile[{hour}] AS decimal(16,15))))" for hour in HOURS
        )
        + ")"
    )
    clusters = (
        _assign_clusters(profiles, centres)
        .groupBy("cluster_id")
        .agg(F.min("pickup_ntaname"), mean)
        .collect()
    )
    return [
        tuple(centre)
        for _, _, centre in sorted(clusters, key=lambda cluster: cluster[1])
    ]


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Run k-means and assign each zone to its nearest centre.

    Returns fewer than ``num_clusters`` clusters if there are not enough distinct profiles.
    """
    profiles = checkpoint_rows(compute_hourly_shares(trips, min_trips))
    centres: list[Centre] = []
    visited = []
    while centres not in visited:
        visited.append(centres)
        centres = _recompute_centres(
            profiles, _add_farthest_centres(profiles, centres, num_clusters)
        )
    return _assign_clusters(profiles, centres).drop("profile")
