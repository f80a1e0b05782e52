"""Score trips for anomalous combinations of route, time, distance and price.

Each of four measures is compared with a peer group: distance with trips on the same route, duration
with trips of similar distance at the same time of day, fare with trips of similar distance and
duration, and total with trips of similar fare. A trip can therefore be anomalous even if none of its
values is an outlier on its own.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    xxhash64,
    zeroifnull,
)

from tripmill.functions.text import first_matching_label
from tripmill.models.features import (
    MAX_FARE,
    MAX_MINUTES,
    clamp,
    log_miles,
    log_step,
    time_slot,
)
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.joins import LookupTable

# The measure column and the peer group keys for each comparison.
MEASURES = {
    "distance": "trip_distance",
    "duration": "duration_minutes",
    "fare": "fare_amount",
    "total": "total_amount",
}
PEER_GROUP_KEYS = {
    "distance": ["pickup_ntaname", "dropoff_ntaname"],
    "duration": ["miles_step", "time_slot"],
    "fare": ["miles_step", "minutes_step"],
    "total": ["fare_step"],
}

# Values are compared on a log scale. Clamping keeps the log finite for zero, negative and infinite values.
SMALLEST_VALUE, LARGEST_VALUE = 0.01, 1_000_000

# Variance floor, so a difference of a few percent is not anomalous even when all peers are identical.
MIN_VARIANCE = 0.03**2


def _with_comparison_columns(valid_trips: DataFrame) -> DataFrame:
    """Add ``<name>_value`` (log of the measure) and ``<name>_peers`` (hashed peer group key) per comparison."""
    buckets = {
        "miles_step": log_miles(steps_per_unit=4),
        "minutes_step": log_step(
            clamp("duration_minutes", 0.5, MAX_MINUTES), steps_per_unit=4
        ),
        "fare_step": log_step(clamp("fare_amount", 1, MAX_FARE), steps_per_unit=8),
        "time_slot": time_slot(),
    }
    columns = {}
    for name, measure in MEASURES.items():
        columns[f"{name}_value"] = log(clamp(measure, SMALLEST_VALUE, LARGEST_VALUE))
        columns[f"{name}_peers"] = xxhash64(
            lit(name), *PEER_GROUP_KEYS[name], *map(isnull, PEER_GROUP_KEYS[name])
        )
    return valid_trips.withColumns(buckets).withColumns(columns)


def _compute_peer_group_stats(trips: DataFrame) -> DataFrame:
    """Compute the size, mean and variance of every peer group, for all comparisons in one pass."""
    stack_args = ", ".join(f"'{name}', {name}_peers, {name}_value" for name in MEASURES)
    return (
        trips.selectExpr(
            f"stack({len(MEASURES)}, {stack_args}) AS (comparison, peers, value)"
        )
        .groupBy("comparison", "peers")
        .agg(
            count("value").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .filter("size > 0")
    )


def _collect_population_stats(group_stats: DataFrame) -> dict[str, Row]:
    """Collect the overall mean, overall variance and pooled within-group variance for each comparison."""
    size = col("size")
    mean = col("mean")
    variance = col("variance")
    overall_mean = F.sum(size * mean) / F.sum(size)
    pooled = group_stats.groupBy("comparison").agg(
        overall_mean.alias("mean"),
        (
            F.sum(size * (variance + mean * mean)) / F.sum(size) - overall_mean**2
        ).alias("overall"),
        try_divide(F.sum(size * variance), F.sum(size - 1)).alias("within"),
    )
    return {row.comparison: row for row in pooled.collect()}


def _deviation(value: Column, population: Row | None) -> Column:
    """Return the z-score of ``value`` relative to the trip's peer group.

    Uses a leave-one-out mean so that a trip cannot bias its own baseline. For smaller groups, the
    expected value shrinks further towards the population mean and its uncertainty increases.
    """
    if population is None:
        return lit(None).cast("double")
    within_variance = max(
        population.overall if population.within is None else population.within,
        MIN_VARIANCE,
    )
    prior_size = within_variance / max(
        population.overall - within_variance, MIN_VARIANCE
    )
    effective_size = col("size") - 1 + prior_size
    expected = (
        col("size") * col("mean") - value + prior_size * population.mean
    ) / effective_size
    return (value - expected) / (
        math.sqrt(within_variance) * sqrt(1 + 1 / effective_size)
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return every valid trip with its four signed deviations and a combined ``anomaly_score``.

    The score is the Euclidean norm of the deviations: about 2 for a typical trip, and rarely above 6.
    ``oddest`` names the comparison with the largest absolute deviation. A missing fare has a null
    deviation and does not contribute to the score.
    """
    scored = _with_comparison_columns(filter_valid_trips(trips))
    group_stats = LookupTable.of(_compute_peer_group_stats(scored))
    population_stats = _collect_population_stats(group_stats.rows)
    for name in MEASURES:
        with_stats = group_stats.join(
            scored.withColumn("peers", col(f"{name}_peers")), ["peers"], "left"
        )
        deviation = _deviation(col(f"{name}_value"), population_stats.get(name))
        scored = with_stats.withColumn(f"{name}_deviation", deviation).drop(
            *group_stats.rows.columns
        )

    abs_deviations = {name: zeroifnull(F.abs(f"{name}_deviation")) for name in MEASURES}
    max_deviation = greatest(*abs_deviations.values())
    return scored.select(
        *("trip_id", "pickup_datetime", "pickup_ntaname", "dropoff_ntaname"),
        *MEASURES.values(),
        *[f"{name}_deviation" for name in MEASURES],
        sqrt(sum(value * value for value in abs_deviations.values())).alias(
            "anomaly_score"
        ),
        first_matching_label(
            {name: value == max_deviation for name, value in abs_deviations.items()}
        ).alias("oddest"),
    )
