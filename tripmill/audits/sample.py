"""Deterministic stratified sampling of trips for spot checks of the mart.

Each row gets a pseudorandom sort key (``lot``), and the rows with the smallest keys in each stratum
are sampled. Keys must derive from row contents to be reproducible, but exact duplicates need distinct
keys, and counting the duplicates of every record would shuffle the whole table. Sampling therefore
has two stages: the first assigns a quota to each hash bucket, and the second samples rows from only
the few buckets with a nonzero quota.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripmill.functions.trips import pickup_month
from tripmill.operators.daily_stats import filter_valid_trips
from tripmill.operators.joins import LookupTable
from tripmill.sources.tables import TRIP_RECORD_SCHEMA

STRATUM_KEYS = ["pickup_month", "pickup_ntaname"]
BUCKET_KEYS = [*STRATUM_KEYS, "bucket"]
BUCKETS_PER_STRATUM = 256


def _hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic uniform value in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*keys), 11) + 1) / 2.0**53


def _uniform_order_statistic(k: int) -> Column:
    """Sample the ``k``-th smallest of ``rows`` uniform values without generating them all.

    On a log scale, the gaps between consecutive values are exponentially distributed, with a rate
    equal to the number of values remaining.
    """

    def add_log_gap(acc: Column, index: Column) -> Column:
        return acc + log(_hash_to_uniform("ticket", -index)) / (col("rows") - index)

    return -expm1(aggregate(sequence(lit(0), lit(k - 1)), lit(0.0), add_log_gap))


def _sample_without_replacement(
    row_counts: DataFrame, group_keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, where each input record represents ``rows`` underlying rows.

    A record is returned once per sampled row, with that row's rank in ``place``. Each task keeps only
    its smallest sort keys per group before the shuffle, regardless of group size.
    """
    # Only a record's smallest sample_size keys can be selected, and they are uniform below the next order statistic.
    upper_bound = when(
        col("rows") > sample_size, _uniform_order_statistic(sample_size + 1)
    ).otherwise(1.0)
    candidate_indices = sequence(lit(1), least("rows", lit(sample_size)).cast("int"))
    return (
        row_counts.withColumn("ticket", xxhash64(lit(seed), *row_counts.columns))
        .withColumn("ceiling", upper_bound)
        .withColumn("lot_number", explode(candidate_indices))
        .withColumn("lot", col("ceiling") * _hash_to_uniform("ticket", "lot_number"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*group_keys).orderBy("lot", *row_counts.columns)
            ),
        )
        .filter(col("place") <= sample_size)
    )


def _distinct_records(trips: DataFrame) -> DataFrame:
    """Deduplicate records and add their occurrence count as ``rows``."""
    # Grouping normalizes -0.0 to 0.0, so also group zeros by their string form to preserve the sign.
    zero_strings = {
        name: when(col(name) == 0, col(name).cast("string"))
        for name in ("fare_amount", "tip_amount")
    }
    return (
        trips.groupBy(
            *trips.columns,
            *[text.alias(f"zero_{name}") for name, text in zero_strings.items()],
        )
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                name: coalesce(col(f"zero_{name}").cast("double"), name)
                for name in zero_strings
            }
        )
    )


def audit_sample(trips: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``per_stratum`` valid trips per month and zone, uniformly and without replacement.

    ``weight`` is the number of trips that each sampled trip represents. The same trips and ``seed``
    produce the same sample regardless of row order.
    """
    bucket = pmod(xxhash64(*TRIP_RECORD_SCHEMA), lit(BUCKETS_PER_STRATUM)).alias(
        "bucket"
    )
    valid_trips = filter_valid_trips(trips).select(
        pickup_month().alias("pickup_month"), *TRIP_RECORD_SCHEMA, bucket
    )

    weight = greatest(
        F.sum("rows").over(Window.partitionBy(*STRATUM_KEYS)) / per_stratum, lit(1.0)
    )
    bucket_counts = (
        valid_trips.groupBy(*BUCKET_KEYS)
        .agg(count("*").alias("rows"))
        .withColumn("weight", weight)
    )
    quotas = (
        _sample_without_replacement(bucket_counts, STRATUM_KEYS, per_stratum, seed)
        .groupBy(*BUCKET_KEYS, "weight")
        .agg(count("*").alias("quota"))
    )

    candidates = _distinct_records(
        LookupTable.of(quotas).join(valid_trips, BUCKET_KEYS)
    )
    sampled_trips = _sample_without_replacement(
        candidates, BUCKET_KEYS, per_stratum, seed
    ).filter("place <= quota")
    return sampled_trips.select("pickup_month", *TRIP_RECORD_SCHEMA, "weight")
