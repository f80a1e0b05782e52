"""Draw training samples of bounded size. Rows are selected by key hash, so results do not depend on partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows

_OVERSAMPLING_FACTOR = 1.25


def _build_sample_prefilter(
    key_hash: Column, row_count: Column | int, limit: int
) -> Column:
    """Build a filter that keeps slightly more than ``limit`` of ``row_count`` rows, so no task has to rank them all."""
    return (key_hash / 2.0**64 + 0.5) * row_count <= _OVERSAMPLING_FACTOR * limit + 20


def sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows. Values of ``key_col`` must be unique."""
    if (count := df.count()) <= limit:
        return df
    key_hash = xxhash64(key_col)
    lowest_hashes = (
        df.filter(_build_sample_prefilter(key_hash, count, limit))
        .select(key_hash.alias("lot"))
        .orderBy("lot")
        .limit(limit)
    )
    return df.filter(key_hash <= lowest_hashes.agg(F.max("lot")).first()[0])


def sample_per_class(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct keys per label. Only hashes are shuffled until the sample is selected."""
    hashed = df.select(label_col, key_col, xxhash64(key_col).alias("lot"))
    distinct_hashes = checkpoint_rows(hashed.drop(key_col).distinct())
    with_counts = LookupTable.of(distinct_hashes.groupBy(label_col).count()).join(
        distinct_hashes, [label_col]
    )
    candidates = with_counts.filter(
        _build_sample_prefilter(col("lot"), col("count"), limit)
    )
    rank = row_number().over(Window.partitionBy(label_col).orderBy("lot"))
    sampled_hashes = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= limit)
        .select(label_col, "lot")
    )
    return (
        LookupTable.of(sampled_hashes)
        .join(hashed, [label_col, "lot"], "left_semi")
        .drop("lot")
        .distinct()
    )
