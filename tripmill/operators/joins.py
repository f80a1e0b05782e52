"""Joins for nullable and skewed join keys."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripmill.functions.constants import constant_array
from tripmill.operators.materialize import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
KEY_SLOTS = 65_536
PAGE_SLOTS = 256
MIN_LANE_ROWS = 100
CELL_PAIRS = 20_000
CELLS_PER_TASK = 32
WORD_BYTES = 8


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _hash_bucket(keys: Iterable[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_SLOTS)).cast("int")


class SkewedBucket(NamedTuple):
    """The number of salt values a hash bucket needs (``lanes``) and of input partitions its rows span."""

    lanes: int
    partitions: int


def find_skewed_buckets(
    facts: DataFrame, keys: Iterable[str]
) -> dict[int, SkewedBucket]:
    """Find the hash buckets of ``keys`` that contain too many fact rows for one task.

    A bucket is skewed if it exceeds both one task's share of the rows and twice the mean bucket size, so
    uniformly distributed keys are never flagged, regardless of the partition count.
    """
    bucketed = facts.select(
        _hash_bucket(keys).alias("slot"), spark_partition_id().alias("origin")
    )
    bucket_stats = (
        bucketed.groupBy("slot")
        .agg(count("*"), F.max("origin") - F.min("origin") + 1)
        .toArrow()
    )
    buckets, counts, spans = (column.to_numpy() for column in bucket_stats.columns)
    rows_per_salt = max(
        counts.sum() / min(shuffle_partitions(facts), KEY_SLOTS / 2), MIN_LANE_ROWS
    )
    (skewed_indices,) = (counts > rows_per_salt).nonzero()
    return {
        int(buckets[i]): SkewedBucket(
            math.ceil(counts[i] / rows_per_salt), int(spans[i])
        )
        for i in skewed_indices
    }


def _lookup_salt_count(slot: Column, hot: Mapping[int, int]) -> Column:
    """Look up a bucket's salt count (default 1) in a paged array, where pages with no skewed bucket are null."""
    pages: list[list[int] | None] = [None] * math.ceil(KEY_SLOTS / PAGE_SLOTS)
    for page in {bucket // PAGE_SLOTS for bucket in hot}:
        pages[page] = [
            hot.get(page * PAGE_SLOTS + offset, 1) for offset in range(PAGE_SLOTS)
        ]
    bucket_page = get(
        constant_array(pages, "array<int>"), (slot / PAGE_SLOTS).cast("int")
    )
    return coalesce(get(bucket_page, slot % PAGE_SLOTS), lit(1))


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffled ``null_safe_join``, salting each skewed key of ``facts`` across as many tasks as needed.

    ``find_skewed_buckets`` first scans the key columns, and only lookup rows in skewed buckets are replicated
    for each salt value. Fact rows are salted by input partition id, which reads no other columns, also
    distributes exact duplicates, and is deterministic across task retries. If the skewed rows span too few
    partitions for this to work, only those rows are repartitioned first.
    """
    keys = list(keys)
    if not (skewed := find_skewed_buckets(facts, keys)):
        return null_safe_join(facts, lookup, keys, how)
    salt_count = _lookup_salt_count(
        _hash_bucket(keys), {index: bucket.lanes for index, bucket in skewed.items()}
    )
    if any(bucket.partitions < bucket.lanes for bucket in skewed.values()):
        facts = facts.filter(salt_count == 1).union(
            facts.filter(salt_count > 1).repartition(shuffle_partitions(facts))
        )
    salted_facts = facts.withColumn("_lane", spark_partition_id() % salt_count)
    replicated_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), salt_count - 1))
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "_lane"], how).drop(
        "_lane"
    )


def exceeds_pair_limit(left_count: Column, right_count: Column) -> Column:
    """Return whether a key with these row counts produces enough pairs for ``fan_out_join`` to split it."""
    return left_count.cast("double") * right_count > 2 * CELL_PAIRS


def fan_out_join(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Perform a many-to-many inner join of two DataFrames that each contain distinct rows.

    Adaptive query execution detects skew from a join's input size, not its output size. Both sides are therefore
    counted by key first, and keys that produce many pairs are salted over a grid. Left rows are hashed to a
    grid row and right rows to a grid column, so each pair matches in exactly one cell.
    """
    keys, num_partitions = list(keys), shuffle_partitions(left)
    sides = (
        left.select(*keys, lit(True).alias("_is_left"))
        .union(right.select(*keys, lit(False)))
        .dropna()
    )
    counts = sides.groupBy(*keys).agg(
        count_if("_is_left").alias("lefts"), expr("count_if(NOT _is_left) AS rights")
    )
    skewed = counts.filter(exceeds_pair_limit(col("lefts"), col("rights")))
    grid_rows, grid_cols = {}, {}
    for bucket, left_count, right_count in (
        skewed.groupBy(_hash_bucket(keys))
        .agg(F.max("lefts"), F.max("rights"))
        .collect()
    ):
        num_cells = min(
            math.ceil(left_count * right_count / CELL_PAIRS),
            CELLS_PER_TASK * num_partitions,
        )
        grid_rows[bucket] = min(
            math.ceil(math.sqrt(num_cells * left_count / right_count)), num_cells
        )
        grid_cols[bucket] = math.ceil(num_cells / grid_rows[bucket])
    if not grid_rows:
        return left.join(right, keys)
    grid_dims = {
        "_row": _lookup_salt_count(_hash_bucket(keys), grid_rows),
        "_column": _lookup_salt_count(_hash_bucket(keys), grid_cols),
    }

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        salted = df.withColumn(
            hashed_axis, pmod(xxhash64(*df.columns), grid_dims[hashed_axis]).cast("int")
        )
        salted = salted.withColumn(
            replicated_axis, explode(sequence(lit(0), grid_dims[replicated_axis] - 1))
        )
        # Set the partition count explicitly, or Spark would coalesce the small partitions again.
        return salted.repartition(num_partitions, *keys, *grid_dims)

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row"), [*keys, *grid_dims])
        .drop(*grid_dims)
    )


def _estimate_column_bytes(field: StructField) -> Column:
    """Estimate a column's in-memory size as one word per row plus any variable-length data."""
    payload_bytes_sql = "0"
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes_sql = f"octet_length({field.name})"
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        payload_bytes_sql = f"4L * octet_length(string({field.name}))"
    return expr(f"sum({WORD_BYTES}L + coalesce({payload_bytes_sql}, 0))")


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, checkpointed with its size statistics.

    Spark cannot know the size of an aggregate in advance and would shuffle the large side before finding
    out. With the size known, a small lookup table is broadcast and a large one uses ``salted_join``.
    """

    rows: DataFrame
    row_count: int
    column_bytes: Mapping[str, int]

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Checkpoint ``rows`` and record the row count and estimated column sizes."""
        size_exprs = {
            field.name: _estimate_column_bytes(field) for field in rows.schema
        }
        rows, metrics = checkpoint_with_metrics(rows, _rows=count("*"), **size_exprs)
        return cls(
            rows, metrics["_rows"], {name: metrics[name] or 0 for name in size_exprs}
        )

    @property
    def size_bytes(self) -> int:
        """The estimated in-memory size of the whole lookup table."""
        return self._size_of(self.column_bytes)

    def join(
        self, facts: DataFrame, keys: Iterable[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` (the left side) to the lookup table. Null keys match each other."""
        keys = list(keys)
        broadcast_bytes = (
            self._size_of(keys)
            if how in ("left_semi", "left_anti")
            else self.size_bytes
        )
        if broadcast_bytes <= BROADCAST_LIMIT_BYTES:
            return null_safe_join(facts, broadcast(self.rows), keys, how)
        return salted_join(facts, self.rows, keys, how)

    def _size_of(self, columns: Iterable[str]) -> int:
        return WORD_BYTES * self.row_count + sum(
            self.column_bytes[name] for name in columns
        )
