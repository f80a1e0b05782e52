"""Split a corpus into equally sized shards by sample-based range partitioning, using only DataFrame functions.

Records are sorted by a hash of their text, which interleaves the sources and co-locates duplicate texts.
Quantiles of a size-weighted sample of the keys serve as splitters (range boundaries), and exact statistics
are then computed for each range. A range is overfull if it is too large for one task or crosses a shard
boundary. Overfull ranges are resampled and split until none remain. Each shard is then a sequence of whole
ranges, so many tasks can number its rows in parallel. Only the splitters and one row of statistics per
range are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tripmill.functions.constants import constant_array
from tripmill.operators.joins import shuffle_partitions
from tripmill.operators.materialize import checkpoint_with_metrics, checkpoint_rows

RANGES_PER_TASK = 4
MIN_RANGE_ROWS = 32
MAX_RANGES = 65_536
SAMPLES_PER_SPLITTER = 16

# Each iteration splits a range into at most MAX_PARTS, aiming for BOUNDARY_PARTS if it crosses a shard boundary.
MAX_PARTS = 1_024
BOUNDARY_PARTS = 64

# A group of duplicate texts may be split once its size exceeds both this fraction of a shard and the largest record.
GROUP_TOLERANCE = 0.02

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class _SortKey(NamedTuple):
    content: int
    identity: int
    serial: int


class _RangeStats(NamedTuple):
    number: int
    rows: int
    size: int
    first_content: int
    last_content: int
    bytes_before: int


@dataclass(frozen=True)
class _SizeTargets:
    """Target shard and range sizes for a corpus."""

    shards: int
    ranges: int
    rows: int
    size: int
    largest: int

    def shard_at(self, byte_offset: int) -> int:
        return byte_offset * self.shards // self.size

    def load(self, size: Any, rows: int = 1) -> Any:
        """Estimate the workload in units of one target range, weighting size and row count equally."""
        return (size / self.size + rows / self.rows) * self.ranges / 2

    def overfull(self, range_stats: Sequence[_RangeStats]) -> dict[_RangeStats, int]:
        """Map each overfull range to the number of parts to split it into."""
        boundary_parts = max(4, min(BOUNDARY_PARTS, MAX_RANGES // self.shards))
        max_group_size = max(self.largest, GROUP_TOLERANCE * self.size / self.shards)
        ranges_per_hash = Counter(stats.first_content for stats in range_stats)
        split_counts = {}
        for stats in (stats for stats in range_stats if stats.rows > 1):
            load = self.load(stats.size, stats.rows)
            crosses_boundary = self.shard_at(stats.bytes_before) != self.shard_at(
                stats.bytes_before + stats.size - 1
            )
            is_single_group = (
                stats.first_content == stats.last_content
                and ranges_per_hash[stats.first_content] == 1
            )
            if (
                load > 2
                or crosses_boundary
                and not (is_single_group and stats.size <= max_group_size)
            ):
                split_counts[stats] = min(
                    MAX_PARTS, max(math.ceil(load), boundary_parts * crosses_boundary)
                )
        return split_counts


def _lookup_by_range(values: dict[int, Any], element_type: str) -> Column:
    """Look up the value for each row's ``range``, returning null if there is none."""
    lookup_table = [
        values.get(range_id) for range_id in range(max(values, default=0) + 1)
    ]
    return get(constant_array(lookup_table, element_type), "range")


def _assign_ranges(df: DataFrame, splitters: set[_SortKey]) -> DataFrame:
    """Add a ``range`` column: the number of splitters at or below the key, found by binary search."""
    boundaries = constant_array(
        [key._asdict() for key in sorted(splitters)],
        df.schema["key"].dataType.simpleString(),
    )
    steps = lit([1 << power for power in range(len(splitters).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= col("key"), index + step
        ).otherwise(index)

    return df.withColumn("range", aggregate(steps, lit(0), advance_index))


def _collect_range_stats(keys_df: DataFrame) -> list[_RangeStats]:
    stats_df = keys_df.groupBy("range").agg(
        count("*"), F.sum("size"), F.min("key.content"), F.max("key.content")
    )
    range_stats, bytes_before = [], 0
    for row in sorted(stats_df.collect()):
        range_stats.append(_RangeStats(*row, bytes_before))
        bytes_before += range_stats[-1].size
    return range_stats


def _sample_splitters(
    keys_df: DataFrame,
    split_counts: dict[_RangeStats, int],
    targets: _SizeTargets,
    seed: int,
) -> set[_SortKey]:
    """Choose new splitters from the quantiles of a weighted sample of each overfull range."""
    sample_rates, strides = {}, {}
    for stats, num_parts in split_counts.items():
        sample_rates[stats.number] = (
            SAMPLES_PER_SPLITTER * num_parts / targets.load(stats.size, stats.rows)
        )
        strides[stats.number] = max(
            1, min(SAMPLES_PER_SPLITTER, stats.rows // num_parts)
        )
    uniform_hash = xxhash64(lit(seed), "key") / 2.0**64 + 0.5
    sample_df = keys_df.filter(
        uniform_hash
        < targets.load(col("size")) * _lookup_by_range(sample_rates, "double")
    )
    ranked_df = sample_df.withColumn(
        "rank", row_number().over(Window.partitionBy("range").orderBy("key"))
    )
    quantiles_df = ranked_df.filter(
        col("rank") % _lookup_by_range(strides, "int") == 0
    ).select("range", "key")

    # Split on both sides of a sampled text to keep its duplicates together, unless it is the range's only text.
    single_text_ranges = {
        stats.number
        for stats in split_counts
        if stats.first_content == stats.last_content
    }
    splitters = set()
    for range_id, key in quantiles_df.collect():
        group_bounds = [
            _SortKey(key.content, _LOWEST, _LOWEST),
            _SortKey(key.content, _HIGHEST, _HIGHEST),
        ]
        splitters.update(
            [_SortKey(*key)] if range_id in single_text_ranges else group_bounds
        )
    return splitters


def assign_shards(
    docs: DataFrame, num_shards: int, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Assign each row to a shard and return the ``keep`` columns plus ``size``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard consecutively from 0. ``size`` is the text's UTF-8 byte length plus
    one, with null text treated as empty. A shard's size differs from the mean by no more than the largest
    record or ``GROUP_TOLERANCE``, so a text larger than a shard leaves some shards empty. Duplicate texts
    share a shard unless that would exceed this bound or overload a task. Duplicate rows and null ids get
    slots like any other row. The result is independent of the input partitioning. Existing ``size``,
    ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = coalesce(col("text").cast("string"), lit(""))
    sort_key = _SortKey(
        xxhash64(text), xxhash64("doc_id"), monotonically_increasing_id()
    )
    records_df = checkpoint_rows(
        docs.select(
            struct(*keep).alias("row"),
            struct(
                *[column.alias(name) for name, column in sort_key._asdict().items()]
            ).alias("key"),
            (octet_length(text).cast("long") + 1).alias("size"),
        )
    )
    keys_df, metrics = checkpoint_with_metrics(
        records_df.drop("row"),
        rows=count("*"),
        size=F.sum("size"),
        largest=F.max("size"),
    )
    num_ranges = min(
        RANGES_PER_TASK * shuffle_partitions(docs),
        metrics["rows"] // MIN_RANGE_ROWS + 1,
        MAX_RANGES,
    )
    targets = _SizeTargets(num_shards, num_ranges, **metrics)

    splitters: set[_SortKey] = set()
    range_stats = _collect_range_stats(_assign_ranges(keys_df, splitters))
    iteration = 0
    while range_stats and (split_counts := targets.overfull(range_stats)):
        splitters |= _sample_splitters(
            _assign_ranges(keys_df, splitters), split_counts, targets, seed=iteration
        )
        range_stats = _collect_range_stats(_assign_ranges(keys_df, splitters))
        iteration = iteration + 1

    shard_by_range = {}
    slot_offsets = {}
    rows_per_shard = Counter()
    for stats in range_stats:
        shard = shard_by_range[stats.number] = targets.shard_at(
            stats.bytes_before + (stats.size - 1) // 2
        )
        slot_offsets[stats.number] = rows_per_shard[shard]
        rows_per_shard[shard] += stats.rows
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    passthrough_columns = [
        name
        for name in records_df.select("row.*").columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    return _assign_ranges(records_df, splitters).select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        "size",
        _lookup_by_range(shard_by_range, "int").alias("shard"),
        (_lookup_by_range(slot_offsets, "bigint") + index_in_range).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the ``assign_shards`` output as a new Parquet table partitioned by shard, each file sorted by slot."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
