"""Range joins implemented as equi-joins, with a cost independent of range length."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_date,
)

BLOCK_DAYS = (1, 32, 1_024, 32_768)
BITS_PER_SCALE = 3


def split_into_blocks(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each row's inclusive date range into aligned calendar blocks, with one output row per block.

    A block is ``block_days`` long and starts ``block_no * block_days`` days after 1970-01-01. The blocks
    cover the range exactly without overlapping, and even a 10,000-year range needs fewer than 300.
    """
    start = unix_date(start_col)
    stop = unix_date(end_col) + 1

    def build_block_range(days: int, lower: Column, upper: Column) -> Column:
        return struct(
            lit(days).alias("block_days"), lower.alias("_lower"), upper.alias("_upper")
        )

    block_ranges = []
    for days, coarser_days in zip(BLOCK_DAYS, (*BLOCK_DAYS[1:], None), strict=True):
        lower, upper = ceil(start / days), floor(stop / days)
        if coarser_days is None:
            block_ranges.append(build_block_range(days, lower, upper))
        else:
            # Coarser blocks cover the middle of the range.
            middle_start = least(
                ceil(start / coarser_days) * (coarser_days // days), upper
            )
            middle_stop = greatest(
                floor(stop / coarser_days) * (coarser_days // days), middle_start
            )
            block_ranges += [
                build_block_range(days, lower, middle_start),
                build_block_range(days, middle_stop, upper),
            ]
    return (
        df.select("*", inline(array(*block_ranges)))
        .filter(col("_lower") < col("_upper"))
        .withColumn("block_no", explode(sequence("_lower", col("_upper") - 1)))
        .drop("_lower", "_upper")
    )


def with_enclosing_blocks(df: DataFrame, date_col: str) -> DataFrame:
    """Explode each row into one row per block size, adding the block that contains its date.

    A date is in a range if and only if one of these blocks appears in the range's ``split_into_blocks`` output.
    """
    blocks = [
        struct(
            lit(days).alias("block_days"),
            floor(unix_date(date_col) / days).alias("block_no"),
        )
        for days in BLOCK_DAYS
    ]
    return df.select("*", inline(array(*blocks)))


def find_overlapping_pairs(
    df: DataFrame, group_col: str, id_col: str, ranges: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find pairs of rows with the same ``group_col`` that overlap in all of ``ranges``.

    Each range names two integer columns, its inclusive lower and upper bounds. Each pair is returned as
    the structs ``one`` and ``other``, where ``one`` has the smaller ``id_col``.

    For each range, a row's *scale* is the smallest power of eight that covers its length. Two rows are joined
    on the cells of a grid sized to the larger of their scales, so each spans at most two cells per range.
    Rows are therefore only compared with close neighbours, regardless of group size or variation in
    range length.
    """

    def compute_scale(low: str, high: str) -> Column:
        bits = length(F.bin(col(high) - col(low)))
        return (ceil(bits / BITS_PER_SCALE) * BITS_PER_SCALE).cast("int")

    def get_cell(value: Column, axis: int) -> Column:
        bits = greatest(col("_scale")[axis], col("_partner")[axis])
        return call_function("shiftright", value.cast("long"), bits)

    scaled = df.withColumn(
        "_scale", array(*[compute_scale(*bounds) for bounds in ranges])
    )
    distinct_scales = scaled.select(
        group_col, col("_scale").alias("_partner")
    ).distinct()
    binned = scaled.join(distinct_scales, group_col)
    cells = [f"_cell_{axis}" for axis in range(len(ranges))]
    for axis, (low, high) in enumerate(ranges):
        binned = binned.withColumn(
            cells[axis],
            explode(sequence(get_cell(col(low), axis), get_cell(col(high), axis))),
        )

    row = struct(*df.columns)
    left = binned.select(group_col, *cells, "_scale", "_partner", row.alias("one"))
    right = binned.select(
        group_col,
        *cells,
        col("_partner").alias("_scale"),
        col("_scale").alias("_partner"),
        row.alias("other"),
    )
    conditions = [col("one")[id_col] < col("other")[id_col]]
    for axis, (low, high) in enumerate(ranges):
        overlap_start = greatest(col("one")[low], col("other")[low])
        overlap_end = least(col("one")[high], col("other")[high])
        # A pair can match in several cells. Deduplicate by keeping the cell where the overlap starts.
        conditions += [
            overlap_start <= overlap_end,
            get_cell(overlap_start, axis) == col(cells[axis]),
        ]
    candidate_pairs = left.join(right, [group_col, *cells, "_scale", "_partner"])
    return candidate_pairs.filter(reduce(and_, conditions)).select("one", "other")
