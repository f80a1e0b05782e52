"""Running totals and exact percentiles for groups of any size.

A plain window sorts each group in a single task. These operators range-partition the rows into slices of
similar size, so a large group spans many tasks and only one subtotal per slice is exchanged between them.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lead,
    posexplode,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tripmill.operators.joins import LookupTable, null_safe_join
from tripmill.operators.materialize import checkpoint_rows

# Maximum group size for collecting and sorting the values in a single array.
SMALL_GROUP_ROWS = 100_000

# Maps each output column name to its (measure column, percent).
Percentiles = Mapping[str, tuple[str, int]]


def assign_range_slices(rows: DataFrame, order_by: Iterable[str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` into slices of similar size and add the partition id as ``_slice``.

    The result is checkpointed because range boundaries are sampled and would otherwise differ between uses.
    """
    return checkpoint_rows(
        rows.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def with_preceding_aggregates(
    sliced: DataFrame,
    keys: Iterable[str],
    order_by: Iterable[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named ``sums`` and ``maxima`` over the preceding rows in each group (0 and null for the first row).

    The input must come from ``assign_range_slices``, with slices ordered consistently with ``keys`` and
    ``order_by``. Rows must be unique on those columns combined.
    """
    keys, sums, maxima = list(keys), sums or {}, maxima or {}
    values = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a slice can start in an earlier slice, so this has at most one row per slice.
    prefix_aggs = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *[
                agg_func(values[name]).alias(f"_{name}")
                for name, agg_func in agg_funcs.items()
            ]
        )
        .select(
            *keys,
            "_slice",
            count("*").over(prior_slices).alias("_earlier_slices"),
            *[
                agg_func(f"_{name}").over(prior_slices).alias(f"_{name}")
                for name, agg_func in agg_funcs.items()
            ],
        )
        .filter("_earlier_slices > 0")
        .drop("_earlier_slices")
    )
    prior_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {
        name: zeroifnull(F.sum(sums[name]).over(prior_rows)) + zeroifnull(f"_{name}")
        for name in sums
    }
    max_exprs = {
        name: greatest(F.max(maxima[name]).over(prior_rows), f"_{name}")
        for name in maxima
    }
    joined = null_safe_join(sliced, broadcast(prefix_aggs), [*keys, "_slice"], "left")
    return joined.withColumns(sum_exprs | max_exprs).drop(
        *[f"_{name}" for name in values]
    )


def with_next_value(
    rows: DataFrame, keys: Iterable[str], column: str, name: str
) -> DataFrame:
    """Add the next greater value of ``column`` in each group as ``name``. Values must be distinct within a group."""
    keys = list(keys)
    sliced = assign_range_slices(rows, [*keys, column])
    # A group can only continue into a later slice at that slice's first row, so broadcast one value per slice.
    first_rows = (
        sliced.groupBy("_slice")
        .agg(F.min(struct(*keys, column)).alias("head"))
        .select("head.*")
    )
    slice_starts = broadcast(
        first_rows.groupBy(*keys).agg(collect_list(column).alias("_heads"))
    )
    next_in_slice = lead(column).over(
        Window.partitionBy(*keys, "_slice").orderBy(column)
    )
    next_slice_start = array_min(F.filter("_heads", lambda start: start > col(column)))
    joined = null_safe_join(
        sliced.withColumn(name, next_in_slice), slice_starts, keys, "left"
    )
    return joined.withColumn(name, coalesce(name, next_slice_start)).drop(
        "_slice", "_heads"
    )


def with_running_totals(
    rows: DataFrame,
    keys: Iterable[str],
    order_by: Iterable[str],
    measures: Iterable[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<measure>`` and the group total ``total_<measure>`` for each measure.

    Rows that tie on ``order_by`` are summed together and stay in one slice, so aggregate them first.
    """
    keys, order_by, measures = list(keys), list(order_by), list(measures)
    sliced = assign_range_slices(rows, [*keys, *order_by])

    by_group = Window.partitionBy(*keys)
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    slice_offsets = subtotals.select(
        *keys,
        "_slice",
        count("*").over(by_group).alias("_slices"),
        *[
            (F.sum(name).over(by_group.orderBy("_slice")) - col(name)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[
            (F.sum(name).over(by_group) - col(name)).alias(f"total_{name}")
            for name in measures
        ],
    )
    # Only the first and last groups in a slice can span other slices, so this has at most two rows per slice.
    offsets = broadcast(slice_offsets.filter("_slices > 1"))

    by_slice = Window.partitionBy(*keys, "_slice")
    sum_exprs = {
        f"{prefix}_{name}": zeroifnull(f"{prefix}_{name}") + F.sum(name).over(window)
        for prefix, window in {
            "running": by_slice.orderBy(*order_by),
            "total": by_slice,
        }.items()
        for name in measures
    }
    return (
        null_safe_join(sliced, offsets, [*keys, "_slice"], "left")
        .withColumns(sum_exprs)
        .drop("_slice", "_slices")
    )


def exact_percentiles(
    rows: DataFrame, keys: Iterable[str], specs: Percentiles
) -> DataFrame:
    """Compute ``row_count`` and the percentiles in ``specs`` for each group.

    Uses the nearest-rank method: the value at position ``ceil(percent * n / 100)`` in ascending order.
    Measures must not be null. A first pass counts the rows in each group to choose an algorithm by group size.
    """
    keys = list(keys)
    rows = rows.select(*keys, *_get_measure_columns(specs))
    large_groups = LookupTable.of(
        rows.groupBy(*keys).count().filter(col("count") > SMALL_GROUP_ROWS)
    )
    if not large_groups.row_count:
        return _percentiles_from_sorted_lists(rows, keys, specs)
    small_results = _percentiles_from_sorted_lists(
        large_groups.join(rows, keys, "left_anti"), keys, specs
    )
    return small_results.unionByName(
        _percentiles_from_histograms(
            large_groups.join(rows, keys, "left_semi"), keys, specs
        )
    )


def _get_measure_columns(specs: Percentiles) -> list[str]:
    return sorted({measure for measure, _ in specs.values()})


def _percentiles_from_sorted_lists(
    rows: DataFrame, keys: list[str], specs: Percentiles
) -> DataFrame:
    def percentile(measure: str, percent: int) -> Column:
        position = f"int(ceil(count(*) * {percent} / 100))"
        return expr(
            f"element_at(sort_array(collect_list(double({measure}))), {position})"
        )

    percentiles = [percentile(*spec).alias(name) for name, spec in specs.items()]
    return rows.groupBy(*keys).agg(count("*").alias("row_count"), *percentiles)


def _percentiles_from_histograms(
    rows: DataFrame, keys: list[str], specs: Percentiles
) -> DataFrame:
    """Compute percentiles from value counts, so the shuffle size scales with distinct values rather than rows."""
    measures = _get_measure_columns(specs)
    values = array(*[col(measure).cast("double") for measure in measures])
    histograms = (
        rows.select(*keys, posexplode(values).alias("measure", "value"))
        .groupBy(*keys, "measure", "value")
        .agg(count("*").alias("rows"))
    )

    def percentile(measure: str, percent: int) -> Column:
        condition = f"measure = {measures.index(measure)} AND running_rows * 100 >= total_rows * {percent}"
        return expr(f"min(value) FILTER (WHERE {condition})")

    percentiles = [percentile(*spec).alias(name) for name, spec in specs.items()]
    cumulative_counts = with_running_totals(
        histograms, [*keys, "measure"], ["value"], ["rows"]
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total_rows").alias("row_count"), *percentiles
    )
