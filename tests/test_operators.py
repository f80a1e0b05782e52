"""Compare the skew-resistant operators with brute-force results, lowering thresholds to cover every code path."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, struct

from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    get_final_plan,
    make_df,
    collect_sorted_rows,
)
from tripmill.operators import joins, ordered
from tripmill.operators.groups import map_small_groups
from tripmill.operators.intervals import find_overlapping_pairs, split_into_blocks
from tripmill.operators.joins import (
    LookupTable,
    fan_out_join,
    find_skewed_buckets,
    null_safe_join,
    salted_join,
)
from tripmill.operators.ordered import exact_percentiles, with_running_totals


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure(CLUSTER_LIKE_CONFIG)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [None, 5, 7])
def test_large_lookup_join_salts_hot_key_without_dropping_rows(
    spark, monkeypatch, how, hot_key
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    facts = make_df(
        spark, {"key": "int"}, [(hot_key,)] * 3_000 + [(key,) for key in range(3_000)]
    )
    lookup_rows = [(None, "null")] + [(key, "x") for key in range(0, 3_000, 5)]
    lookup = make_df(spark, {"key": "int", "name": "string"}, lookup_rows)
    joined = LookupTable.of(lookup).join(facts, ["key"], how)

    assert collect_sorted_rows(joined) == collect_sorted_rows(
        null_safe_join(facts, lookup, ["key"], how)
    )
    assert "Broadcast" not in get_final_plan(joined)
    assert (
        max(Counter(collect_sorted_rows(joined.select(spark_partition_id()))).values())
        < 2_500
    )


@pytest.mark.parametrize("slots", [64, 65_536])
@pytest.mark.parametrize("partitions", [8, 200, 1_000_000])
def test_uniform_keys_have_no_skewed_buckets(spark, monkeypatch, slots, partitions):
    monkeypatch.setattr(joins, "KEY_SLOTS", slots)
    monkeypatch.setattr(joins, "shuffle_partitions", lambda df: partitions)

    assert len(find_skewed_buckets(spark.range(100_000), ["id"])) == 0
    assert (
        len(
            find_skewed_buckets(
                spark.range(100_000).selectExpr("if(id % 3 = 0, 0, id) AS id"), ["id"]
            )
        )
        == 1
    )


def test_salted_join_prunes_unused_columns(spark, tmp_path):
    spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS unused"
    ).write.parquet(f"{tmp_path}/facts")
    joined = salted_join(
        spark.read.parquet(f"{tmp_path}/facts"), spark.range(10).toDF("key"), ["key"]
    )
    plan = get_final_plan(joined.groupBy().count())

    assert "_lane" in plan
    assert "unused#" not in plan


@pytest.mark.parametrize(
    ("lefts", "rights"), [(2_000, 2_000), (200_000, 20), (20, 200_000)]
)
def test_fan_out_join_balances_hot_key_across_partitions(spark, lefts, rights):
    def make_skewed_df(value_col, hot_key_count):
        return spark.range(hot_key_count + 100).selectExpr(
            f"greatest(id - {hot_key_count}, -1) AS key", f"id AS {value_col}"
        )

    pairs = fan_out_join(
        make_skewed_df("a", lefts), make_skewed_df("b", rights), ["key"]
    )
    partition_counts = collect_sorted_rows(
        pairs.groupBy(spark_partition_id()).agg(
            F.count("*"), count_if(col("a") + col("b") == 0)
        )
    )

    assert [sum(column) for column in zip(*partition_counts)][1:] == [
        lefts * rights + 100,
        1,
    ]
    assert max(count for _, count, _ in partition_counts) < 1.6 * lefts * rights / 8


def test_small_lookup_is_broadcast(spark):
    keys = make_df(spark, {"key": "int"}, [(1,), (None,)])
    assert "BroadcastHashJoin" in get_final_plan(
        LookupTable.of(keys.distinct()).join(keys, ["key"])
    )


def test_lookup_size_estimate_includes_string_data(spark):
    df = make_df(spark, {"text": "string"}, [("x" * 10_000,)])

    assert LookupTable.of(df).size_bytes > 10_000
    assert LookupTable.of(df.select(struct("text").alias("nested"))).size_bytes > 10_000


def test_semi_join_broadcasts_keys_of_wide_lookup(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    lookup = LookupTable.of(
        make_df(spark, {"key": "int", "text": "string"}, [(1, "x" * 10_000)])
    )
    facts = make_df(spark, {"key": "int"}, [(1,), (2,)])

    assert "BroadcastHashJoin" in get_final_plan(
        lookup.join(facts, ["key"], "left_semi")
    )
    assert "Broadcast" not in get_final_plan(lookup.join(facts, ["key"]))


def test_groups_are_not_split_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = make_df(
        spark, {"key": "int"}, [(size,) for size in range(1, 30) for _ in range(size)]
    )

    def count_by_key(batch):
        return batch.group_by("key").aggregate([("key", "count")])

    assert_rows(
        map_small_groups(df, "key", count_by_key, "key int, key_count bigint"),
        [(n, n) for n in range(1, 30)],
    )


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "cold"]), order, rng.randint(-5, 9))
        for order in range(600)
    ]
    totals_by_key, expected = defaultdict(int), []
    for key, order, amount in rows:
        totals_by_key[key] += amount
        expected.append((key, order, totals_by_key[key]))

    unsorted_df = make_df(
        spark, {"key": "string", "at": "int", "n": "int"}, rng.sample(rows, len(rows))
    )
    result = with_running_totals(unsorted_df, ["key"], ["at"], ["n"])
    assert_rows(
        result.select("key", "at", "running_n", "total_n"),
        [(*row, totals_by_key[row[0]]) for row in expected],
    )


@pytest.mark.parametrize("small_group_rows", [0, 10, 1_000])
def test_percentiles_match_nearest_rank_reference(spark, monkeypatch, small_group_rows):
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", small_group_rows)
    rng = random.Random(2)
    groups = {
        size: [rng.choice([1.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 9, 10, 11, 1_000)
    }
    df = make_df(
        spark,
        {"key": "int", "x": "double"},
        [(key, x) for key, values in groups.items() for x in values],
    )
    percentiles = (1, 50, 90, 100)

    assert_rows(
        exact_percentiles(
            df,
            ["key"],
            {f"p{percentile}": ("x", percentile) for percentile in percentiles},
        ),
        [
            (
                n,
                n,
                *[
                    sorted(values)[-(-percentile * n // 100) - 1]
                    for percentile in percentiles
                ],
            )
            for n, values in groups.items()
        ],
    )


def test_blocks_cover_date_ranges_without_gaps_or_overlaps(spark):
    rng, epoch = random.Random(3), date(1970, 1, 1)
    offsets = [
        rng.choice([0, 32, -1_024, rng.randint(-40_000, 40_000)]) for _ in range(200)
    ]
    starts = [epoch + timedelta(days=offset) for offset in offsets]
    lengths = [
        rng.choice([0, 30, 31, 32, 1_023, rng.randrange(70_000)]) for _ in starts
    ]
    ranges = {
        (start, start + timedelta(days=days))
        for start, days in zip(starts, lengths, strict=True)
    }
    ranges.add((date.min, date.max))

    blocks = defaultdict(list)
    result = split_into_blocks(
        make_df(spark, {"first": "date", "last": "date"}, ranges), "first", "last"
    )
    for first, last, block_days, block_index in collect_sorted_rows(result):
        blocks[first, last].append(
            (block_index * block_days, (block_index + 1) * block_days)
        )
    for first, last in ranges:
        starts, stops = zip(*sorted(blocks[first, last]), strict=True)
        assert (*starts, (last - epoch).days + 1) == ((first - epoch).days, *stops)
        assert len(starts) < 300


BOXES = {
    "team": "string",
    "id": "int",
    "x0": "bigint",
    "x1": "bigint",
    "y0": "int",
    "y1": "int",
}


def overlapping_ids(spark, boxes):
    pairs = find_overlapping_pairs(
        make_df(spark, BOXES, boxes), "team", "id", [("x0", "x1"), ("y0", "y1")]
    )
    return pairs.select("one.id", col("other.id").alias("other"))


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(4)

    def sample_interval():
        low = rng.randint(-300, 300)
        return low, low + rng.choice([0, 1, 7, 8, 63, 64, 5_000])

    boxes = [
        (rng.choice("aab"), box_id, *sample_interval(), *sample_interval())
        for box_id in range(400)
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(boxes, 2)
        if a[0] == b[0]
        and a[2] <= b[3]
        and b[2] <= a[3]
        and a[4] <= b[5]
        and b[4] <= a[5]
    ]
    assert_rows(overlapping_ids(spark, boxes), expected)


def test_overlap_join_scales_to_large_group_overlapping_in_one_dimension(spark):
    x_overlapping_boxes = [("one", i, 0, 1_000, i, i) for i in range(200_000)]
    assert collect_sorted_rows(
        overlapping_ids(spark, [*x_overlapping_boxes, ("one", -1, 5, 5, 70, 71)])
    ) == [(-1, 70), (-1, 71)]
