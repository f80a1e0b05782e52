import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tripmill.llm import queries
from tripmill.llm.sharding import GROUP_TOLERANCE, assign_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    rows = collect_sorted_rows(assignments, "size", "shard", "slot")
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for size, shard, slot in rows:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    target_size = shard_sizes.total() / num_shards
    tolerance = max(max(size for size, _, _ in rows), GROUP_TOLERANCE * target_size)

    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(shard_sizes[shard] - target_size) <= tolerance
        for shard in range(num_shards)
    )


def test_query_assigns_shards_to_all_sample_documents(spark, sample_dir):
    assignments = queries.shard_assignments(spark, sample_dir)
    encoded_texts = [
        (doc_id, text.encode())
        for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    ]

    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts
    ]
    assert_rows(assignments.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(assignments, 8)
    assert len(set(collect_sorted_rows(assignments, "text_crc32", "shard"))) == len(
        {data for _, data in encoded_texts}
    )
    assert not any(
        keyword in get_physical_plan(assignments)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_skewed_groups_are_split_across_shards_and_partitions(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    rows = [(7, random_text(20))] * 3_000 + [(doc_id, None) for doc_id in range(3_000)]
    rows += [(doc_id, random_text(20, doc_id + 1)) for doc_id in range(3_000)]
    assignments = assign_shards(documents(spark, rows), 8)

    assert_balanced_and_contiguous(assignments, 8)
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            assignments.select(spark_partition_id(), "slot")
        )
    )
    assert max(partition_sizes.values()) < len(rows) / 3


def test_assignments_are_independent_of_input_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng.randrange(60), doc_id) if doc_id % 3 else "copy " * 30)
        for doc_id in range(900)
    ]
    assert collect_sorted_rows(
        assign_shards(documents(spark, rows, 1), 5)
    ) == collect_sorted_rows(assign_shards(documents(spark, rows, 7), 5))


def test_assigns_slots_to_all_edge_case_rows(spark):
    assignments = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 4
    )

    expected = [
        (*row, "own key", "own dotted.name", len((row[1] or "").encode()) + 1)
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        assignments.select("doc_id", "text", "key", "`dotted.name`", "size"), expected
    )
    assert_balanced_and_contiguous(assignments, 4)


def test_accepts_empty_input_but_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)


def test_write_shards_preserves_documents(spark, tmp_path):
    rows = [(doc_id, random_text(10, doc_id)) for doc_id in range(200)]
    write_shards(documents(spark, rows), f"{tmp_path}/shards", 3)
    stored = spark.read.parquet(f"{tmp_path}/shards")

    assert_rows(stored.select("doc_id", "text"), rows)
    assert_balanced_and_contiguous(stored, 3)
