from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lower, spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_CONFIG, assert_rows, collect_sorted_rows
from tripmill.llm import exact_dedup, golomb, queries
from tripmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    flag_duplicate_candidates,
)
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.sql import EXACT_COPIES


@given(st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 3), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values))).tolist() == values


def test_golomb_overhead_is_under_two_bits_per_hash_delta():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**16))
    assert 8 * len(golomb.encode(np.diff(hashes))) < len(hashes) * (30 - 16 + 2)


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows(
        queries.exact_copies(spark, corpus_dir),
        run_sql(EXACT_COPIES, corpus_dir, "documents"),
    )


def test_duplicate_candidates_have_few_false_positives(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rows = [(i, str(i % 19_000)) for i in range(20_000)] + [(None, "hot")] * 900
    candidates_df = flag_duplicate_candidates(
        AddressedTable.of(documents(spark, rows, 5), col("text"), ["doc_id"])
    ).filter("suspect")
    text_counts = Counter(
        text for (text,) in collect_sorted_rows(candidates_df, "row.text")
    )

    assert text_counts >= Counter({str(i): 2 for i in range(1_000)} | {"hot": 900})
    assert text_counts.total() < 2_900 + 40


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SPARE_BITS", -6)
    docs = documents(spark, [(i, str(i % 100)) for i in range(150)])

    assert_rows(
        drop_exact_duplicates(docs).select("doc_id"), [(i,) for i in range(50, 150)]
    )
    assert find_duplicates(docs).filter("kept").count() == 100


def test_hot_key_is_verified_across_multiple_partitions(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    docs = documents(spark, [(i, str(i) if i % 2 else "hot") for i in range(6_000)], 8)
    hot_key_df = (
        find_duplicates(docs)
        .select("keep_id", "group_size", spark_partition_id())
        .filter("group_size > 1")
    )

    assert {row[:2] for row in collect_sorted_rows(hot_key_df)} == {(5_998, 3_000)}
    assert len(set(collect_sorted_rows(hot_key_df))) > 1


def test_deduplicates_on_normalized_text(spark):
    docs = documents(spark, [(1, "Text"), (2, "text"), (3, "text ")])
    assert_rows(
        drop_exact_duplicates(docs, normalize=lower), [(2, "text"), (3, "text ")]
    )


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [1, 2, 3, 5, 7, 9, 10, 11]), ([], [])],
    ids=["odd", "empty"],
)
def test_keeps_one_row_per_text_for_edge_cases(spark, rows, kept):
    docs = with_conflicting_columns(documents(spark, rows))
    assert_filtered(drop_exact_duplicates(docs), docs, [rows[i] for i in kept])
