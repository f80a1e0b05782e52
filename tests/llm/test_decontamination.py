import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.decontamination import drop_contaminated, find_contamination
from tripmill.llm.sql import BENCHMARK_OVERLAP

ITEMS = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.benchmark_overlap(spark, corpus_dir)

    assert_rows(
        result_df, run_sql(BENCHMARK_OVERLAP, corpus_dir, "documents", "benchmark")
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_match_offsets_refer_to_original_text(spark):
    # The question and answer are synthetic test data.
    schema = pa.schema(
        {"item_id": pa.string(), "question": pa.string(), "answer": pa.string()}
    )
    benchmark = documents(
        spark, [("q1", "Which café is the oldest one?", "Blue Heron")], schema=schema
    )
    text = "😀 ünd: WHICH  café,\nis the... oldest! A blue-heron? Blue herons, oldest one blue."
    (result,) = find_contamination(
        documents(spark, [(1, text)]), benchmark, 3, ["question", "answer"]
    ).collect()

    matched_texts = [text[span.first_char : span.end_char] for span in result.spans]
    assert matched_texts == ["WHICH  café,\nis the... oldest", "blue-heron"]
    assert [(span.first_word, span.end_word) for span in result.spans] == [
        (2, 7),
        (8, 10),
    ]
    assert result.item_ids == ["q1"]


def test_sharded_benchmark_matches_single_automaton(spark):
    items = [(i, random_text(3 + i, i, vocabulary=6)) for i in range(12)]
    benchmark = documents(spark, items, schema=ITEMS)
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:-1],
            *((i, random_text(60, i, vocabulary=6)) for i in range(30)),
        ],
    )
    expected = collect_sorted_rows(find_contamination(docs, benchmark, window=4))

    assert any(len(spans) > 1 for _, _, spans, _ in expected)
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark, window=4, automaton_chars=400)
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows, items, dropped",
    [
        (EDGE_CASE_ROWS, [(None, random_text(10, seed=4))], {3, 4, 6}),
        (EDGE_CASE_ROWS, [], set()),
        ([], [(1, "one")], set()),
    ],
    ids=["odd", "no benchmark", "no documents"],
)
def test_drops_only_contaminated_rows(spark, rows, items, dropped):
    docs = with_conflicting_columns(documents(spark, rows))
    clean_rows = [row for i, row in enumerate(rows) if i not in dropped]
    assert_filtered(
        drop_contaminated(docs, documents(spark, items, schema=ITEMS)), docs, clean_rows
    )
