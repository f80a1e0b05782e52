"""Results must be independent of Arrow batch boundaries, even when a batch contains a single edge-case row."""

import pytest

from tests.llm.corpus import replace_random_words, random_text, write_tables
from tests.support import assert_rows, collect_sorted_rows
from tripmill.llm import queries

QUERIES = [
    queries.token_counts,
    queries.exact_copies,
    queries.toxicity_scores,
    queries.page_texts,
    queries.near_copies,
    queries.languages,
    queries.piece_ids,
    queries.repeated_passages,
    queries.benchmark_overlap,
]

DEGENERATE_TEXTS = [None, "", " \n", "?!", "7", "a", "\x00", "\u0301", "\xa0", "😀"]


@pytest.fixture(scope="module")
def bare_corpus_dir(tmp_path_factory):
    # The toxic examples are synthetic test data.
    toxic_texts = [f"{random_text(20, seed)} you idiot" for seed in range(100, 112)]
    clean_texts = [random_text(70, seed) for seed in range(30)]
    rows = list(
        enumerate(
            [
                *DEGENERATE_TEXTS,
                *clean_texts,
                clean_texts[0],
                replace_random_words(clean_texts[1], 1),
                *toxic_texts,
                *DEGENERATE_TEXTS,
            ]
        )
    )
    return write_tables(
        tmp_path_factory.mktemp("bare_corpus"),
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in rows
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(text in toxic_texts)}
            for doc_id, text in rows
        ],
        benchmark=[
            {"item_id": 1, "text": random_text(12, seed=2)},
            {"item_id": 2, "text": "😀"},
        ],
        pages=[
            {"page_id": page_id, "url": f"https://site.invalid/{page_id}", "html": text}
            for page_id, text in rows
        ],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_single_row_batches_match_default_batch_size(
    spark, configure, bare_corpus_dir, query
):
    expected = collect_sorted_rows(query(spark, bare_corpus_dir))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})

    assert len(expected) == 64
    assert_rows(query(spark, bare_corpus_dir), expected, tolerance=1e-6)
