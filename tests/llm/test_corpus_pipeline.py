from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import replace_random_words, random_text, write_tables
from tests.support import assert_rows, collect_sorted_rows
from tripmill.llm.tables import SENTENCE_PIECE_FILE, read_corpus_table, tokenizer_path

FILTERS = ["toxicity", "exact_dedup", "near_dedup", "decontamination"]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {doc_id: random_text(120, doc_id) for doc_id in range(200)}
    # The toxic examples are synthetic test data. The last five are unlabelled.
    texts |= {
        doc_id: f"{random_text(60, doc_id)} you idiot" for doc_id in range(200, 230)
    }
    texts |= {
        300: texts[0],
        301: replace_random_words(texts[1], 1),
        302: replace_random_words(texts[2], 20),
        303: f"{random_text(12, 999)}. The end",
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text, "lang": "en"}
            for doc_id, text in texts.items()
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id >= 200)} for doc_id in range(225)
        ],
        benchmark=[{"item_id": 1, "text": random_text(30, 999)}],
    )
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages")

    for stage, dropped_ids in zip(
        FILTERS, [range(200, 230), [0], [301], [303]], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert_rows(
            spark.read.parquet(f"{tmp_path}/stages/{stage}"),
            [(*row, "en") for row in texts.items()],
        )
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(SENTENCE_PIECE_FILE))
    )
    assert_rows(
        result_df,
        [
            (doc_id, ids := reference_tokenizer.encode(text), True, len(ids))
            for doc_id, text in texts.items()
        ],
    )


def test_pipeline_handles_edge_cases_and_filters_preserve_schema(
    spark, odd_corpus_dir, tmp_path
):
    result_df = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path))
    stage_dfs = [spark.read.parquet(f"{tmp_path}/{stage}") for stage in FILTERS]

    assert all(
        df.dtypes == read_corpus_table(spark, odd_corpus_dir, "documents").dtypes
        for df in stage_dfs
    )
    assert [df.count() for df in stage_dfs] == [14, 10, 8, 5]
    assert sorted(collect_sorted_rows(result_df, "doc_id", "lossless")) == [
        (-7, False),
        (2, True),
        (3, True),
        (4, True),
        (9, True),
    ]


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
