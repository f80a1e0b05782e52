import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, random_text, run_sql
from tests.support import CLUSTER_LIKE_CONFIG, assert_rows, collect_sorted_rows
from tripmill.llm import queries, substring_dedup
from tripmill.llm.sql import REPEATED_PASSAGES
from tripmill.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows, window):
    def get_ngrams(text):
        words = text.split()
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {
        ngram: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for ngram in get_ngrams(text)
    }
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, [
            word
            for pos, word in enumerate(text.split())
            if pos not in removed_positions
        ]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows(
        queries.repeated_passages(spark, corpus_dir),
        run_sql(REPEATED_PASSAGES, corpus_dir, "documents"),
    )


@pytest.mark.parametrize(
    "window, levels, vocabulary",
    [(1, 3, 3_000), (5, 1, 5), (11, 5, 2), (50, 3, 3), (64, 2, 1)],
)
def test_results_match_brute_force(
    spark, configure, monkeypatch, window, levels, vocabulary
):
    configure(
        CLUSTER_LIKE_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    monkeypatch.setattr(substring_dedup, "SENDER_PROBES", 200)
    monkeypatch.setattr(substring_dedup, "OWNER_PROBES", 100)
    monkeypatch.setattr(substring_dedup, "TASK_PROBES", 50)
    rng = random.Random(window)
    source_words = random_text(400, vocabulary=vocabulary).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randrange(2 * window + 5)])

    rows = [
        (i // 2, f"{sample_passage()} {random_text(rng.randrange(40), i, vocabulary)}")
        for i in range(120)
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), window, levels),
        "doc_id",
        "text",
    )
    assert sorted((doc_id, text.split()) for doc_id, text in actual) == sorted(
        brute_force_substring_dedup(rows, window)
    )


def test_removes_duplicate_passage_and_preserves_surrounding_text(spark):
    passage = random_text(50)
    texts = [
        f"a {passage} b",
        f" é\t{passage}\n\nend\n",
        f"x {passage.rpartition(' ')[0]} y",
        f"{random_text(50, 1)} " * 2,
    ]
    original, duplicate, short_match, self_repeat = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )

    assert [row.text for row in (original, short_match, self_repeat)] == [
        texts[0],
        *texts[2:],
    ]
    assert (duplicate.n_words, duplicate.n_removed, duplicate.text) == (
        52,
        50,
        " é\tend\n",
    )
    assert [texts[1][span.first_char : span.end_char] for span in duplicate.spans] == [
        passage
    ]


def test_probe_payloads_are_small_and_balanced_across_owners():
    batch = pa.record_batch(
        {"address": [0], "doc_id": [1], "text": [random_text(100_000)]}
    )
    (messages,) = substring_dedup._emit_probe_requests(
        [batch], lengths=[13], window=50, owners=10
    )
    sizes = np.array(
        [
            len(message["payload"])
            for message in messages.to_pylist()
            if message["owner"] >= 0
        ]
    )

    assert sizes.sum() < 2 * 100_000
    assert len(sizes) == 10 and sizes.max() < 1.2 * sizes.mean()


def test_prefix_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    probed_lengths = []
    run_level = substring_dedup._surviving
    monkeypatch.setattr(
        substring_dedup,
        "_surviving",
        lambda *args: probed_lengths.append(args[1]) or run_level(*args),
    )
    docs = documents(
        spark,
        [
            (doc_id, f"{random_text(20)} {random_text(40, doc_id + 1)}")
            for doc_id in range(30)
        ],
    )

    assert remove_repeated_passages(docs).filter("n_removed > 0").count() == 0
    assert probed_lengths == [[13], [13, 25]]
