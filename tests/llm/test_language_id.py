import random
import zlib

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.language_id import identify_languages, train_language_model

LABELLED = pa.schema({"lang": pa.string(), "text": pa.string()})

# Syllable sets for synthetic languages. LATIN and CYRILLIC are two scripts of the same language.
SOFT = "la mi no su e ri"
LATIN = "kr at zd ov ik pa"
CYRILLIC = "кр ат зд ов ик па"
UNSEEN = "qu wh xy la jo ough"


def generate_language_text(syllables, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    language_syllables = [("soft", SOFT), ("hard", LATIN), ("hard", CYRILLIC)]
    rows = [
        (lang, generate_language_text(syllables, 5 + seed, seed))
        for lang, syllables in language_syllables
        for seed in range(100)
    ]
    rows += [
        (None, generate_language_text(UNSEEN, 50, 0)),
        ("digits", "123"),
        ("missing", None),
        rows[0],
    ]
    return train_language_model(documents(spark, rows, schema=LABELLED), sample_size=80)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]

    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_identifies_both_scripts_and_rejects_unseen_languages(spark, model):
    syllable_sets = [SOFT, LATIN, CYRILLIC.upper(), UNSEEN, "汉 字 文"]
    docs = documents(
        spark,
        [
            (doc_id, generate_language_text(syllables, 40, seed=-doc_id))
            for doc_id, syllables in enumerate(syllable_sets, 500)
        ],
    )
    predictions = identify_languages(docs, model).sort("doc_id").collect()

    assert [row.language for row in predictions] == [
        "soft",
        "hard",
        "hard",
        "und",
        "und",
    ]
    assert (
        {row.nearest_lang for row in predictions}
        == set(model.languages)
        == {"soft", "hard"}
    )
    assert min(row.score for row in predictions[:3]) > 0.8


def test_prediction_uses_full_text(spark, model):
    docs = documents(
        spark, [(1, "la mi " * 3_000 + generate_language_text(LATIN, 30_000, 0))]
    )
    assert identify_languages(docs, model).first().nearest_lang == "hard"


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (10, "12 ́ 😀"), (11, "x")], []], ids=["odd", "empty"]
)
def test_nearest_language_is_undetermined_only_for_text_without_letters(
    spark, model, rows
):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows, 14)), model
    ).collect()
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]

    assert sorted(
        repr((row.doc_id, row.nearest_lang == "und")) for row in predictions
    ) == sorted(map(repr, expected_undetermined))
    assert all(
        row.rejected and row.score == 0
        for row in predictions
        if row.nearest_lang == "und"
    )


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, [], schema=LABELLED))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0, True, "und")]


def test_query_trains_on_edge_case_rows(spark, odd_corpus_dir):
    assert set(
        collect_sorted_rows(queries.languages(spark, odd_corpus_dir), "lang_pred")
    ) == {("en",), ("und",)}
