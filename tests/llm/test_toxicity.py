from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered,
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tripmill.llm import queries
from tripmill.llm.classifier_chain import ClassifierChain, Sparse
from tripmill.llm.tables import read_corpus_table
from tripmill.llm.toxicity import (
    drop_toxic,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity_model,
)

LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def to_sparse(dense):
    rows, columns = np.nonzero(dense)
    return Sparse(dense.shape, rows, columns, dense[rows, columns].astype(float))


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic toxic examples: an explicit insult, and an invented stem with a unique suffix per document.
    toxic_phrases = {0: "you idiot", 1: "such grolsk{number}"}
    rows = [
        (
            doc_id,
            f"{random_text(40, doc_id)} {toxic_phrases.get(doc_id % 8, '')}".format(
                number=doc_id
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 in toxic_phrases)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (900, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*rows, (3, None)]), documents(spark, labels, schema=LABELS)
    )


def test_each_classifier_detects_its_own_category(spark, model):
    # Synthetic toxic examples, as in the training data.
    texts = [
        f"{random_text(40, 900)} “You—IDIOT!”",
        f"{random_text(40, 901)} such grolskers",
        random_text(40, 902),
    ]
    scores = score_toxicity(documents(spark, enumerate(texts)), model)
    predictions = [
        (row.p_explicit > 0.5, row.p_implicit > 0.5, row.toxic)
        for row in scores.sort("doc_id").collect()
    ]

    assert predictions == [
        (True, False, True),
        (False, True, True),
        (False, False, False),
    ]


def test_learns_repeated_toxic_term_from_two_positive_examples(spark):
    # The toxic term is invented for this test.
    rows = [
        (doc_id, random_text(40, doc_id) + " grolsk" * 3 * (doc_id < 3))
        for doc_id in range(60)
    ]
    labels = documents(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(1, 50)], schema=LABELS
    )
    docs = documents(spark, rows)
    scores = score_toxicity(docs, train_toxicity_model(docs, labels))

    assert collect_sorted_rows(scores.filter("toxic"), "doc_id") == [(0,), (1,), (2,)]


def test_downstream_classifier_uses_upstream_predictions():
    features = np.tile(np.eye(20), (30, 1))
    upstream_labels = features[:, :10].sum(axis=1)
    downstream_labels = np.where(features[:, 0], np.nan, upstream_labels)
    chain = ClassifierChain.fit(
        to_sparse(features[order := np.random.default_rng(0).permutation(600)]),
        np.c_[upstream_labels, downstream_labels][order],
    )

    assert chain.predict(to_sparse(np.eye(20)))[1][0] > 0.9


def test_overfitted_upstream_classifier_gets_low_weight():
    random_labels = np.random.default_rng(0).integers(0, 2, 200).astype(float)
    chain = ClassifierChain.fit(
        to_sparse(np.eye(200)), np.c_[random_labels, random_labels]
    )
    weights, _ = chain.links[1]

    assert np.array_equal(chain.predict(to_sparse(np.eye(200)))[0] > 0.5, random_labels)
    assert weights[-1] < 0.5


def test_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(
        docs.filter("doc_id % 4 = 0"),
        train_toxicity_model(docs, labels.filter("doc_id % 4 != 0")),
    )
    true_labels = dict(stored_rows(data_dir, "labels", "doc_id", "toxic"))
    outcomes = [
        (true_labels[doc_id], toxic)
        for doc_id, toxic in collect_sorted_rows(scores, "doc_id", "toxic")
        if doc_id in true_labels
    ]

    assert outcomes.count((1, True)) >= 0.9 * sum(label for label, _ in outcomes)
    assert outcomes.count((1, True)) >= 0.95 * sum(toxic for _, toxic in outcomes)
    assert "Exchange" not in get_physical_plan(scores)


def test_sample_size_is_bounded_with_duplicate_doc_ids(spark):
    docs = documents(spark, [(min(i, 20), str(i)) for i in range(500)])
    labels = documents(spark, [(doc_id, 0) for doc_id in range(21)], schema=LABELS)
    assert sample_labelled_texts(docs, labels, ["toxic"], 30).count() == 30


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_drops_only_toxic_rows(spark, model, rows):
    # The insults are synthetic test data.
    docs = with_conflicting_columns(
        documents(spark, [*rows, *[(None, "you idiot")] * len(rows)])
    )
    assert_filtered(drop_toxic(docs, model), docs, rows)


@pytest.mark.parametrize("tables", ["odd_corpus_dir", "empty_corpus_dir"])
def test_predicts_non_toxic_without_positive_examples(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = collect_sorted_rows(
        queries.toxicity_scores(spark, data_dir), "toxic", "p_toxic"
    )
    assert predictions == [(False, 0.0)] * len(
        stored_rows(data_dir, "documents", "doc_id")
    )
