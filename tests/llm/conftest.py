import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    random_text,
    write_tables,
)


def edge_case_tables():
    """Build synthetic tables with nulls in every standard column, duplicate rows and conflicting column names."""
    extra_columns = {name: f"own {name}" for name in CONFLICTING_COLUMN_NAMES}
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", None)[i % 2],
            "source": None,
            "n_chars": None,
        }
        | extra_columns
        for i, (doc_id, text) in enumerate(
            [
                *EDGE_CASE_ROWS,
                (20, random_text(75, seed=4).upper()),
                (21, random_text(90, seed=5)),
            ]
        )
    ]
    items = [
        *[(1, random_text(12, seed=5))] * 2,
        (10, "ONE!"),
        (None, random_text(11, seed=6)),
        (3, None),
        (4, "?"),
    ]
    labels = [
        (4, 1, 0),
        (4, None, 0),
        (2, 0, 0),
        (None, 1, 1),
        (3, 1, None),
        (999, 1, 1),
    ]
    return {
        "documents": pa.Table.from_pylist(docs),
        "benchmark": pa.Table.from_pylist(
            [
                {"item_id": item_id, "text": text} | extra_columns
                for item_id, text in items
            ]
        ),
        "labels": pa.Table.from_pylist(
            [dict(zip(("doc_id", "quality", "toxic"), row)) for row in labels]
        ),
    }


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("no_corpus"),
        **{name: table[:0] for name, table in edge_case_tables().items()},
    )


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
