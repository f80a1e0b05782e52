import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan
from tripmill.llm import queries
from tripmill.llm.tables import BYTE_BPE_FILE, tokenizer_path
from tripmill.llm.token_counts import ByteBpe, count_tokens

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "aa",
        "he",
        "'s",
        "'LL",
        "0",
        "=",
        "é",
        "<|endoftext|>",
        "<|",
    ]
)
CHARACTERS = st.characters(exclude_categories=["Cs"])


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe.load(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_count():
    reference = Tokenizer.from_file(str(tokenizer_path(BYTE_BPE_FILE)))
    return lambda text: len(reference.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | CHARACTERS, max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_huggingface_on_arbitrary_text(tokenizer, library_count, texts):
    assert tokenizer.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_match_huggingface_on_all_unicode_planes_with_letters(
    tokenizer, library_count
):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    assert tokenizer.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_counts_are_exact_for_very_long_pre_tokens(tokenizer, library_count):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=400_000))
    texts = ["a" * 300_001, letters, "-" * 100_003, " " * 300_000 + "x\n\n y" * 50_000]
    assert tokenizer.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_query_counts_tokens_in_all_sample_documents(spark, sample_dir, library_count):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in rows
    ]
    result = queries.token_counts(spark, sample_dir)

    assert_rows(result, [(*row, row[2] > 1024) for row in expected_counts])
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_in_edge_case_rows(spark, tokenizer, library_count, rows):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(with_conflicting_columns(documents(spark, rows)), tokenizer),
        expected,
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(tokenizer_path("word_bpe_49k.json"))
