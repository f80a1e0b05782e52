import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan
from tripmill.llm import queries
from tripmill.llm.piece_model import PieceModel
from tripmill.llm.sentence_pieces import _Codec, decode, encode
from tripmill.llm.tables import SENTENCE_PIECE_FILE, tokenizer_path

FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 7,
        "\n",
        "a",
        "aa",
        "the",
        "ing",
        "▁",
        "0",
        "-",
        "é",
        "<s>",
        "<0x41>",
        "😀",
    ]
)


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_varint, 0]) + payload


def write_unigram_model(path, scores):
    """Write a unigram model from (piece, score) pairs, with default normalization and no byte fallback."""
    unk_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + bytes([3 << 3, 2])
    )
    pieces = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<Bf", 2 << 3 | 5, score),
        )
        for piece, score in scores
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path.write_bytes(unk_piece + b"".join(pieces) + normalizer.serialized_model_proto())
    return path


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def codec(model):
    return _Codec(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(SENTENCE_PIECE_FILE)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))

    assert ids.to_pylist() == list(map(library.encode, texts))
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(0)
    candidate_ids = [0, *range(3, 400), *[library.piece_to_id("▁")] * 40]
    sequences = [
        [1] * rng.randrange(2) + rng.choices(candidate_ids, k=rng.randrange(1, 6))
        for _ in range(3_000)
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == list(
        map(library.decode, sequences)
    )


def test_unigram_model_matches_sentencepiece(tmp_path):
    rng = random.Random(0)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randrange(1, 5)))
        for _ in range(80)
    }
    scores = [
        (piece, -rng.randrange(64, 640) / 64) for piece in sorted(pieces | set("▁abc"))
    ]
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    codec = _Codec(PieceModel.load(path))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aaabbbcc  \nxyａ", k=rng.randrange(30)))
        for _ in range(1_000)
    ]
    ids = list(map(reference.encode, texts))

    assert codec.encode(pa.array(texts)).to_pylist() == ids
    assert codec.decode(pa.array(ids)).to_pylist() == [
        reference.decode(row) if row else "" for row in ids
    ]


def test_rejects_model_with_multiword_pieces(tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        PieceModel.load(
            write_unigram_model(tmp_path / "phrases.model", [("▁a▁b", -1.0)])
        )


def test_query_round_trips_sample_documents_without_shuffle(spark, sample_dir, library):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.piece_ids(spark, sample_dir)

    assert_rows(
        result,
        [
            (doc_id, ids := library.encode(text), text, True, len(ids))
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (10, "ab" * 100_000)], []], ids=["odd", "empty"]
)
def test_edge_case_rows_round_trip(spark, model, library, rows):
    encoded = encode(with_conflicting_columns(documents(spark, rows)), model)

    assert_rows(
        encoded, [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    )
    assert_rows(
        decode(encoded, model),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decode_handles_null_and_invalid_ids(spark, model, library):
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
    encoded = documents(
        spark, [(1, None), (2, []), (3, [None, -1, 10**6]), (4, [1, 2])], 1, schema
    )
    assert_rows(
        decode(encoded, model),
        [(1, ""), (2, ""), (3, library.decode([0, 0, 0])), (4, "")],
    )
