"""Read a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

from sentencepiece import SentencePieceProcessor

# The marker that represents a space in pieces.
SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNIGRAM, _BPE = 1, 2


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
        if message[position - 1] < 0x80:
            return value, position


def _fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """Yield the field number and value (integer or bytes) of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        value, position = (
            ({1: 8, 5: 4}[wire_type], position)
            if wire_type % 2
            else _read_varint(message, position)
        )
        if wire_type:
            value, position = message[position : position + value], position + value
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: the ``ids`` and ``scores`` of normal pieces, and the ``surfaces`` all ids decode to.

    ``normalizer`` is used only for character normalization, which the model file stores in precompiled form.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool
    trims_spaces: bool
    normalizer: SentencePieceProcessor

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a unigram or BPE model. Reject models with user-defined pieces or pieces that may span words."""
        proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        fields = list(_fields(proto))
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field, value in fields
            if field == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for field, value in fields if field == spec_field)
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = processor.id_to_piece(list(range(len(piece_types))))
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        if (
            trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_WHITESPACE_AS_SUFFIX)
            or not normalizer_spec.get(_ESCAPE_WHITESPACES, True)
            or {_USER_DEFINED, _UNUSED} & set(piece_types)
            or any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ids)
        ):
            raise ValueError(f"{path} cannot be encoded word by word")

        def decode_piece(piece_id: int) -> bytes:
            if piece_types[piece_id] == _BYTE:
                return bytes.fromhex(pieces[piece_id][3:-1])
            return (
                pieces[piece_id].replace(SPACE_MARKER, " ")
                if piece_types[piece_id] == _NORMAL
                else processor.decode(piece_id)
            ).encode()

        surfaces = list(map(decode_piece, range(len(piece_types))))
        return cls(
            ids=ids,
            scores={
                piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
            },
            surfaces=surfaces,
            byte_ids=sorted(
                (i for i, piece_type in enumerate(piece_types) if piece_type == _BYTE),
                key=surfaces.__getitem__,
            ),
            unknown_id=processor.unk_id(),
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            adds_prefix=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_WHITESPACES, True)),
            normalizer=processor,
        )
