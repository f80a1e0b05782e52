"""Encode texts as SentencePiece ids using shared-prefix Viterbi, and decode ids back to text.

The distinct words in a slice of texts, including their space markers, are sorted, which is equivalent to a
depth-first traversal of their trie. The Viterbi forward pass depends only on the prefix, so a stack holds one
state per character and each word computes only the states beyond the prefix it shares with the previous word.

In a unigram model, a piece's score is its log probability. BPE scores are merge ranks, and summing them
would give a different segmentation than merging does. However, a sequence is the BPE encoding if and only if
merging leaves every adjacent pair unchanged (Berglund and van der Merwe, 2023). A BPE transition therefore
scores 0 for such a pair and negative infinity otherwise, and Viterbi finds the only remaining path.

Encoding and decoding each take a single scan, with no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tripmill.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    row_indices,
)
from tripmill.llm.piece_model import SPACE_MARKER, PieceModel
from tripmill.llm.texts import (
    as_strings,
    from_bytes,
    map_texts,
    slice_by_size,
    to_bytes,
)

# Larger slices share more words and prefixes.
SLICE_BYTES = 6 << 20
MAX_CACHED_PAIRS = 400_000

# In a unigram model, an unknown character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _split_on_space_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of space markers. Return the words and per-text offsets."""
    data, offsets = to_bytes(texts)
    first, second, third = SPACE_MARKER.encode()
    marker_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[marker_starts] = True
    boundaries[marker_starts + 3] = False
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class _Codec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.unknown_score = min(model.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.transitions: dict[tuple[str, str], float] = {}

    @cached_property
    def endings(self) -> dict[str, tuple[str, ...]]:
        """Map each piece prefix to the pieces it ends with, longest first, followed by its last character."""
        pieces = {piece: piece for piece in self.model.ids}
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        suffixes_by_prefix = {
            prefix: (
                *(
                    pieces[prefix[i:]]
                    for i in range(len(prefix) - 1)
                    if prefix[i:] in pieces
                ),
                prefix[-1],
            )
            for prefix in prefixes
        }
        return suffixes_by_prefix | {"": ()}

    @cached_property
    def surfaces(self) -> pa.Array:
        return pa.array(self.model.surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _split_on_space_markers(
            pa.array(
                map(self.model.normalizer.normalize, as_strings(texts)), pa.string()
            )
        )
        word_dict = words.dictionary_encode()
        order = pc.sort_indices(word_dict.dictionary).to_numpy()
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        ids_by_word = self._walk_trie(
            as_strings(word_dict.dictionary.take(order))
        ).take(ranks[word_dict.indices.to_numpy()])
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[offsets]
        if not self.model.byte_ids:
            keep_indices = np.flatnonzero(
                (ids != self.model.unknown_id)
                | run_start_mask(ids, row_indices(offsets))
            )
            ids = ids[keep_indices]
            offsets = np.searchsorted(keep_indices, offsets)
        return to_list_array(ids, offsets)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        sequences = sequences.fill_null([])
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.model.unknown_id
        )
        offsets = sequences.offsets.to_numpy() - sequences.offsets[0].as_py()
        joined = as_strings(
            pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        )
        texts = []
        for data, (start, end) in zip(joined, pairwise(offsets)):
            data = data[self._added_spaces(ids[start:end]) :]
            try:
                texts.append(data.decode())
            except UnicodeDecodeError:
                texts.append(
                    _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
                )
        return pa.array(texts, pa.string())

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _walk_trie(self, words: Sequence[str]) -> pa.ListArray:
        """Return the piece ids of each word. ``words`` must be sorted.

        Each Viterbi state holds the longest suffix that is also a piece prefix, the last piece on the best
        path, and that path's score.
        """
        endings = self.endings
        transitions = self.transitions
        vocab = self.model.ids
        states, prev_word = [("", "", 0.0)], ""
        reversed_ids, offsets = [], [0]
        for word in reversed(words):
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :]
            for char in word[prefix_len:]:
                suffix = states[-1][0] + char
                while suffix not in endings:
                    suffix = suffix[1:]
                best_piece, best_score = char, -math.inf
                for piece in endings[suffix] or (char,):
                    _, prev_piece, score = states[-len(piece)]
                    cached_score = transitions.get((prev_piece, piece))
                    score += (
                        self._transition(prev_piece, piece)
                        if cached_score is None
                        else cached_score
                    )
                    if score > best_score:
                        best_piece, best_score = piece, score
                        if self.model.is_bpe:
                            break
                states.append((suffix, best_piece, best_score))

            end, prev_word = len(word), word
            while end:
                piece = states[end][1]
                end -= len(piece)
                if piece in vocab:
                    reversed_ids.append(vocab[piece])
                else:
                    reversed_ids += reversed(self._fallback(piece))
            offsets.append(len(reversed_ids))
        return to_list_array(
            np.array(reversed_ids, np.int32)[::-1],
            len(reversed_ids) - np.array(offsets)[::-1],
        )

    def _transition(self, prev_piece: str, piece: str) -> float:
        if len(self.transitions) >= MAX_CACHED_PAIRS:
            self.transitions.clear()
        if self.model.is_bpe:
            score = 0.0 if self._survive_merging(prev_piece, piece) else -math.inf
        else:
            score = self.model.scores.get(piece, self.unknown_score)
        self.transitions[prev_piece, piece] = score
        return score

    def _survive_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE re-encodes the pair as the same pieces, merging the best, leftmost pair first."""
        get_score = self.model.scores.get
        symbols = list(prev_piece + piece)
        scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del scores[merge_index]
            if merge_index:
                scores[merge_index - 1] = get_score(
                    symbols[merge_index - 1] + symbols[merge_index], -math.inf
                )
            if merge_index < len(scores):
                scores[merge_index] = get_score(
                    symbols[merge_index] + symbols[merge_index + 1], -math.inf
                )
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _fallback(self, char: str) -> list[int]:
        byte_ids = self.model.byte_ids
        return (
            [byte_ids[byte] for byte in char.encode()]
            if byte_ids
            else [self.model.unknown_id]
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from normalization rather than from the original text."""
        model, n_added = self.model, 0
        for piece_id in ids if model.adds_prefix or model.trims_spaces else ():
            surface = model.surfaces[piece_id]
            has_marker = (
                surface.startswith(b" ")
                and piece_id != model.unknown_id
                and piece_id not in model.byte_ids
            )
            n_added += has_marker
            if surface and not (has_marker and surface == b" " and model.trims_spaces):
                break
        return n_added


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the piece ``ids`` of each row, without BOS or EOS tokens. Null or empty text has no ids."""
    return docs.select(
        "doc_id",
        map_texts(_Codec(model).encode, "text", "array<int>", SLICE_BYTES).alias("ids"),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``. A null or empty list gives an empty string.

    Control pieces are dropped, null and invalid ids decode as the unknown piece, and invalid UTF-8 bytes
    become U+FFFD.
    """
    codec = _Codec(model)

    def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for row_slice in slice_by_size(pc.list_value_length(sequences)):
                yield codec.decode(sequences[row_slice])

    return encoded.select(
        "doc_id", arrow_udf(decode_slices, "string")("ids").alias("text")
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Round-trip each text in one pass, returning the columns of ``encode`` plus ``decoded`` and ``lossless``."""
    round_trip = map_texts(
        _Codec(model).encode_and_decode,
        "text",
        "ids array<int>, decoded string",
        SLICE_BYTES,
    )
    encoded = docs.select("doc_id", "text", round_trip.alias("both"))
    lossless = col("both.decoded") == coalesce(col("text").cast("string"), lit(""))
    return encoded.select("doc_id", "both.*", lossless.alias("lossless"))
