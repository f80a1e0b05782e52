"""Count byte-level BPE tokens with vectorized, rank-ordered merges.

The distinct pre-tokens in a slice of texts form one ragged array of symbols. Each pass applies the
lowest-ranked merge of every sequence at once. A sequence with no applicable merge is finished, and
its remaining symbols are its tokens. The job is a single scan with no shuffle.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tripmill.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    row_sums,
    run_offsets,
)
from tripmill.llm.texts import as_strings, map_texts, to_bytes, sanitize_text

# The pattern that byte-level tokenizers use to split a text into pre-tokens.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No pre-token crosses the start of a whitespace run, so a long text can safely be split into passages there.
_PASSAGE_END_PATTERN = regex.compile(r"(?<=\S)(?=\s)|\Z")
PASSAGE_CHARS = 1 << 18

_NO_MERGE = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: printable bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _find_unsupported_characters() -> str:
    """Return the letters and digits that are too new for ``tokenizers``, as character class ranges.

    ``tokenizers`` and ``regex`` each bundle their own Unicode tables, and ``tokenizers`` splits these
    characters like punctuation.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    alphanumerics = regex.sub(
        r"[^\p{L}\p{N}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    runs = [alphanumerics[start:end] for _, (start, end) in pre_tokenize(alphanumerics)]
    unsupported_chars = "".join(
        run for run in runs if len(pre_tokenize(f"!{run[0]}")) == 1
    )
    range_keys = np.fromiter(map(ord, unsupported_chars), np.int64) - np.arange(
        len(unsupported_chars)
    )
    return "".join(
        f"{unsupported_chars[start]}-{unsupported_chars[end - 1]}"
        for start, end in pairwise(run_offsets(range_keys))
    )


def _select_pre_token_patterns(
    texts: pa.Array, unsupported_chars: str
) -> list["regex.Pattern"]:
    """Select each text's pattern. The few with ``unsupported_chars`` get a slower one that treats them as punctuation."""
    if not unsupported_chars:
        return [PRE_TOKEN_PATTERN] * len(texts)
    fallback_pattern = regex.compile(
        regex.sub(
            r"\\p\{[LN]\}",
            rf"[\g<0>--[{unsupported_chars}]]",
            PRE_TOKEN_PATTERN.pattern,
        ),
        regex.VERSION1,
    )
    fallback_mask = pc.match_substring_regex(texts, f"[{unsupported_chars}]").to_numpy(
        zero_copy_only=False
    )
    return [
        fallback_pattern if needs_fallback else PRE_TOKEN_PATTERN
        for needs_fallback in fallback_mask
    ]


def _split_passages(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PASSAGE_CHARS:
        end = _PASSAGE_END_PATTERN.search(text, start + PASSAGE_CHARS).start()
        yield text[start:end]
        start = end
    yield text[start:]


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer's merge table: sorted token id ``pairs``, their ``ranks``, and the token id each rank ``produces``."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    produces: np.ndarray
    bridged: np.ndarray
    added_token_pattern: str
    unknown_characters: str

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a ``tokenizers`` JSON file. Reject anything but plain byte-level BPE, since it would be miscounted."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        mergeable_byte_pairs = np.zeros((256, 256), bool)
        for left, right in merges:
            mergeable_byte_pairs[symbol_to_byte[left[-1]], symbol_to_byte[right[0]]] = (
                True
            )
        pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges])
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            byte_ids=np.array([vocab[symbol] for symbol in symbol_to_byte], np.int32),
            pairs=np.sort(pairs),
            ranks=np.argsort(pairs).astype(np.int32),
            produces=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            bridged=mergeable_byte_pairs,
            added_token_pattern="|".join(map(regex.escape, added_tokens)),
            unknown_characters=_find_unsupported_characters(),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_token_counts, added_token_counts = [], []
        for text, pattern in zip(
            as_strings(texts),
            _select_pre_token_patterns(texts, self.unknown_characters),
            strict=True,
        ):
            segments = (
                regex.split(self.added_token_pattern, text)
                if self.added_token_pattern
                else [text]
            )
            passages = chain.from_iterable(map(_split_passages, segments))
            pre_token_counts.append(
                Counter(chain.from_iterable(map(pattern.findall, passages)))
            )
            added_token_counts.append(len(segments) - 1)
        encoded = pa.array(
            list(chain.from_iterable(pre_token_counts)), pa.large_string()
        ).dictionary_encode()
        frequencies = np.fromiter(
            chain.from_iterable(map(Counter.values, pre_token_counts)), np.int64
        )
        token_counts = (
            self._count_pre_tokens(encoded.dictionary)[encoded.indices.to_numpy()]
            * frequencies
        )
        return pa.array(
            row_sums(token_counts, lengths_to_offsets(list(map(len, pre_token_counts))))
            + added_token_counts
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(pre_tokens)
        # Split between bytes that no merge can join. This preserves the counts and keeps sequences short for very long words.
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~self.bridged[data[:-1], data[1:]]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return row_sums(
            self._surviving_symbols(self.byte_ids[data], boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def _surviving_symbols(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Apply all merges and return the token count of each sequence. Sequences must be non-empty.

        ``ranks[i]`` is the rank of merging symbol ``i`` with the next symbol.
        """
        symbol_counts = np.diff(offsets)
        active_sequences = np.arange(len(symbol_counts))
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(active_sequences):
            ranks[offsets[1:] - 1] = _NO_MERGE
            sequence_ids = row_indices(offsets)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            keep_mask = has_merge[sequence_ids]
            merge_indices = np.flatnonzero(
                keep_mask & (ranks == min_ranks[sequence_ids])
            )

            # Where pairs overlap, as in "aaa", merge every other one, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(
                    run_start_mask(merge_indices - np.arange(len(merge_indices))),
                    merge_indices,
                    0,
                )
            )
            merge_indices = merge_indices[(merge_indices - run_start) % 2 == 0]

            symbols[merge_indices] = self.produces[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_indices] = True
            symbol_counts[active_sequences] -= np.bincount(
                sequence_ids[merge_indices], minlength=len(active_sequences)
            )

            keep_indices = np.flatnonzero(keep_mask)
            active_sequences = active_sequences[has_merge]
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_merged = is_merged[keep_indices]
            offsets = lengths_to_offsets(symbol_counts[active_sequences])
            stale_indices = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale_indices] = self._rank_of(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return symbol_counts

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        pair_indices = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        return np.where(
            self.pairs[pair_indices] == pairs, self.ranks[pair_indices], _NO_MERGE
        )[encoded.indices.to_numpy()]


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicate rows and null ids.

    Null text is treated as empty, with zero bytes and tokens. No special tokens are inserted and nothing
    is truncated. A special token that appears literally in a text counts as one token.
    """
    return docs.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        map_texts(tokenizer.count, "text", "bigint").alias("n_tokens"),
    )
