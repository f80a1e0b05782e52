"""Helpers for Arrow text batches within a task: size-bounded slicing, byte conversion and word splitting."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tripmill.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_offsets,
)

SLICE_BYTES = 1 << 20
ROW_BYTES = 256

# Two word definitions: a run of anything but ASCII whitespace, and a run of a-z, 0-9 and non-ASCII characters.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Text spans as word and code point offsets. Both are zero-based with an exclusive end.
SPANS_TYPE = (
    "array<struct<first_word:bigint,end_word:bigint,first_char:bigint,end_char:bigint>>"
)


def sanitize_text(text: Column | str) -> Column:
    """Make a text column safe to pass to Python: null becomes empty, and malformed UTF-8 becomes U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows of the given sizes into slices that exceed ``limit`` by at most one row."""
    cumulative_bytes = np.cumsum(sizes.fill_null(0).to_numpy() + ROW_BYTES)
    return starmap(slice, pairwise(run_offsets(cumulative_bytes // limit).tolist()))


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise retain the peak allocation."""
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that each hold a bounded amount of text."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column])):
            yield batch[row_slice]
    _release_memory()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the sanitized text in an Arrow UDF. No other column is sent to Python."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[row_slice])
        _release_memory()

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and re-evaluate it.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null texts to a ragged array of UTF-8 bytes, returned as data and offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Convert a ragged array of UTF-8 bytes to an Arrow string array."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as a ragged array, with each word's byte offsets into the texts' ``data``."""

    values: pa.StringArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    data_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_pattern: str = WHITESPACE_WORD_PATTERN) -> Self:
        """Split texts into words. ``word_pattern`` must repeat one class that includes all non-ASCII characters."""
        word_byte_table = bytes(
            bool(re.match(word_pattern, chr(byte))) for byte in range(256)
        )
        data, data_offsets = to_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[data_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = from_bytes(data[in_word], lengths_to_offsets(ends - starts))
        return cls(
            values,
            np.searchsorted(starts, data_offsets),
            starts,
            ends,
            data,
            data_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spans(
        self, rows: np.ndarray, first_words: np.ndarray, end_words: np.ndarray
    ) -> pa.ListArray:
        """Convert word ranges, which must be sorted by ``rows``, to a ``SPANS_TYPE`` column."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(self.data_offsets[rows])
        spans = to_struct_array(
            first_word=first_words,
            end_word=end_words,
            first_char=to_char_offsets(self.starts[self.offsets[rows] + first_words])
            - text_starts,
            end_char=to_char_offsets(self.ends[self.offsets[rows] + end_words - 1])
            - text_starts,
        )
        return to_list_array(spans, np.searchsorted(rows, np.arange(len(self.offsets))))
