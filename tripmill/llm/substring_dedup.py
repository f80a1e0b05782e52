"""Deduplicate substrings by iterative length doubling, removing passages that occur in an earlier document.

Every window of a document starts as a candidate and is represented by a short *probe*: its minimizer, the
n-gram within it that has the smallest fingerprint. Identical windows select identical probes, and adjacent
windows usually share one, so there are few probes and no duplicate is missed. Each level retains only the
candidates whose probe also occurs in another document, and extends their probes to twice the length.
Iteration stops when no candidates remain, or when the probe covers the whole window and a match confirms
the duplicate. Longer duplicates are runs of such windows.

Each level is one request/response exchange. A *sender* buffers a bounded number of probes, deduplicates
their fingerprints and sends each to its *owner*, the hash bucket responsible for it. The owner responds with
one bit per fingerprint. The texts themselves are not shuffled. Fingerprints are 128 bits, so no collision
between different windows is expected in any corpus.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from tripmill.llm.arrays import (
    hash_pairs,
    hash_strings,
    merge_intervals,
    lengths_to_offsets,
    ranges,
    row_indices,
    run_offsets,
)
from tripmill.llm.pinned import AddressedTable
from tripmill.llm.texts import (
    SPANS_TYPE,
    Words,
    from_bytes,
    slice_batches,
    to_bytes,
    sanitize_text,
)
from tripmill.operators.joins import shuffle_partitions
from tripmill.operators.materialize import checkpoint_with_metrics

SENDER_PROBES = 400_000
OWNER_PROBES = 500_000
TASK_PROBES = 20_000
BYTES_PER_WORD = 5

_MESSAGES = "owner bigint, sender bigint, payload binary"

# The record sent to an owner: both halves of a fingerprint and the smallest id of a document that contains it.
_REPORT = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])

# A *position* packs a row index into the high 32 bits of an integer and a word index into the low 32 bits.
_WORD_MASK = 0xFFFFFFFF


class _Probes(NamedTuple):
    """Probes as parallel arrays. Each represents a run of ``windows`` from word ``start`` of the row at ``address``."""

    high: np.ndarray
    low: np.ndarray
    doc_id: np.ndarray
    address: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def doubling_lengths(window: int) -> list[int]:
    """Return lengths from 1 to ``window``, each at most twice the previous one, e.g. 1, 2, 4, 7, 13, 25, 50."""
    return [*doubling_lengths((window + 1) // 2), window] if window > 1 else [1]


def _compute_probe_starts(
    initial_hashes: np.ndarray,
    window_starts: np.ndarray,
    lengths: Sequence[int],
    window: int,
) -> np.ndarray:
    """Return each window's probe start after extension through ``lengths``. It depends only on the window's words."""
    minimizers = initial_hashes >> 32 << 32 | np.arange(
        len(initial_hashes), dtype=np.uint64
    )
    for prev_len, next_len in pairwise(doubling_lengths(window - lengths[0] + 1)):
        minimizers = np.minimum(
            minimizers[: prev_len - next_len], minimizers[next_len - prev_len :]
        )
    starts = (minimizers[window_starts] & _WORD_MASK).astype(np.int64)
    for prev_len, next_len in pairwise(lengths):
        starts = np.where(
            starts + next_len <= window_starts + window,
            starts,
            np.maximum(starts + prev_len - next_len, window_starts),
        )
    return starts


def _unpack_candidate_runs(
    candidates: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a column of candidates into the row index, first window and window count of each run."""
    data, offsets = to_bytes(candidates.fill_null(b""))
    runs = data.view("<i4").reshape(-1, 2).astype(np.int64)
    return row_indices(offsets // 8), runs[:, 0], runs[:, 1]


def _build_probes(
    batch: pa.RecordBatch, lengths: Sequence[int], window: int
) -> _Probes:
    words = Words.of(batch["text"])
    if len(lengths) == 1:
        rows = np.arange(len(batch))
        run_starts = 0
        window_counts = np.maximum(words.counts - window + 1, 0)
    else:
        rows, run_starts, window_counts = _unpack_candidate_runs(batch["candidates"])
    window_starts = ranges(words.offsets[rows] + run_starts, window_counts)

    fingerprints = initial_hashes = hash_strings(words.values)
    for prev_len, next_len in pairwise(doubling_lengths(lengths[-1])):
        fingerprints = hash_pairs(
            fingerprints[:, : prev_len - next_len],
            fingerprints[:, next_len - prev_len :],
        )
        initial_hashes = fingerprints if next_len == lengths[0] else initial_hashes
    # Select probes by the low half. The high half assigns their owners, so it must stay uniformly distributed.
    probe_starts = _compute_probe_starts(
        initial_hashes[1], window_starts, lengths, window
    )

    probe_run_offsets = run_offsets(
        probe_starts, window_starts - np.arange(len(window_starts))
    )
    first_windows = probe_run_offsets[:-1]
    rows = np.repeat(rows, window_counts)[first_windows]
    doc_id = batch["doc_id"].to_numpy()[rows]
    address = batch["address"].to_numpy()[rows]
    high, low = fingerprints[:, probe_starts[first_windows]]
    return _Probes(
        high,
        low,
        doc_id,
        address,
        window_starts[first_windows] - words.offsets[rows],
        np.diff(probe_run_offsets),
    )


def _group_by_fingerprint(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray, final: bool
) -> tuple[np.ndarray, ...]:
    """Return one report per distinct fingerprint, plus each entry's report index and duplicate flag.

    An entry is a duplicate if another document has its fingerprint. At the ``final`` level, that document
    must have a smaller id.
    """
    order = np.argsort(high)
    group_offsets = run_offsets(high[order], low[order])
    report_indices = np.empty(len(order), np.int64)
    report_indices[order] = row_indices(group_offsets)
    reports = np.empty(len(group_offsets) - 1, _REPORT)
    reports["high"], reports["low"] = (
        high[order[group_offsets[:-1]]],
        low[order[group_offsets[:-1]]],
    )
    reports["doc_id"] = np.minimum.reduceat(doc_id[order], group_offsets[:-1])
    comparison_ids = (
        doc_id
        if final
        else np.maximum.reduceat(doc_id[order], group_offsets[:-1])[report_indices]
    )
    return reports, report_indices, comparison_ids > reports["doc_id"][report_indices]


def _build_probe_requests(
    probe_batches: Sequence[_Probes], owners: int, final: bool
) -> pa.RecordBatch:
    """Build one message of reports per owner, plus a sender state message for decoding the responses.

    The state message has its own negative owner id. For each probe, it stores the gap from the previous
    probe, the window count and the report index, or -1 if the sender already found a duplicate locally.
    """
    probes = _Probes(*map(np.concatenate, zip(*probe_batches)))
    sender_id = int(probes.address[0])
    reports, report_indices, is_duplicate = _group_by_fingerprint(
        probes.high, probes.low, probes.doc_id, final
    )
    owner_ids = (reports["high"] >> 32) * owners >> 32
    messages = [
        (int(owner_ids[start]), reports[start:end].tobytes())
        for start, end in pairwise(run_offsets(owner_ids))
    ]

    positions = (probes.address - sender_id) << 32 | probes.start
    gaps = np.diff(positions - lengths_to_offsets(probes.windows)[:-1], prepend=0)
    probe_metadata = np.concatenate(
        [probes.windows, np.where(is_duplicate, -1, report_indices)]
    )
    messages.append(
        (
            -1 - sender_id,
            gaps.astype("<i8").tobytes() + probe_metadata.astype("<i4").tobytes(),
        )
    )
    return pa.RecordBatch.from_pylist(
        [
            {"owner": owner_id, "sender": sender_id, "payload": payload}
            for owner_id, payload in messages
        ]
    )


def _emit_probe_requests(
    batches: Iterable[pa.RecordBatch], lengths: Sequence[int], window: int, owners: int
) -> Iterator[pa.RecordBatch]:
    probe_batches, num_probes = [], 0
    for batch in slice_batches(batches):
        probe_batches.append(_build_probes(batch, lengths, window))
        num_probes += len(probe_batches[-1].high)
        if num_probes >= SENDER_PROBES:
            yield _build_probe_requests(
                probe_batches, owners, final=lengths[-1] == window
            )
            probe_batches, num_probes = [], 0
    if num_probes:
        yield _build_probe_requests(probe_batches, owners, final=lengths[-1] == window)


def _resolve_probe_requests(messages: pa.Table, final: bool) -> pa.Table:
    """Replace the reports in each message with a bitmap of the duplicates. Sender state passes through unchanged."""
    if messages["owner"][0].as_py() < 0:
        return messages
    data, offsets = to_bytes(messages["payload"].combine_chunks())
    reports = data.view(_REPORT)
    *_, is_duplicate = _group_by_fingerprint(
        reports["high"], reports["low"], reports["doc_id"], final
    )
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(offsets // _REPORT.itemsize)
    ]
    padding_bits = (-np.diff(offsets // _REPORT.itemsize) % 8).tolist()
    responses = [
        bytes([padding]) + bitmap for padding, bitmap in zip(padding_bits, bitmaps)
    ]
    return messages.drop_columns("payload").append_column(
        "payload", pa.array(responses)
    )


def _decode_probe_responses(answers: pa.Table) -> pa.Table:
    """Decode one sender's responses into the runs of remaining candidate windows for each document."""
    sender_state, *bitmaps = answers.sort_by("owner")["payload"].to_pylist()
    gaps = np.frombuffer(sender_state, "<i8", len(sender_state) // 16)
    window_counts, report_indices = np.frombuffer(
        sender_state, "<i4", offset=gaps.nbytes
    ).reshape(2, -1)
    bits = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8))[8 : 8 * len(bitmap) - bitmap[0]]
        for bitmap in bitmaps
    ]
    is_duplicate = np.concatenate([*bits, [True]]).astype(bool)[report_indices]

    positions = (np.cumsum(gaps) + lengths_to_offsets(window_counts)[:-1])[is_duplicate]
    starts, ends = merge_intervals(positions, positions + window_counts[is_duplicate])
    runs = np.column_stack([starts & _WORD_MASK, ends - starts]).astype("<i4")
    row_offsets = run_offsets(starts >> 32)
    return pa.table(
        {
            "address": answers["sender"][0].as_py() + (starts[row_offsets[:-1]] >> 32),
            "candidates": pa.array(
                [runs[start:end].tobytes() for start, end in pairwise(row_offsets)],
                pa.binary(),
            ),
            "windows": np.diff(lengths_to_offsets(ends - starts)[row_offsets]),
        }
    )


def _surviving(
    docs: DataFrame, lengths: Sequence[int], window: int, candidates: float
) -> DataFrame:
    """Filter the candidate windows using probes of length ``lengths[-1]``. ``candidates`` is their estimated count."""
    expected_probes = candidates * 2 / (window - lengths[-1] + 2)
    num_tasks = min(shuffle_partitions(docs), int(expected_probes / TASK_PROBES) + 1)
    num_owners = num_tasks * (int(expected_probes / (num_tasks * OWNER_PROBES)) + 1)
    final = lengths[-1] == window

    # Owners have similar loads, so assign them to tasks round-robin. Hash partitioning would cause skew.
    task_id = pmod(
        when(col("owner") >= 0, col("owner")).otherwise(F.hash("sender")), num_tasks
    ).cast("int")
    return (
        docs.filter("doc_id IS NOT NULL")
        .mapInArrow(
            partial(
                _emit_probe_requests, lengths=lengths, window=window, owners=num_owners
            ),
            _MESSAGES,
        )
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "owner")
        .applyInArrow(
            lambda messages: _resolve_probe_requests(
                messages.drop_columns("task"), final
            ),
            _MESSAGES,
        )
        .groupBy("sender")
        .applyInArrow(
            _decode_probe_responses, "address bigint, candidates binary, windows bigint"
        )
    )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        rows, run_starts, window_counts = _unpack_candidate_runs(batch["candidates"])
        starts, ends = merge_intervals(
            rows << 32 | run_starts,
            rows << 32 | run_starts + window_counts + window - 1,
        )
        rows = starts >> 32
        first_words = starts & _WORD_MASK
        end_words = ends & _WORD_MASK

        byte_starts = words.starts[words.offsets[rows] + first_words]
        next_word_starts = np.append(words.starts, len(words.data))[
            words.offsets[rows] + end_words
        ]
        byte_lengths = (
            np.minimum(next_word_starts, words.data_offsets[rows + 1]) - byte_starts
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        remaining_bytes = np.delete(words.data, ranges(byte_starts, byte_lengths))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": words.spans(rows, first_words, end_words),
                "text": from_bytes(
                    remaining_bytes,
                    words.data_offsets - lengths_to_offsets(byte_lengths)[span_offsets],
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and ``text`` per row.

    A word and its trailing whitespace are removed if it lies within ``window`` consecutive words that also
    occur in a document with a smaller integer id. Windows are matched against the original input, not the
    deduplicated text. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Null text is treated as empty. ``levels`` affects only performance.
    """
    if window < 1 or levels < 1:
        raise ValueError("the window and the number of levels must be positive")
    docs = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    addressed_docs = AddressedTable.of(docs, col("text"), ["doc_id"])
    lengths = doubling_lengths(window)[-levels:]

    candidate_docs_df = addressed_docs.rows.select("address", "row.*")
    num_candidates = addressed_docs.content_bytes / BYTES_PER_WORD
    for level in range(1, len(lengths) + 1):
        matches_df = _surviving(
            candidate_docs_df, lengths[:level], window, num_candidates
        )
        matches_df, metrics = checkpoint_with_metrics(
            matches_df, windows=F.sum("windows")
        )
        annotated_df = addressed_docs.attach(matches_df).select(
            "address", "row.*", "candidates"
        )
        candidate_docs_df = annotated_df.filter("candidates IS NOT NULL")
        num_candidates = metrics["windows"]
        if not num_candidates:
            break
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return annotated_df.mapInArrow(
        partial(_remove_duplicate_spans, window=window), schema
    )
