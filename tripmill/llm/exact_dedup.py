"""Exact text deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sends its sorted, distinct fingerprints, as Golomb-coded deltas, to the owner of each hash range.
2. Each owner responds to every request with a bitmap of the fingerprints that occur more than once.
3. Rows whose bit is unset are known to be unique, at a cost of a few bytes each. Only the remaining
   *duplicate candidates* are shuffled with their texts and compared byte by byte.

To handle skew, large duplicate groups are pre-aggregated per partition before both shuffles and salted in the join.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    shiftright,
    struct,
)

from tripmill.llm.arrays import lengths_to_offsets, run_offsets
from tripmill.llm.golomb import decode, encode
from tripmill.llm.pinned import AddressedTable
from tripmill.operators.joins import salted_join, shuffle_partitions
from tripmill.operators.materialize import checkpoint_rows

# Fingerprint bits beyond the row count's bit length, so about one unique row in 1,000 is a false positive.
SPARE_BITS = 10
OWNER_FINGERPRINTS = 4_000_000
MESSAGE_FINGERPRINTS = 32

Normalizer = Callable[[Column], Column]


def _encode_requests(
    batches: Iterable[pa.RecordBatch], range_width: int
) -> Iterator[pa.RecordBatch]:
    """Encode each run of rows with the same range owner as one request, keyed by the address of its first row."""
    for batch in filter(len, batches):
        fingerprints = batch["fingerprint"].to_numpy()
        offsets = run_offsets(fingerprints)
        distinct, duplicate_counts = fingerprints[offsets[:-1]], np.diff(offsets) - 1
        owners = distinct // range_width
        requests = [
            {
                "owner": owners[start],
                "address": batch["address"][offsets[start]].as_py(),
                "lowest": distinct[start],
                "gaps": encode(np.diff(distinct[start:end], prepend=distinct[start])),
                "copies": encode(duplicate_counts[start:end]),
            }
            for start, end in pairwise(run_offsets(owners))
        ]
        yield pa.RecordBatch.from_pylist(requests)


def _build_responses(messages: pa.Table) -> pa.Table:
    fingerprints = [
        row["lowest"] + np.cumsum(decode(row["gaps"])) for row in messages.to_pylist()
    ]
    _, inverse, counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    is_duplicate = (
        counts[inverse]
        + np.concatenate([decode(data) for data in messages["copies"].to_pylist()])
        > 1
    )
    bounds = pairwise(lengths_to_offsets(list(map(len, fingerprints))))
    bitmaps = [np.packbits(is_duplicate[start:end]).tobytes() for start, end in bounds]
    return messages.select(["address", "copies"]).append_column(
        "bitmap", pa.array(bitmaps)
    )


def _decode_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the response bitmaps into one duplicate-candidate flag per row."""
    for batch in filter(len, batches):
        flags = []
        for response in batch.to_pylist():
            counts = decode(response["copies"]) + 1
            flags.append(
                np.unpackbits(
                    np.frombuffer(response["bitmap"], np.uint8), count=len(counts)
                ).repeat(counts)
            )
        yield pa.record_batch({"suspect": np.concatenate(flags).astype(bool)})


def flag_duplicate_candidates(table: AddressedTable) -> DataFrame:
    """Return the table's rows with a ``suspect`` flag, which is false only if no other row has the same content."""
    n_bits = min(table.count.bit_length() + SPARE_BITS, 62)
    parallelism = min(
        shuffle_partitions(table.source),
        table.count // (table.partitions * MESSAGE_FINGERPRINTS),
    )
    n_owners = max(parallelism, table.count // OWNER_FINGERPRINTS + 1)
    fingerprint = shiftright("digest", 64 - n_bits) + (1 << n_bits - 1)
    requests = table.rows.select(
        "address", fingerprint.alias("fingerprint")
    ).mapInArrow(
        partial(_encode_requests, range_width=math.ceil(2**n_bits / n_owners)),
        "owner bigint, address bigint, lowest bigint, gaps binary, copies binary",
    )
    responses = requests.groupBy("owner").applyInArrow(
        _build_responses, "address bigint, copies binary, bitmap binary"
    )
    return table.zip(
        table.send_home(responses).mapInArrow(_decode_responses, "suspect boolean")
    )


def _normalized_content(text: str, normalize: Normalizer | None) -> Column:
    raw_text = coalesce(col(text).cast("string"), lit(""))
    return (normalize(raw_text) if normalize else raw_text).cast("binary")


def _dedup_order() -> Column:
    return struct("row.doc_id", "address")


def find_duplicates(docs: DataFrame, normalize: Normalizer | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    Texts are compared in full, after applying ``normalize`` if given, and null is treated as empty. Exactly one
    row per duplicate group is kept: the one with the largest ID, with ties broken by row address. Null IDs rank last.
    """
    flagged = flag_duplicate_candidates(
        AddressedTable.of(
            docs.select("doc_id", "text"),
            _normalized_content("text", normalize),
            ["doc_id"],
        )
    )
    flagged = flagged.select(
        "suspect",
        _dedup_order().alias("own"),
        _normalized_content("row.text", normalize).alias("content"),
    )
    candidates = checkpoint_rows(flagged.filter("suspect"))
    groups = candidates.groupBy("content").agg(
        F.max("own").alias("keeper"), count("*").alias("group_size")
    )
    unique_rows = flagged.filter("NOT suspect").withColumns(
        {"keeper": col("own"), "group_size": lit(1)}
    )
    return (
        salted_join(candidates, groups, ["content"])
        .unionByName(unique_rows)
        .select(
            "own.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("own.address") == col("keeper.address")).alias("kept"),
            sha2("content", 256).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None
) -> DataFrame:
    """Deduplicate by text, returning the rows that ``find_duplicates`` marks as ``kept``."""
    flagged = flag_duplicate_candidates(
        AddressedTable.of(docs, _normalized_content("text", normalize), ["doc_id"])
    )
    canonical_row = max_by("row", _dedup_order()).alias("row")
    deduplicated = (
        flagged.filter("suspect")
        .groupBy(_normalized_content("row.text", normalize))
        .agg(canonical_row)
    )
    return (
        flagged.filter("NOT suspect")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
