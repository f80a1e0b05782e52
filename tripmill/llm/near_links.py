"""Task-local comparisons for near-duplicate detection, each over a bounded number of texts."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    run_offsets,
)
from tripmill.llm.hyperminhash import (
    BUCKETS,
    SimilarityConfig,
    compute_registers,
    shingle_sets,
)
from tripmill.llm.texts import slice_batches, to_bytes

SKETCH_SCHEMA = (
    "node bigint, n_shingles bigint, registers binary, buckets array<bigint>"
)
EDGE_SCHEMA = "src bigint, dst bigint"
PROBE_SCHEMA = "node bigint, hosts bigint, visits array<bigint>"
SHINGLE_OWNER_SCHEMA = "shingle bigint, first bigint, last bigint"

EDGES_PER_BATCH = 10_000


class _SketchedText(NamedTuple):
    cell: int
    label: int
    asks: bool
    stays: bool
    shingles: np.ndarray
    registers: np.ndarray


def sketch(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Convert ``node`` and ``text`` rows to ``SKETCH_SCHEMA`` rows. An empty shingle set gets no LSH buckets."""
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes, registers = np.diff(offsets), compute_registers(shingles, offsets)
        band_keys = similarity.band_keys(registers[sizes > 0])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sizes,
                "registers": pa.array([row.tobytes() for row in registers]),
                "buckets": to_list_array(
                    band_keys.ravel(),
                    lengths_to_offsets((sizes > 0) * similarity.bands),
                ),
            }
        )


def shingle_holders(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the min and max ``node`` containing each distinct shingle in a slice, as ``SHINGLE_OWNER_SCHEMA`` rows."""
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        postings = pa.table(
            {
                "shingle": shingles.view(np.int64),
                "node": batch["node"].take(row_indices(offsets)),
            }
        )
        node_bounds = postings.group_by("shingle", use_threads=False).aggregate(
            [("node", "min"), ("node", "max")]
        )
        yield from node_bounds.rename_columns(
            {"node_min": "first", "node_max": "last"}
        ).to_batches()


def _iter_sketched_texts(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[_SketchedText]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        columns = [
            batch[name].to_pylist() for name in ("cell", "label", "asks", "stays")
        ]
        yield from map(
            _SketchedText,
            *columns,
            np.split(shingles, offsets[1:-1]),
            compute_registers(shingles, offsets),
        )


def _find_cell_edges(
    texts: Iterable[_SketchedText], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Find only edges that merge two components, so a near-duplicate cluster costs one exact check per text."""
    indexed_shingles: list[np.ndarray] = []
    registers = np.empty((0, BUCKETS), "<u2")
    sizes = np.empty(0, np.int64)
    components = np.empty(0, np.int64)
    for text in texts:
        component = text.label
        if text.asks and indexed_shingles:
            candidates = np.flatnonzero(
                similarity.plausible(
                    len(text.shingles), text.registers, sizes, registers
                )
            )
            candidates = candidates[components[candidates] != component]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if similarity.confirmed(text.shingles, indexed_shingles[candidate]):
                    component, old_component = sorted(
                        (component, int(components[candidate]))
                    )
                    yield old_component, component
                    components[components == old_component] = component
                    candidates = candidates[components[candidates] != component]
        if text.stays:
            indexed_shingles.append(text.shingles)
            registers = np.vstack([registers, text.registers])
            sizes = np.append(sizes, len(text.shingles))
            components = np.append(components, component)


def link_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges between text labels as ``EDGE_SCHEMA`` rows. The input must be sorted by ``cell``.

    Each probe-side text (``asks``) is compared with the earlier build-side texts (``stays``) in its cell.
    Only the build side is held in memory.
    """
    edges: list[tuple[int, int]] = []
    for _, texts in groupby(
        _iter_sketched_texts(batches, similarity), attrgetter("cell")
    ):
        for edge in _find_cell_edges(texts, similarity):
            edges.append(edge)
            if len(edges) == EDGES_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), ["src", "dst"])
                edges = []
    if edges:
        yield pa.record_batch(list(zip(*edges)), ["src", "dst"])


def plan_visits(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the sketches in each ``tile`` and return ``PROBE_SCHEMA`` rows that cover every candidate pair.

    Each probe-side row (``asks``) is compared with the build-side rows (``stays``) that have a different label.
    For each candidate pair, the text whose label is less frequent in the tile probes the other's ``home`` cell.
    """
    nodes, labels, home_cells, sizes, is_probe, is_build = (
        tiles[name].to_numpy()
        for name in ("node", "label", "home", "n_shingles", "asks", "stays")
    )
    registers = (
        to_bytes(tiles["registers"].combine_chunks())[0]
        .view("<u2")
        .reshape(-1, BUCKETS)
    )
    is_target = np.zeros(len(tiles), bool)
    probes = [set() for _ in nodes]
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        rows = np.arange(start, end)
        counts = Counter(labels[rows].tolist())
        label_ranks = {
            label: i
            for i, label in enumerate(
                sorted(counts, key=lambda label: (counts[label], label))
            )
        }
        ranks = np.array([label_ranks[label] for label in labels[rows].tolist()])
        for row in rows[is_probe[rows]]:
            others = rows[is_build[rows] & (labels[rows] != labels[row])]
            candidates = others[
                similarity.plausible(
                    sizes[row], registers[row], sizes[others], registers[others]
                )
            ]
            is_more_frequent = ranks[candidates - start] > ranks[row - start]
            is_target[candidates[is_more_frequent]] = True
            probes[row].update(home_cells[candidates[is_more_frequent]].tolist())
            for candidate in candidates[~is_more_frequent]:
                is_target[row] = True
                probes[candidate].add(int(home_cells[row]))
    plan = {
        "node": nodes,
        "hosts": pa.array(home_cells, mask=~is_target),
        "visits": pa.array(probes, pa.list_(pa.int64())),
    }
    return pa.table(plan).filter(is_target | np.fromiter(map(bool, probes), bool))
