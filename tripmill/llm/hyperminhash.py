"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is assigned to a bucket by its hash. Each bucket stores its minimum hash as a 16-bit register:
the number of leading zeros and the ten bits after the first set bit. Empty buckets are stored as 0.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    run_start_mask,
    hash_pairs,
    hash_strings,
    lengths_to_offsets,
    ranges,
    row_indices,
)
from tripmill.llm.texts import Words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# For a pair exactly at the similarity threshold: the probability that it shares no LSH band, and how many
# standard deviations its Jaccard estimate may fall below the threshold.
FALSE_NEGATIVE_RATE = 1e-8
ESTIMATE_DEVIATIONS = 6


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces a single shingle, and one with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.values)[0]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = word_hashes[starts]
    for step in range(1, shingle_words):
        extended_hashes = hash_pairs(
            hashes, word_hashes.take(starts + step, mode="clip")
        )
        hashes = np.where(starts + step < ends, extended_hashes, hashes)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(run_start_mask(row_indices(offsets), hashes))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted shingle set."""
    rows = row_indices(offsets)
    buckets = shingles >> 64 - BUCKET_BITS
    min_indices = np.flatnonzero(run_start_mask(rows, buckets))
    scaled_hashes = (shingles[min_indices] << BUCKET_BITS >> 11 | 1) / 2.0**53
    fraction, exponent = np.frexp(scaled_hashes)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), "<u2")
    registers[rows[min_indices], buckets[min_indices]] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def estimate_jaccard(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty sketch to each candidate, correcting for register collisions.

    Two different minima with the same leading-zero count share a mantissa with probability 1/1,024, so the
    number of registers that differ only in their mantissa gives the expected number of collisions to subtract.
    """
    diff_bits = candidates ^ query
    n_occupied = np.count_nonzero(candidates | query, axis=1)
    n_mismatches = np.count_nonzero(diff_bits, axis=1)
    n_mantissa_mismatches = n_mismatches - np.count_nonzero(
        diff_bits >> MANTISSA_BITS, axis=1
    )
    return (
        n_occupied - n_mismatches - n_mantissa_mismatches / ((1 << MANTISSA_BITS) - 1)
    ) / n_occupied


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence (Shrivastava, 2017)."""
    bucket_ids = np.arange(BUCKETS, dtype=np.uint64)
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in hash_pairs(bucket_ids[:, None], bucket_ids).argsort().T:
        if not len(rows):
            break
        densified[rows, buckets] = values = registers[rows, probes[buckets]]
        rows = rows[values == 0]
        buckets = buckets[values == 0]
    return densified


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection."""

    shingle_words: int
    percent: int
    bands: int
    band_registers: int

    @classmethod
    def of(cls, shingle_words: int, percent: int) -> Self:
        """Choose the largest band size for which enough bands fit in a sketch to meet ``FALSE_NEGATIVE_RATE``."""
        if shingle_words < 1 or not 10 <= percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be from 10 to 100 percent"
            )
        for band_size in range(BUCKETS, 0, -1):
            for n_bands in range(1, BUCKETS // band_size + 1):
                if (1 - (percent / 100) ** band_size) ** n_bands <= FALSE_NEGATIVE_RATE:
                    return cls(shingle_words, percent, n_bands, band_size)
        raise AssertionError("bands of one register always suffice")

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Compute each sketch's LSH keys by hashing the index and registers of every band."""
        densified = _densify(registers).astype(np.uint64)
        keys = np.arange(self.bands, dtype=np.uint64)
        for start in range(0, self.bands * self.band_registers, self.bands):
            keys = hash_pairs(keys, densified[:, start : start + self.bands])
        return keys.view(np.int64)

    def plausible(
        self,
        size: int,
        registers: np.ndarray,
        sizes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that may be near-duplicates, based on set size and estimated similarity."""
        threshold = self.percent / 100
        tolerance = ESTIMATE_DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / BUCKETS
        )
        passes_size_filter = 100 * np.minimum(size, sizes) >= self.percent * np.maximum(
            size, sizes
        )
        return passes_size_filter & (
            estimate_jaccard(registers, candidates) >= threshold - tolerance
        )

    def confirmed(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two full, sorted shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )
