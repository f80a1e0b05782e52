"""Identify languages with a nearest-centroid classifier that uses several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language has
a few centroids, fitted by spherical k-means, so that its different scripts, styles and text lengths are not
averaged together. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if it scores much lower than that language's training texts of similar length.

Document frequencies and rejection thresholds use all labelled texts. Only the centroids are fitted on a
bounded sample, one task per language. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev, when

from tripmill.llm.arrays import to_struct_array, row_indices, run_offsets
from tripmill.llm.sampling import sample_per_class
from tripmill.llm.texts import as_strings, map_texts, slice_batches, sanitize_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

# With four centroids per language, this caps the model size at 256 MB.
MAX_LANGUAGES = 256
KMEANS_ITERATIONS = 10

# The rejection threshold is this many standard deviations below the mean score of a length band with enough texts.
REJECTION_DEVIATIONS = 4
MIN_BAND_TEXTS = 10
LENGTH_BANDS = FEATURE_BITS + 2

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercased code points, with one space around each word, and each code point's row index."""
    padded = [f" {text} " for text in as_strings(pc.utf8_lower(texts))]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(codes))
    is_word_char = pc.match_substring_regex(
        pa.array(map(chr, alphabet)), r"[\pL\pM]"
    ).to_numpy(zero_copy_only=False)
    lookup = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    lookup[alphabet[is_word_char]] = alphabet[is_word_char]
    codes = lookup.take(codes)
    rows = np.repeat(np.arange(len(padded), dtype=np.uint32), list(map(len, padded)))
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (
        (codes[1:] != _SPACE) | (codes[:-1] != _SPACE) | (rows[1:] != rows[:-1])
    )
    return codes[keep_mask], rows[keep_mask]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ragged array of each text's distinct features and their counts. Requires fewer than 2**16 rows."""
    codes, rows = _normalize_code_points(texts)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(codes))):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + codes[offset:]) * _HASH_MULTIPLIER
        is_valid = rows[offset:] == rows[: len(hashes)] if offset else codes != _SPACE
        keys.append(
            (rows[offset:] << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    distinct = keys[runs[:-1]].astype(np.int64)
    return (
        distinct & FEATURES - 1,
        np.diff(runs),
        np.searchsorted(distinct, np.arange(len(texts) + 1) << FEATURE_BITS),
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list[SparseVector]:
    """Return each text's sparse, L2-normalized TF-IDF vector. Sublinear TF keeps repeated words from dominating."""
    features, counts, offsets = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    rows = row_indices(offsets)
    weights /= np.sqrt(np.bincount(rows, weights * weights), dtype=np.float32)[rows]
    return [
        (features[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]


def _cosine_similarities(
    vectors: Sequence[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _centroid(vectors: Iterable[SparseVector]) -> np.ndarray:
    total = np.zeros(FEATURES, np.float32)
    for features, weights in vectors:
        total[features] += weights
    return total / np.linalg.norm(total)


def _cluster(sample: pa.Table, idf: np.ndarray, clusters: int) -> pa.Table:
    """Run spherical k-means on one language's texts, initializing the clusters from texts of similar length."""
    batches = slice_batches(sample.sort_by("text").to_batches())
    vectors = sorted(
        (vector for batch in batches for vector in _tfidf_vectors(batch["text"], idf)),
        key=lambda v: len(v[0]),
    )
    assignments = np.arange(len(vectors)) * clusters // len(vectors)
    for _ in range(KMEANS_ITERATIONS):
        members = [
            np.flatnonzero(assignments == cluster) for cluster in np.unique(assignments)
        ]
        centroids = [_centroid(vectors[i] for i in indices) for indices in members]
        assignments, previous = (
            _cosine_similarities(vectors, np.column_stack(centroids)).argmax(axis=1),
            assignments,
        )
        if np.array_equal(assignments, previous):
            break
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "centroids": [np.concatenate(centroids).astype("<f4").tobytes()],
        }
    )


def _document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency within a partition. An extra feature holds the document count."""
    counts = np.zeros(FEATURES + 1, np.int64)
    for batch in slice_batches(batches):
        counts += np.append(
            np.bincount(_count_ngrams(batch["text"])[0], minlength=FEATURES), len(batch)
        )
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
    )


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    Each entry of ``languages`` has a column in ``centroids`` and a row in ``limits``, which holds its
    rejection threshold for each length band.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return each text's nearest language, cosine similarity, length band and rejection flag."""
        vectors = _tfidf_vectors(texts, self.idf)
        similarities = _cosine_similarities(vectors, self.centroids)
        nearest = similarities.argmax(axis=1)
        bands = np.array([len(features).bit_length() for features, _ in vectors])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = similarities.max(axis=1).clip(0, 1).astype(np.float64) * has_letter
        return to_struct_array(
            nearest_lang=pc.if_else(
                has_letter, pa.array(self.languages).take(nearest), UNDETERMINED
            ),
            score=scores,
            band=bands,
            rejected=scores <= self.limits[nearest, bands],
        )


def _predict_language(model: LanguageModel) -> Column:
    result_type = "nearest_lang string, score double, band bigint, rejected boolean"
    return map_texts(model.classify, "text", result_type).alias("found")


def _compute_idf(texts: DataFrame) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        _document_frequencies, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freq = np.ones(FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(doc_freq[-1] / doc_freq[:-1])).astype(np.float32)


def _rejection_thresholds(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute thresholds per language and length band. A band with too few texts falls back to the next shorter one."""
    scored = (
        texts.select("lang", _predict_language(model))
        .select("lang", "found.*")
        .filter("lang = nearest_lang")
    )
    threshold_expr = (
        F.round(avg("score") - REJECTION_DEVIATIONS * stddev("score"), 6) - 1e-5
    )
    band_stats = scored.groupBy("lang", "band").agg(
        threshold_expr, count("*").alias("texts")
    )
    thresholds = np.zeros_like(model.limits)
    for language, band, threshold, _ in sorted(
        band_stats.filter(col("texts") >= MIN_BAND_TEXTS).collect()
    ):
        thresholds[np.array(model.languages) == language, band:] = max(threshold, 0)
    return thresholds


def train_language_model(
    labelled: DataFrame, clusters: int = 4, sample_size: int = 2_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, with up to ``clusters`` centroids per language.

    Centroids are fitted on at most ``sample_size`` distinct texts per language. Rows with a null label or
    no letters are ignored. If no rows remain, the model classifies every text as undetermined.
    """
    texts = labelled.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(texts)
    sample = sample_per_class(texts, "lang", "text", sample_size).groupBy("lang")
    fitted = sample.applyInArrow(
        lambda group: _cluster(group, idf, clusters), "lang string, centroids binary"
    )
    fitted = sorted(fitted.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(fitted) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    centroids_by_lang = {
        language: np.frombuffer(data, "<f4").reshape(-1, FEATURES)
        for language, data in fitted
    }
    centroids_by_lang = centroids_by_lang or {
        UNDETERMINED: np.zeros((1, FEATURES), np.float32)
    }
    languages = [
        language for language, centroids in centroids_by_lang.items() for _ in centroids
    ]
    centroids = np.ascontiguousarray(np.concatenate(list(centroids_by_lang.values())).T)
    model = LanguageModel(
        idf, languages, centroids, np.zeros((len(languages), LENGTH_BANDS))
    )
    return replace(model, limits=_rejection_thresholds(texts, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``nearest_lang``, cosine similarity ``score``, ``rejected`` and ``language``.

    ``language`` is the nearest language, or ``und`` if the prediction is rejected. Null texts and texts with no
    letters are rejected with ``und`` in both columns and a score of 0. Ties go to the language that sorts first.
    """
    scored = (
        docs.select("doc_id", _predict_language(model))
        .select("doc_id", "found.*")
        .drop("band")
    )
    return scored.withColumn(
        "language", when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang"))
    )
