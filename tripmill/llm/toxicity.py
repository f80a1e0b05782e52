"""Score texts for several categories of toxicity with a classifier chain.

Features are hashed words and word prefixes; prefixes let inflections and compounds of an abusive
stem share a feature. Spark aggregates feature counts over a bounded sample of the labelled texts and
selects the features significantly associated with a category. The chain is fitted on the selected
features, and scoring is a single scan.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    desc,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from tripmill.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_strings,
    row_indices,
    run_offsets,
)
from tripmill.llm.classifier_chain import ClassifierChain, Sparse
from tripmill.llm.sampling import sample
from tripmill.llm.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    Words,
    map_texts,
    slice_batches,
    sanitize_text,
)
from tripmill.operators.joins import LookupTable
from tripmill.operators.materialize import checkpoint_rows

# Default chain order: explicit abuse, implicit abuse, then overall toxicity.
CATEGORIES = ("explicit", "implicit", "toxic")

# Common English insults. Used only to split texts labelled toxic into explicit and implicit, not as a blocklist.
INSULTS = """
    asshole bastard bitch coward creep dumb fool freak idiot imbecile jerk loser moron pathetic scum stupid ugly
""".split()

FEATURE_BITS = 22
STEM_LENGTHS = (4, 5, 6, 7)

# Length normalisation: counts in texts longer than this are divided by sqrt(word count / UNIT_WORDS).
UNIT_WORDS = 100

# Feature selection thresholds: a feature must double the odds of a category and exceed this G statistic.
MIN_LIFT = 2
MIN_SIGNIFICANCE = 20

# Per-text cap on a feature's count. Abuse recurs within a text, so counting repeats reduces the labels needed.
MAX_OCCURRENCES = 3

# Size limits for the training matrix. Features are prioritised by significance relative to their non-zero entries.
MAX_FEATURES = 4_000
MAX_ENTRIES = 2_000_000


def _count_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Sparse:
    """Return length-normalised counts of hashed features, restricted to ``feature_mask`` if given."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.of(normalized, ALPHANUMERIC_WORD_PATTERN)
    encoded = words.values.dictionary_encode()
    rows = row_indices(words.offsets)
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    keys = []
    for stem_length in (0, *STEM_LENGTHS):
        terms = (
            pc.utf8_slice_codeunits(encoded.dictionary, 0, stem_length)
            if stem_length
            else encoded.dictionary
        )
        features = (
            hash_strings(terms)[min(stem_length, 1)] >> 64 - FEATURE_BITS
        ).astype(np.int64)
        is_eligible = (lengths >= stem_length) & (
            True if feature_mask is None else feature_mask[features]
        )
        positions = np.flatnonzero(is_eligible[word_ids])
        keys.append(rows[positions] << FEATURE_BITS | features[word_ids[positions]])
    keys = np.sort(np.concatenate(keys))
    offsets = run_offsets(keys)
    rows, features = np.divmod(keys[offsets[:-1]], 1 << FEATURE_BITS)
    scale = np.sqrt(np.maximum(words.counts / UNIT_WORDS, 1))
    return Sparse(
        (len(texts), 1 << FEATURE_BITS), rows, features, np.diff(offsets) / scale[rows]
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> Sparse:
    """Build a sparse matrix with one column per feature. ``features`` must be sorted."""
    feature_mask = np.zeros(1 << FEATURE_BITS, bool)
    feature_mask[features] = True
    counts = _count_hashed_features(texts, feature_mask)
    return Sparse(
        (len(texts), len(features)),
        counts.rows,
        np.searchsorted(features, counts.columns),
        counts.values,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain over hashed ``features``, with one classifier per category.

    The last category determines whether a text is toxic.
    """

    categories: Sequence[str]
    features: np.ndarray
    chain: ClassifierChain

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of each category. Empty and whitespace-only texts score 0."""
        has_content = pc.match_substring_regex(texts, r"\S").to_numpy(
            zero_copy_only=False
        )
        probabilities = self.chain.predict(_build_feature_matrix(texts, self.features))
        return to_struct_array(
            **{
                name: values * has_content
                for name, values in zip(self.categories, probabilities)
            }
        )


def _compute_feature_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency and capped occurrence counts, overall and per category."""
    for batch in slice_batches(batches):
        counts = _count_hashed_features(batch["text"])
        labels = batch.drop_columns("text")
        if not len(counts.rows):
            continue
        features, inverse = np.unique(counts.columns, return_inverse=True)
        occurrences = counts.values.clip(1, MAX_OCCURRENCES)
        stats = {
            "feature": features,
            "texts": np.bincount(inverse),
            "sightings": np.bincount(inverse, occurrences),
        }
        for name in labels.column_names:
            stats[name] = np.bincount(
                inverse, occurrences * labels[name].fill_null(0).to_numpy()[counts.rows]
            )
        yield pa.record_batch(stats)


def _select_informative_features(
    examples: DataFrame, labels: Sequence[str]
) -> np.ndarray:
    base_rates = examples.agg(*[avg(coalesce(name, lit(0))) for name in labels]).first()
    schema = ", ".join(
        [
            "feature bigint, texts bigint, sightings double",
            *(f"{name} double" for name in labels),
        ]
    )
    batch_stats = examples.select("text", *labels).mapInArrow(
        _compute_feature_stats, schema
    )
    totals = batch_stats.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("texts", "sightings", *labels)]
    )

    def g_statistic(name: str, base_rate: float) -> Column:
        positives = col(name)
        negatives = col("sightings") - col(name)
        occurrences = col("sightings")
        negative_term = coalesce(
            negatives * log(negatives / occurrences / (1 - base_rate)), lit(0)
        )
        exceeds_min_lift = (
            positives * (1 - base_rate) > MIN_LIFT * base_rate * negatives
        )
        return when(
            exceeds_min_lift,
            2 * (positives * log(positives / occurrences / base_rate) + negative_term),
        )

    scores = [
        g_statistic(name, rate)
        for name, rate in zip(labels, base_rates)
        if rate and rate < 1
    ]
    max_score = F.round(array_max(array(lit(0.0), *scores)), 6)
    ranked = totals.filter(max_score > MIN_SIGNIFICANCE).orderBy(
        desc(max_score / sqrt("texts")), "feature"
    )
    selected = ranked.limit(MAX_FEATURES).toArrow()
    return np.sort(
        selected["feature"].to_numpy()[
            np.cumsum(selected["texts"].to_numpy()) <= MAX_ENTRIES
        ]
    )


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> pa.Array:
    matrix = _build_feature_matrix(texts, features)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return to_struct_array(
        columns=to_list_array(matrix.columns, offsets),
        values=to_list_array(matrix.values, offsets),
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts with their binary labels for ``categories``.

    Conflicting labels for the same id or text resolve to 1. Rows with a null id, a null text or a null
    label for the last category are dropped.
    """
    max_labels = [F.max(col(name).cast("int")).alias(name) for name in categories]
    doc_labels = (
        labels.dropna(subset=["doc_id", categories[-1]])
        .groupBy("doc_id")
        .agg(*max_labels)
    )
    texts = docs.filter("text IS NOT NULL").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    labelled_texts = LookupTable.of(sample(doc_labels, "doc_id", sample_size)).join(
        texts, ["doc_id"]
    )
    return sample(
        checkpoint_rows(labelled_texts.groupBy("text").agg(*max_labels)),
        "text",
        sample_size,
    )


def fit_classifier_chain(
    examples: DataFrame, categories: Sequence[str]
) -> ToxicityModel:
    """Fit one classifier per category, in order, on the output of ``sample_labelled_texts``.

    Null labels are treated as unknown.
    """
    labels = [f"label_{index}" for index in range(len(categories))]
    examples = examples.select(
        "text", *[col(name).cast("double") for name in categories]
    ).toDF("text", *labels)
    features = _select_informative_features(examples, labels)
    row = map_texts(
        partial(_vectorize_texts, features=features),
        "text",
        "columns array<bigint>, values array<double>",
    )
    table = examples.select(
        xxhash64("text").alias("lot"), row.alias("row"), *labels
    ).select("lot", "row.*", *labels)
    table = table.toArrow().sort_by("lot")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    matrix = Sparse(
        (len(table), len(features)),
        pc.list_parent_indices(table["columns"]).to_numpy(),
        columns,
        values,
    )
    targets = np.column_stack([table[name].to_numpy() for name in labels])
    return ToxicityModel(
        tuple(categories), features, ClassifierChain.fit(matrix, targets)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 30_000
) -> ToxicityModel:
    """Train a model for the default ``CATEGORIES`` on up to ``sample_size`` texts.

    ``labels`` only needs ``doc_id`` and ``toxic``. With no toxic examples, the model classifies every
    text as non-toxic.
    """
    has_insult = col("text").rlike(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b").cast("int")
    subtypes = {
        "explicit": col("toxic") * has_insult,
        "implicit": col("toxic") * (1 - has_insult),
    }
    subtypes = {
        name: when(col("toxic") == 0, 0).otherwise(label)
        for name, label in subtypes.items()
    }
    return fit_classifier_chain(
        sample_labelled_texts(docs, labels, ["toxic"], sample_size).withColumns(
            subtypes
        ),
        CATEGORIES,
    )


def _predict_probabilities(model: ToxicityModel) -> Column:
    return map_texts(
        model.predict,
        "text",
        ", ".join(f"`{name}` double" for name in model.categories),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``toxic`` flag and one ``p_<category>`` probability per category for each row.

    A row is toxic if the last category's probability is strictly greater than ``threshold``.
    Null, empty and blank texts score 0.
    """
    scored = docs.select("doc_id", _predict_probabilities(model).alias("p"))
    probabilities = [col("p")[name].alias(f"p_{name}") for name in model.categories]
    return scored.select(
        "doc_id",
        (col("p")[model.categories[-1]] > threshold).alias("toxic"),
        *probabilities,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic."""
    return docs.filter(_predict_probabilities(model)[model.categories[-1]] <= threshold)
