"""Queries that run each corpus operator with its production settings over a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char_length,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.exact_dedup import find_duplicates
from tripmill.llm.language_id import identify_languages, train_language_model
from tripmill.llm.near_dedup import find_near_duplicates
from tripmill.llm.piece_model import PieceModel
from tripmill.llm.sentence_pieces import encode_and_decode
from tripmill.llm.sharding import assign_shards
from tripmill.llm.style_tree import extract_main_text
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    read_corpus_table,
    tokenizer_path,
)
from tripmill.llm.token_counts import ByteBpe, count_tokens
from tripmill.llm.toxicity import score_toxicity, train_toxicity_model


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    tokenizer = ByteBpe.load(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def shard_assignments(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Build a manifest of byte-balanced shards. ``grown_shard`` is null, as adding a shard moves every boundary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(coalesce(col("text").cast("string"), lit("")))
    assignments = assign_shards(
        docs.withColumn("text_crc32", checksum),
        num_shards,
        keep=["doc_id", "text_crc32"],
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labeled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = char_length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams. ``kept`` is set per id here, not per row."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, percent=80
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language. A third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    lang_pred = col("nearest_lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), lang_pred, "score", "rejected"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether the round trip is lossless."""
    model = PieceModel.load(tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir))
    encoded = encode_and_decode(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as repeats of earlier 50-word passages, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )
