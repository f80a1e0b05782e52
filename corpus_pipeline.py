"""Preprocess raw documents into token ids for training.

The pipeline runs toxicity filtering, exact deduplication, near-deduplication and benchmark decontamination,
then tokenizes the remaining documents. Each stage takes the session, the previous stage's output and the
input table directory. The four filter stages preserve all input columns, regardless of their names.

Null text is treated as empty in every stage. Such rows are neither toxic nor contaminated, so one of them
is retained and produces no token ids. Duplicate rows are reduced to one, rows are not dropped for having a
null id, and there is no limit on text length. Every stage accepts an empty table.

    spark-submit --py-files tripmill.zip corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.exact_dedup import drop_exact_duplicates
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.piece_model import PieceModel
from tripmill.llm.sentence_pieces import encode_and_decode
from tripmill.llm.tables import SENTENCE_PIECE_FILE, read_corpus_table, tokenizer_path
from tripmill.llm.toxicity import drop_toxic, train_toxicity_model
from tripmill.session import get_session
from tripmill.sources.storage import make_unique_path
from tripmill.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in the input tables."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(training_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word n-gram from a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``ids``, a ``lossless`` round-trip flag and ``n_tokens``."""
    encoded_df = encode_and_decode(
        docs, PieceModel.load(tokenizer_path(SENTENCE_PIECE_FILE))
    )
    return encoded_df.drop("decoded").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a new Parquet table under ``output_dir``, by default in the shared checkpoint directory.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.tables, arguments.output)
