"""Locate the input tables and tokenizer files for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import SettingsError

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without a fixed schema, so that filters can pass every column through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a file in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``). Only the submitting machine needs the file."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename
