"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from kerbledger.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
