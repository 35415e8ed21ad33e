"""Corpus tables, each stored as a Parquet file or directory `<name>.parquet` under a common data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir` (default: $TOKENIZER_DIR). Only the driver reads the file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
