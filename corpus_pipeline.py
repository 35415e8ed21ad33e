"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` contains the `benchmark` table and the `documents` and
`labels` tables used to train the classifier. All stages but the last return the `documents` schema; extra
columns in `docs` are ignored. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambit.llm.decontamination import drop_contaminated
from ambit.llm.mixing import mix_documents
from ambit.llm.quality_classifier import drop_low_quality
from ambit.llm.queries import quality_model, stored_tokens
from ambit.llm.simhash import drop_near_duplicates
from ambit.llm.tables import TABLE_COLUMNS, read_corpus_table
from ambit.sources.scratch import scratch_scope
from ambit.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a line classifier score of at least 0.7. Drops null and empty texts, but not duplicates."""
    return drop_low_quality(
        docs.select(*TABLE_COLUMNS["documents"]), quality_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group. Null texts are treated as empty."""
    return drop_near_duplicates(
        docs.select(*TABLE_COLUMNS["documents"]), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram of a benchmark item, or all of a shorter item. Keeps null and empty texts."""
    return drop_contaminated(
        docs.select(*TABLE_COLUMNS["documents"]),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Null counts as its own source."""
    return mix_documents(docs.select(*TABLE_COLUMNS["documents"]))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their index. Null text encodes as EOS only."""
    return stored_tokens(docs, out_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the token file index.

    Each stage's output is written as Parquet under its name in `out_dir` (default: a new subdirectory of the
    shared directory) and read back by the next stage. Token files are written to `out_dir/token_files`.
    """
    store = Store(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"out_dir": store.root} if stage is encode_tokens else {}
        with scratch_scope():
            docs = store.replace(name, stage(spark, docs, sf_dir, **options))
    return docs
