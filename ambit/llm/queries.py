"""Queries that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambit.llm import token_files
from ambit.llm.decontamination import find_contamination
from ambit.llm.html_extraction import extract_main_text
from ambit.llm.kernels.crf import LineCrf
from ambit.llm.language_model import score_documents
from ambit.llm.mixing import mixing_schedule
from ambit.llm.quality_classifier import fit_quality_model, score_quality
from ambit.llm.quality_rules import STATISTICS, apply_quality_rules
from ambit.llm.rows import in_fold
from ambit.llm.simhash import near_duplicate_groups
from ambit.llm.tables import read_corpus_table, resolve_tokenizer_path
from ambit.llm.token_counts import count_tokens, load_sentencepiece_vocabulary
from ambit.llm.url_filter import RULE_SCHEMA, apply_url_rules
from ambit.sources.store import Store
from ambit.sources.tables import create_small_df

# (host, path prefix, verdict)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Predicates for the documents held out of each model's training set for evaluation.
LANGUAGE_MODEL_HELD_OUT = in_fold(5, 1)
QUALITY_HELD_OUT = in_fold(4, 2)

ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_small_df(spark, URL_RULES, RULE_SCHEMA),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under unigram and neural models trained on 80% of the documents."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        f"NOT {LANGUAGE_MODEL_HELD_OUT}",
    )
    return scores.selectExpr(
        "doc_id", "NOT learned AS held_out", *scores.drop("doc_id", "learned").columns
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the quality rules as `kept`, unless their source's failure rate is too high."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    ).selectExpr(
        "doc_id",
        *STATISTICS,
        "arrays_overlap(failed_rules, array('short', 'repeated_words')) AS base_failed",
        "kept",
        "host_failure_rate",
        "host_blocked",
    )


def quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line classifier on 75% of the labelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.filter(f"NOT {QUALITY_HELD_OUT}"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the length-weighted quality of its lines."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "size(line_scores) AS n_lines",
        "size(filter(line_scores, good -> good < 0.5D)) AS n_bad_lines",
    )


def stored_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files under `out_dir`, and read back each document's offset, token count and checksum."""
    path = Store(docs.sparkSession, out_dir).next_version("token_files")
    token_files.write_token_files(
        docs,
        path,
        resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    tokenized_docs = token_files.read_token_files(docs.sparkSession, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store the token ids of all documents in Parquet files, and read their index back."""
    return stored_tokens(
        read_corpus_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each document."""
    vocabulary = load_sentencepiece_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix with rebalanced sources, one row for each time a document is sampled."""
    return mixing_schedule(read_corpus_table(spark, data_dir, "documents"))
