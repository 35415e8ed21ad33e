"""Token counts under a unigram vocabulary, for budgeting a corpus without tokenizing it.

An Aho-Corasick automaton finds the pieces that occur in a word, and a Viterbi pass tracks the best
score and its piece count. Each worker does this once per distinct word. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from ambit.llm.kernels.batches import cache_per_worker
from ambit.llm.kernels.viterbi import PieceCounter
from ambit.llm.text import map_texts

MAX_BATCH_BYTES = 8 << 20

type Vocabulary = Callable[[], PieceCounter]


def load_sentencepiece_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and scores from a SentencePiece model file.

    BPE models are also supported, using merge ranks as scores. Counts then come from the highest-scoring
    segmentation, so they only approximate the counts produced by applying the BPE merges.
    """
    return partial(PieceCounter.from_sentencepiece, Path(path).read_bytes())


def build_unigram_vocabulary(
    scores: Mapping[str, float], byte_fallback: bool = False
) -> Vocabulary:
    """Build a vocabulary from piece log-probabilities. U+2581 represents a space and is prepended to each text."""
    if not scores:
        raise ValueError("a vocabulary needs at least one piece")
    return partial(PieceCounter, dict(scores), byte_fallback)


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text_col: str = "text"
) -> Column:
    """Count the tokens in a text column; 0 for a null or empty text. See `PieceCounter` for tie-breaking rules."""
    get_counter = cache_per_worker(spark, vocabulary)
    return map_texts(
        lambda texts: get_counter().count(texts), "bigint", text_col, MAX_BATCH_BYTES
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens per row of `docs` (doc_id, text), including duplicates; zeros for null text."""
    docs_with_size = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return docs_with_size.select(
        "doc_id",
        "n_bytes",
        token_count(docs.sparkSession, vocabulary).alias("n_tokens"),
    )
