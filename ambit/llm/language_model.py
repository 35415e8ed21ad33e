"""Score document likelihood with a neural language model trained on the corpus itself.

1. Count all words. The vocabulary stays in a table; only a fixed number of the most frequent words
   is sent to the workers, so the join that looks up the remaining words has no hot keys.
2. Partition the training texts into shards of bounded size. Each shard trains the log-bilinear model with
   noise-contrastive estimation, and Spark averages the weights. Every training token is used.
3. Score texts with exactly normalized probabilities. Words too rare to have their own embedding are
   predicted as one pooled class, whose probability is split in proportion to their smoothed counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ambit.functions.sql import aggregate, derive_columns, double
from ambit.llm.kernels.batches import cache_per_worker
from ambit.llm.kernels.log_bilinear import LogBilinear, text_scores, train_shard
from ambit.llm.kernels.word_counts import (
    SMOOTHING,
    FrequentWords,
    encoded_texts,
    partial_counts,
)
from ambit.llm.text import map_texts
from ambit.operators.joins import default_partition_count
from ambit.sources.scratch import materialize

_ENCODED_TYPE = (
    "struct<units binary, n_tokens bigint, n_known bigint, n_pooled bigint, "
    "log_counts double, pooled_log_counts double, other_words array<binary>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Up to `modelled_words` words seen at least `min_count` times in training get their own embeddings.
    `frequent_words` only affects performance: that many counts are looked up on the workers, the rest by a join.
    """

    modelled_words: int = 16_000
    min_count: int = 5
    context_size: int = 3
    dimensions: int = 16
    n_noise: int = 4
    learning_rate: float = 0.3
    epochs: int = 1
    tokens_per_shard: int = 3_000_000
    steps_per_shard: int = 400
    frequent_words: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.modelled_words < 2**16 - 1:
            raise ValueError("modelled_words must be below 65535")


def score_documents(
    docs: DataFrame,
    train_filter: str = "true",
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows of `docs` (doc_id, text) that match the SQL predicate `train_filter`, then score every row.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-text token.
    The output columns are doc_id, `learned`, n_tokens, `n_known` (tokens seen at least once in training),
    `train_tokens` (total training tokens), and two log10 probabilities of the text: `base_score` from a
    unigram model with add-0.5 smoothing, and `score` from the neural model. Both models are normalized
    over the training vocabulary plus a single unknown token, so their scores are comparable.

    A null or empty text has only the end-of-text token, and a null predicate counts as false. Duplicate rows
    are trained on and scored individually. Ties in word count are broken by byte order. With no training rows,
    every token is unknown and all scores are 0. The result does not depend on how `docs` is partitioned.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr(
        "doc_id", f"coalesce({train_filter}, false) AS learned", "text"
    )
    counts = count_words(texts)
    n_train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n_learned), 0)", "count_if(n_learned > 0)"
    ).first()
    frequent = _select_frequent_words(counts, config)
    encode = partial(
        encoded_texts,
        frequent_words=cache_per_worker(spark, partial(FrequentWords, *frequent)),
    )
    encoded = texts.select(
        "doc_id",
        "learned",
        map_texts(encode, _ENCODED_TYPE, portion_bytes=3 << 20).alias("text"),
    )
    encoded = materialize(
        encoded.selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "learned", "text.*"
        )
    )

    total_mass = n_train_tokens + SMOOTHING * (vocab_size + 1)
    modelled_mass = frequent.counts[: frequent.n_modelled] + SMOOTHING
    pooled_mass = total_mass - modelled_mass.sum()
    model = train(
        encoded.filter("learned"),
        np.append(pooled_mass, modelled_mass),
        n_train_tokens,
        config,
    )
    predict = partial(
        text_scores,
        model=cache_per_worker(spark, partial(LogBilinear, model.mass, model.weights)),
    )
    scored = encoded.withColumn(
        "unit_score", map_texts(predict, "double", "units", portion_bytes=1 << 20)
    )

    joined = scored.join(_aggregate_rare_words(encoded, counts), "row", "left").fillna(
        0, ["other_known", "other_log_counts"]
    )
    pooled_score_expr = f"pooled_log_counts + other_log_counts - n_pooled * {double(math.log10(pooled_mass))}"
    return joined.selectExpr(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known + other_known AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        f"log_counts + other_log_counts - n_tokens * {double(math.log10(total_mass))} AS base_score",
        f"unit_score + {pooled_score_expr} AS score",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in `texts` (text, learned), over all rows (`n`) and over training rows (`n_learned`)."""
    partials = texts.select("text", "learned").mapInArrow(
        partial_counts, "word binary, n bigint, n_learned bigint"
    )
    return materialize(
        aggregate(partials, ["word"], n="sum(n)", n_learned="sum(n_learned)")
    )


def train(
    texts: DataFrame, mass: np.ndarray, n_tokens: int, config: TrainingConfig
) -> LogBilinear:
    """Train on the `units` column (`n_tokens` in total). Each epoch starts from the previous one's averaged weights."""
    model = LogBilinear.untrained(
        mass, config.context_size, config.dimensions, config.seed
    )
    n_shards = math.ceil(n_tokens / config.tokens_per_shard)
    for epoch in range(config.epochs if n_tokens else 0):
        shards = texts.selectExpr(
            f"int(pmod(xxhash64({epoch}, doc_id, units), {n_shards})) AS shard", "units"
        )
        partitioned = shards.repartitionById(
            min(n_shards, default_partition_count(texts.sparkSession)), "shard"
        )
        model = LogBilinear(mass, _mean_weights(partitioned, model, config, epoch))
    return model


def _mean_weights(
    shards: DataFrame, model: LogBilinear, config: TrainingConfig, epoch: int
) -> np.ndarray:
    get_initial_model = cache_per_worker(
        shards.sparkSession, partial(LogBilinear, model.mass, model.weights)
    )
    options = {
        "n_steps": config.steps_per_shard,
        "n_noise": config.n_noise,
        "rate": config.learning_rate,
    }
    fit = partial(train_shard, seed=[config.seed, epoch], **options)
    shard_weights = shards.groupBy("shard").applyInArrow(
        lambda shard: fit(shard, get_initial_model()),
        "row bigint, n_tokens bigint, weights array<float>",
    )
    mean_exprs = {
        f"w{k}": f"sum(double(weights[{k}]) * n_tokens) / sum(n_tokens)"
        for k in range(config.dimensions)
    }
    averaged = aggregate(shard_weights, ["row"], **mean_exprs).toArrow().sort_by("row")
    return np.column_stack([averaged[name].to_numpy() for name in mean_exprs]).astype(
        np.float32
    )


def _select_frequent_words(counts: DataFrame, config: TrainingConfig) -> FrequentWords:
    """Return the modelled words, selected from training texts only, followed by the most frequent words overall."""
    candidates = counts.filter(f"n_learned >= {max(config.min_count, 1)}").orderBy(
        desc("n_learned"), "word"
    )
    modelled = (
        candidates.limit(config.modelled_words).select("word", "n_learned").toArrow()
    )
    # N tokens have at most sqrt(2N) distinct counts. At most `frequent_words` words are above the cutoff.
    histogram = aggregate(counts, ["n"], n_words="count(*)")
    ranked = derive_columns(
        histogram, rank="sum(n_words) OVER (ORDER BY n DESC)"
    ).filter(f"rank > {config.frequent_words}")
    cutoff = ranked.selectExpr("coalesce(max(n), 0)").first()[0]
    frequent = counts.filter(f"n > {cutoff}").select("word", "n_learned").toArrow()
    combined = pa.concat_tables(
        [
            modelled,
            frequent.filter(pc.invert(pc.is_in(frequent["word"], modelled["word"]))),
        ]
    )
    words = combined["word"].cast(pa.large_binary()).combine_chunks()
    return FrequentWords(words, combined["n_learned"].to_numpy(), len(modelled))


def _aggregate_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    train_counts = counts.filter("n_learned > 0").select("word", "n_learned")
    joined = encoded.selectExpr("row", "explode(other_words) AS word").join(
        train_counts, "word", "left"
    )
    log_count_expr = f"log10(coalesce(n_learned, 0) + {double(SMOOTHING)})"
    return aggregate(
        joined,
        ["row"],
        other_known="count(n_learned)",
        other_log_counts=f"sum({log_count_expr})",
    )
