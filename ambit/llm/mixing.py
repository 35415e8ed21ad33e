"""Temperature sampling: weight each source by a power of its token share, and sample documents to match."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, derive_columns, double, double_array, indexes
from ambit.llm.rows import DOCUMENT_KEY, pack_documents
from ambit.llm.text import words
from ambit.operators.joins import balanced_join
from ambit.operators.ordering import with_prefix_sum
from ambit.sources.scratch import materialize

# Each pass over the sources evaluates every midpoint reachable within this many bisection steps.
BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 5

_KEY = f"struct({DOCUMENT_KEY} AS document, source)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a training mix.

    `token_budget` is the size of the mix and defaults to the corpus size. `target_entropy` is the entropy
    of the weights in bits, by default 75% of the way from the natural to the uniform distribution's entropy.
    `max_repeats` caps the number of epochs per source and takes precedence over the entropy target.
    `n_tokens` is a SQL expression for document length, by default the word count plus one EOS token.
    """

    token_budget: int | None = None
    target_entropy: float | None = None
    max_repeats: float = 4.0
    block_tokens: int = 8192
    seed: int = 0
    n_tokens: str = f"size({words('text')}) + 1"


def mixing_schedule(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row for each time a document in `docs` (doc_id, text, source) is sampled.

    The columns are doc_id, source, epoch, n_tokens, `source_offset` (tokens previously sampled from the
    source), `progress`, and the source's `weight` and `budget`. Sorting by `progress`, which runs from
    0 to 1, interleaves the sources in proportion to their weights.

    Each source is split into blocks of consecutive documents. Blocks are reshuffled every epoch and
    sampled until the budget is met to the nearest whole document, so the sample counts of any two
    documents from the same source differ by at most one.

    A null source is treated as a separate source. Every document counts as at least one token, even if it
    is empty or null. Rows with the same id, text and source are sampled as one row with their token counts
    summed. Sources of equal size get equal weights.
    """
    return _sample_documents(docs, config).selectExpr(
        "key.document.doc_id",
        "key.source",
        "epoch",
        "n_tokens",
        "source_offset",
        "(source_offset + n_tokens / 2) / budget AS progress",
        "weight",
        "budget",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row of `docs` as many times as `mixing_schedule` samples it, dropping unsampled rows."""
    sample_counts = aggregate(
        _sample_documents(docs, config), ["key"], times="int(count(*))"
    )
    return (
        pack_documents(docs, _KEY)
        .join(sample_counts, "key")
        .selectExpr("row", "explode(sequence(1, times))")
        .select("row.*")
    )


def with_source_weights(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `weight` and token `budget` columns to `sources`, which has one row per source with its `source_tokens`."""
    n_sources, total_tokens = sources.selectExpr(
        "count(*)", "sum(source_tokens)"
    ).first()
    if not n_sources:
        return derive_columns(sources, weight="0D", budget="0L")
    budget = total_tokens if config.token_budget is None else config.token_budget
    if not 0 <= budget <= config.max_repeats * total_tokens:
        raise ValueError(
            f"cannot draw {budget} tokens from {total_tokens} with at most {config.max_repeats} repeats"
        )
    target_entropy = config.target_entropy
    if target_entropy is None:
        target_entropy = 0.25 * _evaluate_exponents(sources, [1.0])[
            0
        ].entropy + 0.75 * math.log2(n_sources)

    # Entropy and repeats both decrease as the exponent increases: find the smallest exponent within both limits.
    low, high = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        step = (high - low) / 2**BISECTIONS_PER_PASS
        trials = _evaluate_exponents(
            sources, [low + step * k for k in range(1, 2**BISECTIONS_PER_PASS + 1)]
        )
        feasible = (
            trial
            for trial in trials
            if trial.entropy <= target_entropy
            and trial.uses * budget <= config.max_repeats
        )
        best = next(feasible, trials[-1])
        low, high = best.exponent - step, best.exponent
    weight_expr = f"pow(source_tokens, {double(best.exponent)}) / {double(best.norm)}"
    return derive_columns(
        sources, weight=weight_expr, budget=f"bigint(round(weight * {budget}))"
    )


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list:
    """Return the normalizer, entropy and maximum repeats per budget token for each exponent, sorted by exponent."""
    exploded = derive_columns(sources, exponent=f"explode({double_array(exponents)})")
    metrics = aggregate(
        derive_columns(exploded, power="pow(source_tokens, exponent)"),
        ["exponent"],
        norm="sum(power)",
        entropy="log2(sum(power)) - sum(power * log2(power)) / sum(power)",
        uses="max(power / source_tokens) / sum(power)",
    )
    return sorted(metrics.collect())


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    token_counts = docs.selectExpr(
        f"{_KEY} AS key", f"greatest(bigint({config.n_tokens}), 1) AS n_tokens"
    )
    # Wrap the source in a struct to make the join key null-safe.
    unique_docs = materialize(
        derive_columns(
            aggregate(token_counts, ["key"], n_tokens="sum(n_tokens)"),
            origin="struct(key.source)",
        )
    )
    doc_offsets = with_prefix_sum(unique_docs, "start", "n_tokens", ["key"], ["origin"])
    doc_offsets = materialize(
        derive_columns(doc_offsets, block_no=f"start div {config.block_tokens}")
    )
    blocks = materialize(
        aggregate(
            doc_offsets,
            ["origin", "block_no"],
            first="min(start)",
            block_tokens="sum(n_tokens)",
        )
    )
    sources = with_source_weights(
        materialize(aggregate(blocks, ["origin"], source_tokens="sum(block_tokens)")),
        config,
    )

    epoch_expr = f"explode({indexes('int(ceil(budget / source_tokens))')})"
    schedule = derive_columns(
        balanced_join(blocks, sources, ["origin"]), epoch=epoch_expr
    )
    schedule = derive_columns(
        schedule, turn=f"xxhash64({config.seed}, origin, epoch, block_no)"
    )
    schedule = with_prefix_sum(
        schedule, "spent", "block_tokens", ["epoch", "turn", "block_no"], ["origin"]
    )
    # A block holds at most `block_tokens` documents, so this join has no hot key.
    sampled = doc_offsets.join(
        schedule.filter("spent < budget"), ["origin", "block_no"]
    )
    return derive_columns(sampled, source_offset="spent + start - first").filter(
        "2 * source_offset + n_tokens <= 2 * budget"
    )
