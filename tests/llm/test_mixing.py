import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from ambit.llm import queries
from ambit.llm.mixing import (
    MixConfig,
    mix_documents,
    mixing_schedule,
    with_source_weights,
)
from ambit.sources.tables import create_small_df
from tests.llm.support import row_multiset, make_documents, split_lowercase_words

SOURCE_SIZES = (90_000, 9_000, 500, 500)


def entropy(weights):
    return -sum(weight * math.log2(weight) for weight in weights)


def compute_sorted_weights(spark, **options):
    sources = create_small_df(spark, zip(SOURCE_SIZES), "source_tokens bigint")
    return sorted(
        (
            row.weight
            for row in with_source_weights(sources, MixConfig(**options)).collect()
        ),
        reverse=True,
    )


def test_sampling_exponent_meets_entropy_target(spark):
    weights = compute_sorted_weights(spark, target_entropy=1.2, max_repeats=100)
    assert (
        entropy(weights) == pytest.approx(1.2)
        and sum(weights) == pytest.approx(1)
        and weights[2] == weights[3]
    )
    assert math.log(weights[0] / weights[1], 10) == pytest.approx(
        math.log(weights[1] / weights[2], 18)
    )


def test_max_repeats_takes_precedence_over_entropy_target(spark):
    assert compute_sorted_weights(spark, target_entropy=2, max_repeats=3)[-1] * sum(
        SOURCE_SIZES
    ) == pytest.approx(3 * SOURCE_SIZES[-1])
    assert compute_sorted_weights(spark, target_entropy=0) == pytest.approx(
        [size / sum(SOURCE_SIZES) for size in SOURCE_SIZES]
    )
    with pytest.raises(ValueError, match="cannot draw"):
        compute_sorted_weights(spark, token_budget=10**9)


def test_schedule_meets_budgets_with_permuted_blocks_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, "w " * (n % 17), "hot" if n < 900 else "small" if n < 1000 else None)
        for n in range(1040)
    ]
    config = MixConfig(block_tokens=50)
    schedule = sorted(
        mixing_schedule(make_documents(session, rows), config).collect(),
        key=lambda draw: draw.progress,
    )
    assert Counter(schedule) == Counter(
        mixing_schedule(make_documents(spark, rows[::-1]), config).collect()
    )

    by_source = defaultdict(list)
    for draw in schedule:
        by_source[draw.source].append(draw)
    for source, source_draws in by_source.items():
        end_offsets = list(accumulate(draw.n_tokens for draw in source_draws))
        assert [draw.source_offset for draw in source_draws] == [
            0,
            *end_offsets[:-1],
        ] and abs(end_offsets[-1] - source_draws[0].budget) <= 9
        draws_per_doc = Counter(draw.doc_id for draw in source_draws)
        repeat_counts = [draws_per_doc[row[0]] for row in rows if row[2] == source]
        assert max(repeat_counts) - min(repeat_counts) <= 1 and max(repeat_counts) <= 4
        early_draws = [draw for draw in schedule if draw.progress < 0.3]
        token_share = sum(
            draw.n_tokens for draw in early_draws if draw.source == source
        ) / sum(draw.n_tokens for draw in early_draws)
        assert token_share == pytest.approx(source_draws[0].weight, abs=0.01)
    first_epoch, second_epoch = (
        [draw.doc_id for draw in by_source[None] if draw.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert (
        sum(b == a + 1 for a, b in zip(first_epoch, first_epoch[1:]))
        > len(first_epoch) / 2
    )


def test_default_mix_preserves_corpus_size_and_increases_entropy(
    spark, corpus_dir, corpus
):
    source_tokens, budgets = Counter(), Counter()
    for doc in corpus("documents"):
        source_tokens[doc["source"]] += len(split_lowercase_words(doc["text"])) + 1
    for draw in (schedule := queries.source_mix(spark, corpus_dir).collect()):
        budgets[draw.source] = draw.budget
    assert (
        budgets.total() == pytest.approx(source_tokens.total(), abs=len(source_tokens))
        and max(d.epoch for d in schedule) < 4
    )
    assert entropy(n / budgets.total() for n in budgets.values()) > entropy(
        n / source_tokens.total() for n in source_tokens.values()
    )


def test_upsampling_preserves_edge_case_rows(spark):
    docs = make_documents(
        spark,
        [
            (None, None, None),
            (1, "", None),
            (1, "a", "s"),
            (2, "b c", "s"),
            (2, "b c", "s"),
        ],
    )
    mixed_df = mix_documents(docs, MixConfig(token_budget=20, target_entropy=0))
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id", "text", "source", "key") == row_multiset(
        docs.union(docs), "doc_id", "text", "source", "key"
    )
    assert not mix_documents(make_documents(spark, [])).collect()
