import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ambit.llm import queries
from ambit.llm.kernels.log_bilinear import GROUP_SIZE, LogBilinear
from ambit.llm.language_model import TrainingConfig, score_documents
from tests.llm.support import make_documents, split_lowercase_words


def make_random_model(n_units=60):
    mass = np.arange(n_units, 0, -1.0) ** 2
    shape = LogBilinear.untrained(mass, 2, 4, 0).weights.shape
    return LogBilinear(mass, np.random.default_rng(1).normal(size=shape))


def test_base_scores_match_brute_force_and_model_beats_baseline_on_held_out_set(
    spark, corpus_dir, corpus
):
    doc_tokens = {
        doc["doc_id"]: [*split_lowercase_words(doc["text"]), None]
        for doc in corpus("documents")
    }
    held_out_ids = {
        doc_id for doc_id in doc_tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, tokens in doc_tokens.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_tokens)
    for row in rows:
        tokens = doc_tokens[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert row.score < 0
    assert sum(row.score for row in rows if row.held_out) > 0.98 * sum(
        row.base_score for row in rows if row.held_out
    )


def test_probabilities_sum_to_one_for_any_context():
    model = make_random_model()
    for context in ([], [7], [3, 59, 0]):
        sequences = np.array(
            [[*context, unit] for unit in range(model.n_units)], np.uint16
        )
        log_probs = model.log10_probabilities(
            sequences.ravel(), np.arange(len(sequences) + 1) * sequences.shape[1]
        )
        assert (10 ** log_probs.reshape(sequences.shape)[:, -1]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_gradient_matches_finite_difference_of_noise_contrastive_objective():
    model = make_random_model()
    rng = np.random.default_rng(2)
    examples = rng.integers(0, 60, (3, GROUP_SIZE))
    nodes = np.array([[60, 61, 62, 5, 6]])
    valid_mask = np.arange(GROUP_SIZE)[None] < 20

    def compute_objective(weights):
        outputs, inputs, positions = model._parts(weights)
        total = 0
        for target, *context in examples.T[:20]:
            odds = np.exp(outputs @ (inputs[context] * positions).sum(0)) / 2
            total += (
                np.log(odds / (1 + odds))[[target, nodes[0, 0]]].sum()
                - np.log1p(odds[nodes[0, 1:]]).sum()
            )
        return total

    step = 1e-6 * rng.normal(size=model.weights.shape)
    finite_diff = (
        compute_objective(model.weights + step)
        - compute_objective(model.weights - step)
    ) / 2
    assert (
        model._gradient(model.weights, examples, nodes, valid_mask) * step
    ).sum() == pytest.approx(finite_diff, rel=1e-5)


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sequential_texts = [
        " ".join(f"w{(start + k) % 30}" for k in range(40))
        for start in rng.choices(range(30), k=400)
    ]
    docs = make_documents(
        spark,
        [
            *enumerate(sequential_texts),
            (-1, sequential_texts[0]),
            (-2, " ".join(sequential_texts[0].split()[::-1])),
        ],
    )

    def compute_scores(df, frequent_words):
        config = TrainingConfig(
            tokens_per_shard=6000,
            steps_per_shard=100,
            epochs=2,
            frequent_words=frequent_words,
        )
        return {
            row.doc_id: row
            for row in score_documents(df, "doc_id >= 0", config).collect()
        }

    scores = compute_scores(docs, 1000)
    repartitioned_scores = compute_scores(docs.repartition(5), 0)
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert scores[-2].score < scores[-1].base_score < 3 * scores[-1].score
    assert [row.score for row in scores.values()] == pytest.approx(
        [repartitioned_scores[doc_id].score for doc_id in scores], rel=1e-5
    )


def test_model_without_embeddings_reduces_to_unigram_on_edge_case_rows(spark):
    docs = make_documents(
        spark,
        [(None, "a b"), (1, "a A c"), (1, "a A c"), (1, None), (2, ""), (9, "new a")],
    )
    rows = score_documents(
        docs, "doc_id < 5", TrainingConfig(modelled_words=0, frequent_words=1)
    ).collect()
    assert Counter(row[:5] for row in rows) == {
        (None, False, 3, 2, 10): 1,
        (1, True, 4, 4, 10): 2,
        (1, True, 1, 1, 10): 1,
        (2, True, 1, 1, 10): 1,
        (9, False, 3, 2, 10): 1,
    }
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(make_documents(spark, [(1, "a b")]), "false").collect()
    assert tuple(row) == pytest.approx((1, False, 3, 0, 0, 0, 0))
    [row] = score_documents(make_documents(spark, [(1, None)])).collect()
    assert tuple(row) == pytest.approx(
        (1, True, 1, 1, 1, math.log10(0.75), math.log10(0.75))
    )
    assert not score_documents(make_documents(spark, [])).collect()
