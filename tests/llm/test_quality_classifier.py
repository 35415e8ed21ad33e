import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ambit.llm import queries
from ambit.llm.kernels.crf import LineCrf, fit_crf
from ambit.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from ambit.llm.tables import read_corpus_table
from ambit.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_multiset,
    make_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, samples):
    return queries.quality_model(spark, str(samples / "sf0.01"))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LineCrf(
        np.zeros(3), np.ones(3), rng.normal(size=(4, 3)), rng.normal(size=(2, 2)), 0.3
    )
    offsets = np.array([0, 1, 8, 10, 15])
    expected = []
    features = rng.normal(size=(15, 3))
    for start, end in pairwise(offsets):
        doc_features = features[start:end]
        padded = np.vstack([doc_features[0], doc_features, doc_features[-1]])
        emissions = (
            np.hstack(
                [
                    doc_features,
                    doc_features * doc_features[:, :1],
                    padded[:-2],
                    padded[2:],
                ]
            )
            @ crf.weights.ravel()
            + crf.bias
        )
        paths = np.array(list(product((0, 1), repeat=end - start)))
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        expected.extend(potentials @ paths / potentials.sum())
    assert crf.good_probabilities(features, offsets) == pytest.approx(expected)


def test_fit_crf_recovers_label_transition_rate():
    labels = np.cumsum(np.random.default_rng(0).random(20_000) < 0.1) % 2
    crf = fit_crf(
        np.zeros((len(labels), 1)), labels, np.arange(0, len(labels) + 1, 50), 0.01
    )
    assert np.trace(crf.transitions) - np.trace(crf.transitions[::-1]) == pytest.approx(
        2 * np.log(9), rel=0.05
    )


def test_classifies_held_out_documents_accurately(spark, samples):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(samples / "sf0.01/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, samples, model, tmp_path):
    labels = read_corpus_table(spark, str(samples / "sf0.01"), "labels")
    flipped_df = labels.selectExpr(
        "doc_id", f"if({queries.QUALITY_HELD_OUT}, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus_table(spark, str(samples / "sf0.01"), "documents")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert (queries.quality_model(spark, str(tmp_path)).weights == model.weights).all()


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    # A synthetic spam line between two paragraphs.
    lines = [generate_text(1, 90), "Cheap " * 30, generate_text(2, 90)]
    [row] = score_quality(
        make_documents(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert np.round(row.line_scores).tolist() == [1, 0, 1]
    lengths = [len(line.replace(" ", "").encode()) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))
    assert (
        drop_low_quality(
            make_documents(spark, [(1, "\n".join(lines))]), model, threshold=row.score
        ).count()
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    edge_case_docs = make_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, "Many lines.\n" * 100_000])
    )
    scores = dict(
        score_quality(edge_case_docs, model).select("doc_id", "score").collect()
    )
    assert [scores[n] for n in range(4)] == [0] * 4 and all(
        0 <= score <= 1 for score in scores.values()
    )
    docs = make_documents(
        spark, [(None, generate_text(3, 200)), (None, generate_text(3, 200)), (1, None)]
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and row_multiset(
        filtered_df, "doc_id", "score"
    ) == {(None, "mine"): 2}
    assert not score_quality(make_documents(spark, []), model).collect()


def test_handles_duplicate_conflicting_and_missing_labels(spark):
    docs = make_documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (1, generate_text(1, 60)),
            (2, "spam " * 60),
            (None, "x"),
            (3, None),
        ],
    )
    clean_model = fit_quality_model(
        docs.filter("doc_id < 3"),
        create_small_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA),
    )
    noisy_model = fit_quality_model(
        docs,
        create_small_df(
            spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0)], LABELS_SCHEMA
        ),
    )
    assert (clean_model.weights == noisy_model.weights).all()
    assert (
        drop_low_quality(
            docs, fit_quality_model(docs, create_small_df(spark, [], LABELS_SCHEMA))
        ).count()
        == 4
    )
