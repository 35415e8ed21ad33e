"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Labels are per document, so each line inherits its document's label. The labelled documents are concatenated
in random order, half of them intact and half shuffled line by line, then split into training sequences. This
exposes the CRF to quality transitions, so it learns from a line's own features as well as its neighbours.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, posexplode, xxhash64

from ambit.functions.sql import aggregate, derive_columns, double
from ambit.llm.kernels.crf import MAX_EVIDENCE, LineCrf, fit_crf, text_quality
from ambit.llm.kernels.line_features import feature_lists, feature_matrix
from ambit.llm.text import map_texts

DEFAULT_QUALITY_THRESHOLD = 0.7
LINES_PER_CHAIN = 32


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines_per_document: int = 500,
    max_lines: int = 150_000,
    penalty: float = 10.0,
) -> LineCrf:
    """Train a CRF on the rows of `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, quality).

    Training samples at most `max_documents` labelled documents by id hash. Lines are capped at
    `max_lines_per_document` so that no document dominates, and at `max_lines` in total; the longest
    documents are truncated first. Only line features are collected to the driver, not the text.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as bad. Duplicate rows
    count once. If there are no labelled lines, the returned model classifies every line as good.
    """
    valid_labels = aggregate(
        labels.filter("quality IN (0, 1)"), ["doc_id"], label="int(min(quality))"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    lines = labelled_docs.select(
        "label",
        xxhash64("doc_id", "text").alias("document"),
        posexplode(map_texts(feature_lists, "array<array<float>>")).alias(
            "line_no", "features"
        ),
    )
    shuffle_key = "xxhash64(document, if(document % 2 = 0, 0, line_no))"
    sort_cols = ["stretch", "turn", "line_no"]
    keyed_lines = derive_columns(
        lines, stretch=f"line_no div {LINES_PER_CHAIN}", turn=shuffle_key
    )
    keyed_lines = keyed_lines.filter(f"line_no < {max_lines_per_document}")
    sample = (
        keyed_lines.orderBy(sort_cols)
        .limit(max_lines)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )
    chain_offsets = np.append(np.arange(0, len(sample), LINES_PER_CHAIN), len(sample))
    model = fit_crf(
        feature_matrix(sample["features"]),
        sample["label"].to_numpy(),
        chain_offsets,
        penalty,
    )
    if not len(sample):
        logging.getLogger(__name__).warning(
            "no document has a quality label, so every line counts as good"
        )
        return model._replace(bias=MAX_EVIDENCE)
    return model


def predict_quality(model: LineCrf, text_col: str = "text") -> Column:
    """Return a struct of `line_scores` (the probability that each line is good) and their length-weighted `score`.

    Null, empty and whitespace-only texts score 0.
    """
    return map_texts(
        partial(text_quality, crf=model),
        "struct<score double, line_scores array<double>>",
        text_col,
    )


def score_quality(
    docs: DataFrame, model: LineCrf, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return doc_id, the `predict_quality` fields and `predicted` for each row of `docs` (doc_id, text).

    `predicted` is 1 if the score is at least `threshold`, else 0. The score depends only on the text.
    Duplicate rows are preserved.
    """
    scored = docs.select("doc_id", predict_quality(model).alias("quality")).select(
        "doc_id", "quality.*"
    )
    return derive_columns(scored, predicted=f"int(score >= {double(threshold)})")


def drop_low_quality(
    docs: DataFrame, model: LineCrf, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score at least `threshold`. Any positive threshold drops null and empty texts."""
    return docs.filter(predict_quality(model)["score"] >= threshold)
