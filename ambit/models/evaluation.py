"""Model evaluation metrics and reporting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate
from ambit.sources.store import Store

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


def report_summary(store: Store, name: str, summary: DataFrame) -> None:
    """Store a short summary table, and log it."""
    stored = store.replace(name, summary)
    if log.isEnabledFor(logging.INFO):
        for row in stored.take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", name, row.asDict())


def evaluate_against_baseline(
    predictions: DataFrame, baseline_col: str, *group_cols: str
) -> DataFrame:
    """Compute the mean absolute errors of `predicted_pm25` and `baseline_col` where `observed_pm25` is not null."""
    return aggregate(
        predictions.filter("observed_pm25 IS NOT NULL"),
        group_cols,
        n_observations="count(*)",
        mae="avg(abs(predicted_pm25 - observed_pm25))",
        baseline_mae=f"avg(abs({baseline_col} - observed_pm25))",
    )
