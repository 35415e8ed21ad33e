"""Primary-key and not-null constraints, which Parquet and CSV do not enforce themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when a table violates a primary-key or not-null constraint."""


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated (`n_rows`) or have a null in any column (`n_incomplete`)."""
    has_null = " OR ".join(f"{name} IS NULL" for name in rows.columns)
    counts = aggregate(
        rows, key, n_rows="count(*)", n_incomplete=f"count_if({has_null})"
    )
    return counts.filter("n_rows > 1 OR n_incomplete > 0")


def enforce_key(rows: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Return `rows` if `key` is unique and no value is null; otherwise raise `ConstraintError` with sample violations."""
    if violations := find_key_violations(rows, key).take(_MAX_ERROR_EXAMPLES):
        raise ConstraintError(
            f"{table} breaks its constraints, for example at {[row.asDict() for row in violations]}"
        )
    return rows
