"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, converting timestamps to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return list(
        zip(
            *(
                map(normalize_timestamp, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def _is_close(actual, wanted, tolerance):
    if isinstance(actual, list | tuple):
        return len(actual) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, wanted)
        )
    if isinstance(actual, float) and wanted is not None:
        return (
            math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(wanted)
        )
    return actual == wanted


def assert_same(actual, expected, n_key_columns, tolerance=1e-9):
    """Assert that both inputs have the same unique keys and that their values match within `tolerance`.

    The first `n_key_columns` columns of each row form its key.
    """
    keyed_inputs = []
    for rows in (actual, expected):
        rows = rows if isinstance(rows, list) else collect_rows(rows)
        keyed_inputs.append(
            {
                tuple(
                    "NaN" if value != value else value for value in row[:n_key_columns]
                ): row[n_key_columns:]
                for row in rows
            }
        )
        assert len(keyed_inputs[-1]) == len(rows), "repeated keys"
    actual_by_key, expected_by_key = keyed_inputs
    mismatches = [
        (key, actual_by_key.get(key), expected_by_key.get(key))
        for key in actual_by_key.keys() | expected_by_key.keys()
        if key not in actual_by_key
        or key not in expected_by_key
        or not _is_close(actual_by_key[key], expected_by_key[key], tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_by_key)} rows differ (key, found, wanted): {mismatches[:5]}"


def flatten_dict(values_by_key):
    return [(*key, value) for key, value in values_by_key.items()]
