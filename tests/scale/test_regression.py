import pytest
from pyspark.ml.regression import LinearRegression

from ambit.models.land_use import land_use_regression
from ambit.sources.store import Store
from tests.support.compare import collect_rows
from tests.support.villages import N_VILLAGES, spy_on_fit, write_villages


def test_regression_trains_on_sparse_vectors_and_stores_all_features(
    spark, tmp_path, monkeypatch
):
    fit_calls = spy_on_fit(monkeypatch, LinearRegression)
    n_features = 3 * (N_VILLAGES + 1)
    out_dir = str(tmp_path / "out")
    actual = collect_rows(
        land_use_regression(spark, write_villages(tmp_path), out_dir).orderBy(
            "sensor_id"
        )
    )
    assert fit_calls == [{(n_features + 1, 6)}] * 6
    assert [row[2] for row in actual] == pytest.approx(
        [5 + n for n in range(N_VILLAGES)]
    )
    assert all(
        row[3] < next_in_fold[3] for row, next_in_fold in zip(actual, actual[5:])
    )
    assert Store(spark, out_dir).read("land_use_model").count() == n_features
