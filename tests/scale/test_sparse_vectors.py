from pyspark.ml.classification import LogisticRegression
from ambit.models.land_use import high_pm25_classifier
from tests.support.compare import collect_rows
from tests.support.villages import N_VILLAGES, spy_on_fit, write_villages


def test_classifier_trains_on_sparse_vectors(spark, tmp_path, monkeypatch):
    fit_calls = spy_on_fit(monkeypatch, LogisticRegression)
    actual = collect_rows(
        high_pm25_classifier(spark, write_villages(tmp_path)).orderBy("sensor_id")
    )
    assert fit_calls == [{(3 * (N_VILLAGES + 1) + 1, 6)}] * 3
    assert [row[2] for row in actual] == [
        n >= N_VILLAGES / 2 for n in range(N_VILLAGES)
    ]
    assert [row[4] for row in actual[:10] + actual[-10:]] == [False] * 10 + [True] * 10
