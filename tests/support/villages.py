"""Test data for sparse context vectors: isolated villages, each with one sensor and a unique feature type."""

from datetime import UTC, datetime

from tests.support import shapes
from tests.support.tables import write_tables

N_VILLAGES = 30


def write_villages(data_dir):
    """Write the dataset. Village n also has n + 1 crossings and a PM2.5 of 5 + n; each sensor gets six context rows."""
    sensors = [
        {"sensor_id": n, "lon": 10 + n / 16, "lat": 50.0} for n in range(N_VILLAGES)
    ]
    points = [
        {
            "highway": tag,
            "wkb_geometry": shapes.to_wkb(
                "point", [[[(sensor["lon"], sensor["lat"])]]]
            ),
        }
        for n, sensor in enumerate(sensors)
        for tag in [f"sign_{n}"] * 31 + ["crossing"] * (n + 1)
    ]
    observed_at = datetime(2024, 3, 4, 12, tzinfo=UTC)
    return write_tables(
        data_dir,
        sensor_locations=sensors,
        map_points=[point | {"ogc_fid": fid} for fid, point in enumerate(points)],
        pm25_readings=[
            {"sensor_id": n, "observed_at": observed_at, "pm25": 5.0 + n}
            for n in range(N_VILLAGES)
        ],
    )


def spy_on_fit(monkeypatch, estimator):
    """Patch `fit` and return a list that records each call's set of (vector size, stored value count) pairs."""
    calls, original_fit = [], estimator.fit

    def record_and_fit(self, df):
        calls.append(
            {
                (len(vector), len(vector.values))
                for (vector,) in df.select(self.getFeaturesCol()).collect()
            }
        )
        return original_fit(self, df)

    monkeypatch.setattr(estimator, "fit", record_and_fit)
    return calls
