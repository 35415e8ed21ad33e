from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from ambit.functions.sphere import MEAN_RADIUS
from ambit.plans import air_quality
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import write_tables

# Along a meridian, distance is proportional to the latitude difference. The two hours fall in different weeks.
LATITUDES = np.random.default_rng(3).uniform(50, 50.015, 600).round(5)
HOURS = [datetime(2024, 3, 6, 23, tzinfo=UTC) + timedelta(hours=n) for n in range(2)]
MEANS = np.random.default_rng(4).uniform(1, 50, (len(LATITUDES), len(HOURS)))
DISTANCES = MEAN_RADIUS * np.radians(abs(LATITUDES[:, None] - LATITUDES))


@pytest.fixture
def crowd(tmp_path):
    locations = [
        {"sensor_id": n, "grid_id": n, "lon": 10.0, "lat": lat}
        for n, lat in enumerate(LATITUDES)
    ]
    readings = [
        {
            "sensor_id": n,
            "observed_at": HOURS[hour],
            "received_at": HOURS[hour],
            "pm25": pm25,
        }
        for (n, hour), pm25 in np.ndenumerate(MEANS)
    ]
    return write_tables(
        tmp_path,
        sensor_locations=locations,
        grid_points=locations,
        pm25_readings=readings,
    )


def test_leave_one_out_does_not_materialize_pairs_for_dense_sensors(spark, crowd):
    with measured(spark) as io_metrics:
        actual = collect_rows(air_quality.idw_leave_one_out(spark, crowd))
    expected = []
    for power in (1, 2, 3):
        weights = (
            (DISTANCES <= 1000)
            * (1 - np.eye(len(MEANS)))
            / np.maximum(DISTANCES, 1) ** power
        )
        for hour, errors in zip(
            HOURS, (weights @ MEANS / weights.sum(1, keepdims=True) - MEANS).T
        ):
            expected.append(
                (
                    power,
                    hour.date(),
                    len(MEANS),
                    abs(errors).mean(),
                    np.sqrt((errors**2).mean()),
                )
            )
    assert_same(actual, expected, 2)
    assert io_metrics.rows + io_metrics.rows_written < 20 * MEANS.size


def test_idw_grid_does_not_materialize_pairs_for_dense_sensors(spark, crowd):
    with measured(spark) as io_metrics:
        actual = collect_rows(air_quality.pm25_idw_grid(spark, crowd))
    weights = (DISTANCES <= 1000) / np.maximum(DISTANCES, 1) ** 2
    averages = np.ndenumerate(weights @ MEANS / weights.sum(1, keepdims=True))
    counts = (weights > 0).sum(1)
    assert_same(
        actual,
        [
            (n, HOURS[hour].replace(tzinfo=None), counts[n], pm25)
            for (n, hour), pm25 in averages
        ],
        2,
    )
    assert io_metrics.rows + io_metrics.rows_written < 20 * MEANS.size
