"""Tests for vectors and statistics of the context table and readings against numpy reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ambit.plans import air_quality, readings
from tests.support.compare import assert_same


def is_quantile(estimate, values, quantile):
    values = sorted(values)
    min_rank = math.floor((quantile - 0.005) * len(values))
    max_rank = math.ceil((quantile + 0.005) * len(values))
    return (
        values[max(min_rank, 1) - 1] - 1e-4
        <= estimate
        <= values[min(max_rank, len(values)) - 1] + 1e-4
    )


@pytest.mark.job(run=readings.approx_pm25_percentiles)
def test_reading_percentiles(rows, world):
    pm25_by_sensor = world.readings.groupby("sensor_id").pm25.agg(list).to_dict()
    assert_same(
        [row[:2] for row in rows],
        [(sensor_id, len(values)) for sensor_id, values in pm25_by_sensor.items()],
        1,
    )
    assert all(
        is_quantile(estimate, pm25_by_sensor[row[0]], quantile)
        for row in rows
        for estimate, quantile in zip(row[2:], (0.5, 0.98))
    )


@pytest.mark.job(run=air_quality.context_pm25_correlation)
def test_context_correlation_with_pm25_levels(rows, world):
    context = world.context()
    levels = np.array(list(world.levels.values()))
    expected = []
    for feature_key, n_present in Counter(
        key[1:] for key in context if key[0] in world.levels
    ).items():
        values = np.array(
            [context.get((sensor_id, *feature_key), 0) for sensor_id in world.levels]
        )
        expected.append(
            (
                *feature_key,
                n_present,
                (
                    np.corrcoef(values, levels)[0, 1]
                    if min(values.std(), levels.std()) >= 0.001
                    else None
                ),
            )
        )
    assert_same(rows, expected, 4, 1e-7)


@pytest.mark.job(run=air_quality.district_daily_pm25)
def test_district_daily_pm25(rows, world):
    daily_stats = (
        world.hourly_means.reset_index()
        .assign(day=lambda df: df.hour.dt.date)
        .groupby(["sensor_id", "day"])
        .pm25.agg(["mean", "size"])
    )
    sensor_means = defaultdict(dict)
    district_means = defaultdict(list)
    for (sensor_id, day), mean in daily_stats["mean"][
        daily_stats["size"] >= 18
    ].items():
        sensor_means[sensor_id][day] = mean
    for sensor_id, district, _ in world.enclosures(
        world.usable("polygon", boundary=["administrative"])
    ):
        for day, mean in sensor_means[sensor_id].items():
            district_means[district.fid, day].append(mean)
    assert_same(
        rows,
        [
            (*key, len(means), np.mean(means), max(means))
            for key, means in district_means.items()
        ],
        2,
    )
