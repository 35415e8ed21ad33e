from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from ambit.functions.sql import aggregate, derive_columns
from ambit.operators import joins
from ambit.plans.readings import hourly_means, sensor_levels
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import write_tables

START = datetime(2024, 3, 4, tzinfo=UTC)
# Indexed by (sensor, hour, minute).
PM25 = np.random.default_rng(7).uniform(1, 50, (20, 100, 3))


@pytest.fixture
def readings(tmp_path):
    sensors = [{"sensor_id": n, "lon": 10.0, "lat": 50.0} for n in range(len(PM25))]
    rows = [
        {
            "sensor_id": n,
            "observed_at": START + timedelta(hours=hour, minutes=minute),
            "pm25": pm25,
        }
        for (n, hour, minute), pm25 in np.ndenumerate(PM25)
    ]
    return write_tables(
        tmp_path, sensor_locations=sensors, pm25_readings=rows + rows[::100]
    )


def test_hourly_means_balances_readings_across_partitions(spark, readings, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 500)
    means = derive_columns(hourly_means(spark, readings), task="spark_partition_id()")
    readings_per_partition = [
        n for _, n in collect_rows(aggregate(means, ["task"], n="sum(n_readings)"))
    ]
    assert sum(readings_per_partition) == PM25.size
    assert max(readings_per_partition) < 750


def test_sensor_levels_shuffles_readings_once(spark, readings):
    with measured(spark) as io_metrics:
        actual = collect_rows(
            sensor_levels(spark, readings).select("sensor_id", "level")
        )
    assert_same(actual, list(enumerate(PM25.mean((1, 2)))), 1)
    assert io_metrics.rows < 1.1 * PM25.size


def test_more_partitions_do_not_multiply_partial_aggregates_for_non_skewed_sensors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 500)
    sensors = [{"sensor_id": n, "lon": 10.0, "lat": 50.0} for n in range(400)]
    rows = [
        {
            "sensor_id": n,
            "observed_at": START + timedelta(hours=hour),
            "pm25": float(n + hour % 2),
        }
        for n in range(len(sensors))
        for hour in range(20 if n else 2000)
    ]
    data_dir = write_tables(
        tmp_path, sensor_locations=sensors, pm25_readings=rows + rows[::100]
    )
    with measured(spark) as io_metrics:
        actual = collect_rows(
            sensor_levels(spark, data_dir).select("sensor_id", "level")
        )
    assert_same(actual, [(n, n + 0.5) for n in range(len(sensors))], 1)
    assert io_metrics.rows < 1.2 * len(rows)
