"""Tests for streaming jobs with out-of-order input across several runs, one of which fails mid-batch."""

import shutil
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from ambit.sources import store as stored
from ambit.sources.store import Store
from ambit.sources.tables import KINDS, SCHEMAS
from ambit.streaming import maps, readings
from tests.support.compare import assert_same, flatten_dict
from tests.support.stops import stopping_after


def copy_data_with_empty_source(data_dir, tmp_path, source_table):
    """Copy the input data, replacing `source_table` with an empty streaming source directory."""
    input_dir = tmp_path / "inbox"
    (input_dir / f"{source_table}.parquet").mkdir(parents=True)
    for name in SCHEMAS.keys() - {source_table}:
        shutil.copyfile(f"{data_dir}/{name}.parquet", input_dir / f"{name}.parquet")
    return input_dir


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


@pytest.fixture
def run_roughly(spark, data_dir, tmp_path):
    """Return a runner that streams a shuffled table in three batches: two halves, then the last two rows.

    The second batch fails once, just after writing `fail_after_table`. The third must write at most
    `max_rows_written` rows, regardless of how many are already stored, and must not read the map layers.
    """

    def run(job, source_table, fail_after_table, max_rows_written=20):
        input_dir = copy_data_with_empty_source(data_dir, tmp_path, source_table)
        out_dir = str(tmp_path / "out")
        rows = pq.read_table(f"{data_dir}/{source_table}.parquet")
        first, second, third = np.split(
            np.random.default_rng(0).permutation(len(rows)), [len(rows) // 2, -2]
        )

        pq.write_table(
            rows.take(first), input_dir / f"{source_table}.parquet" / "first.parquet"
        )
        job(spark, str(input_dir), out_dir)
        pq.write_table(
            rows.take(second), input_dir / f"{source_table}.parquet" / "second.parquet"
        )
        with stopping_after(fail_after_table):
            job(spark, str(input_dir), out_dir)
        job(spark, str(input_dir), out_dir)

        pq.write_table(
            rows.take(third), input_dir / f"{source_table}.parquet" / "third.parquet"
        )
        for kind in KINDS:
            (input_dir / f"map_{kind}s.parquet").write_bytes(b"garbled for the test")
        n_before = count_stored_rows(tmp_path / "out")
        result = job(spark, str(input_dir), out_dir)
        assert count_stored_rows(tmp_path / "out") - n_before <= max_rows_written
        return result, Store(spark, out_dir)

    return run


def test_location_context(run_roughly, world):
    result, store = run_roughly(
        maps.stream_location_context,
        "location_lines",
        "live_locations",
        max_rows_written=80,
    )
    latest_locations = {line[1]: line[1:] for line in world.good_lines}
    assert_same(result, flatten_dict(world.context(latest_locations.values())), 5, 1e-4)
    n_lines = sum(row["line_no"] != 1 for row in world.table("location_lines"))
    assert store.read("quarantined_lines").count() == n_lines - len(world.good_lines)


def test_stale_sensors(run_roughly, world):
    originals = {(shape.kind, shape.fid): shape for shape in world.layers}
    edits_by_shape = defaultdict(list)
    for edit in world.edits:
        for shape in (
            world.edit_shape(edit),
            originals.get((edit["geom_type"], edit["ogc_fid"])),
        ):
            if shape and shape.status == "valid":
                edits_by_shape[shape].append(edit)
    edit_times = defaultdict(dict)
    for location, _, shape, _ in world.pairs(world.locations(), edits_by_shape, [1000]):
        edit_times[location[0]].update(
            {
                edit["edit_id"]: edit["edited_at"].replace(tzinfo=None)
                for edit in edits_by_shape[shape]
            }
        )
    result, _ = run_roughly(maps.stream_stale_sensors, "map_edits", "stale_sensors")
    assert_same(
        result,
        [
            (sensor_id, len(times), min(times.values()), max(times.values()))
            for sensor_id, times in edit_times.items()
        ],
        1,
    )


def test_hourly_pm25(run_roughly, stated_in_sql, world):
    result, store = run_roughly(
        readings.stream_hourly_pm25, "pm25_readings", "hourly_pm25"
    )
    assert_same(result, stated_in_sql(readings.stream_hourly_pm25), 2)
    n_late = sum(
        row["received_at"] - row["observed_at"] > timedelta(hours=24)
        for row in world.table("pm25_readings")
    )
    assert store.read("late_readings").count() == n_late


def test_district_windows(run_roughly, world):
    window_values = defaultdict(lambda: defaultdict(list))
    readings_by_sensor = dict(list(world.readings.groupby("sensor_id")))
    for sensor_id, district, _ in world.enclosures(
        world.usable("polygon", boundary=["administrative"])
    ):
        sensor_readings = readings_by_sensor.get(sensor_id, world.readings[:0])
        for lag in range(3):
            for start, value in zip(
                (sensor_readings.hour - timedelta(hours=lag))
                .to_numpy()
                .astype("M8[us]")
                .tolist(),
                sensor_readings.pm25,
            ):
                window_values[district.fid, start][sensor_id].append(value)
    expected = [
        (
            *key,
            len(values_by_sensor),
            sum(map(len, values_by_sensor.values())),
            sum(sum(series) / len(series) for series in values_by_sensor.values())
            / len(values_by_sensor),
        )
        for key, values_by_sensor in window_values.items()
    ]
    assert_same(
        run_roughly(readings.stream_district_pm25, "pm25_readings", "sensor_windows")[
            0
        ],
        expected,
        2,
    )


def test_pollution_episodes(run_roughly, stated_in_sql):
    result, _ = run_roughly(
        readings.stream_pollution_episodes, "pm25_readings", "high_spells"
    )
    assert_same(result, stated_in_sql(readings.stream_pollution_episodes), 2)


def test_outages(run_roughly, stated_in_sql):
    result, _ = run_roughly(
        readings.stream_sensor_outages, "pm25_readings", "active_spells"
    )
    assert_same(result, stated_in_sql(readings.stream_sensor_outages), 2)


def test_running_stream_prunes_old_versions(
    spark, data_dir, stated_in_sql, tmp_path, limits, monkeypatch
):
    input_dir = copy_data_with_empty_source(data_dir, tmp_path, "pm25_readings")
    rows = pq.read_table(f"{data_dir}/pm25_readings.parquet")
    for file_no, indices in enumerate(np.array_split(np.arange(len(rows)), 10)):
        pq.write_table(
            rows.take(indices),
            input_dir / "pm25_readings.parquet" / f"{file_no}.parquet",
        )
    monkeypatch.setattr(stored, "MAX_UPSERT_FOLDERS", 3)
    with limits(bytesPerBatch=1):
        result = readings.stream_hourly_pm25(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert_same(result, stated_in_sql(readings.stream_hourly_pm25), 2)
    for table in ("hourly_pm25", "hourly_readings", "late_readings"):
        assert Store(spark, str(tmp_path / "out")).version(table) > 10
        assert len(list((tmp_path / "out" / table).iterdir())) <= 5
