"""Test the jobs' boundary conditions on small synthetic tables with hand-computed expected results."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from ambit.plans import (
    air_quality,
    buffers,
    edits,
    features,
    locations,
    readings,
    siting,
)
from ambit.sources.store import Store
from ambit.streaming import maps as map_streams
from ambit.streaming import readings as reading_streams
from tests.support import shapes
from tests.support.compare import assert_same, collect_rows
from tests.support.tables import write_tables

START = datetime(2024, 3, 4)
TICK = timedelta(microseconds=1)
POINT_WKB = shapes.to_wkb("point", [[[(10.0, 50.0)]]])
# Degrees of longitude in one great-circle metre along the equator.
DEGREES_PER_METRE = math.degrees(1 / 6371008.8)


def at(hours):
    return START + timedelta(hours=hours)


def make_reading(sensor_id, observed_at, pm25, delay=timedelta(0)):
    return {
        "sensor_id": sensor_id,
        "observed_at": observed_at,
        "received_at": observed_at + delay,
        "pm25": pm25,
    }


def make_equator_locations(*offsets_m, key="sensor_id"):
    return [
        {key: location_id, "lon": offset_m * DEGREES_PER_METRE, "lat": 0.0}
        for location_id, offset_m in enumerate(offsets_m, 1)
    ]


def points(**value_counts):
    values = [value for value, count in value_counts.items() for _ in range(count)]
    return [
        {"ogc_fid": fid, "highway": value, "wkb_geometry": POINT_WKB}
        for fid, value in enumerate(values)
    ]


def make_map_edit(edit_id, hours, edit_kind, ogc_fid, highway=None):
    row = {
        "edit_id": edit_id,
        "edited_at": at(hours),
        "edit_kind": edit_kind,
        "geom_type": "point",
        "ogc_fid": ogc_fid,
    }
    return row | {"highway": highway, "wkb_hex": highway and POINT_WKB.hex()}


def test_tag_value_requires_31_rows_regardless_of_geometry_validity(spark, tmp_path):
    rows = points(stop=31, crossing=30, yes=40)
    rows[0]["wkb_geometry"] = None
    input_dir = write_tables(tmp_path, map_points=rows)
    expected_counts = [("stop", 31, True), ("crossing", 30, False), ("yes", 40, False)]
    assert_same(
        features.tag_value_counts(spark, input_dir),
        [("point", "highway", *count) for count in expected_counts],
        3,
    )
    features_df = features.point_features_build(spark, input_dir).select(
        "ogc_fid", "feature_type"
    )
    assert_same(features_df, [(fid, "stop") for fid in range(1, 31)], 1)


def test_latest_edit_is_applied_and_can_move_tag_count_across_threshold(
    spark, tmp_path
):
    edit_rows = [
        make_map_edit(1, 2, "delete", 0),
        make_map_edit(2, 1, "modify", 0, "late"),
        make_map_edit(3, 1, "create", 99, "tied"),
    ]
    edit_rows += [make_map_edit(4, 1, "create", 99, "crossing")] * 2
    input_dir = write_tables(
        tmp_path, map_points=points(stop=31, crossing=30), map_edits=edit_rows
    )
    merged_df = edits.map_edits_merge(spark, input_dir).filter("ogc_fid IN (0, 1, 99)")
    assert_same(
        merged_df.select("ogc_fid", "edit_id", "highway"),
        [(1, None, "stop"), (99, 4, "crossing")],
        1,
    )
    counts_df = map_streams.stream_tag_counts(spark, input_dir).drop(
        "geom_type", "geo_feature"
    )
    assert_same(counts_df, [("stop", 31, 30, False), ("crossing", 30, 31, True)], 1)


def test_hourly_series_interpolates_three_hour_gaps_but_not_four(spark, tmp_path):
    rows = [
        make_reading(1, at(0), 10.0),
        make_reading(1, at(4), 20.0),
        make_reading(1, at(5) - TICK, 40.0),
        make_reading(1, at(9), 5.0),
    ]
    rows += [rows[1], make_reading(2, at(0), 1.0), make_reading(2, at(2500), 1.0)]
    series_df = readings.hourly_series(
        spark, write_tables(tmp_path, pm25_readings=rows)
    )
    sensor_1_rows = [
        (1, 10.0, "measured"),
        *((0, value, "interpolated") for value in (15.0, 20.0, 25.0)),
    ]
    sensor_1_rows += [
        (2, 30.0, "measured"),
        *[(0, None, "missing")] * 4,
        (1, 5.0, "measured"),
    ]
    sensor_2_rows = [
        (1, 1.0, "measured"),
        *[(0, None, "missing")] * 2499,
        (1, 1.0, "measured"),
    ]
    expected = [
        (n, at(hour), *row)
        for n, sensor_rows in ((1, sensor_1_rows), (2, sensor_2_rows))
        for hour, row in enumerate(sensor_rows)
    ]
    assert_same(series_df, expected, 2)


def test_gap_of_exactly_two_hours_does_not_end_episode_or_start_outage(spark, tmp_path):
    rows = [
        make_reading(1, at(0), 36.0),
        make_reading(1, at(2), 50.0),
        make_reading(1, at(4), 40.0),
        make_reading(1, at(6) + TICK, 40.0),
    ]
    rows += [
        make_reading(2, at(3), 40.0),
        make_reading(2, at(4), 40.0),
        make_reading(2, at(4) + TICK, 35.0),
        make_reading(3, at(4), None),
    ]
    input_dir = write_tables(tmp_path, pm25_readings=rows)
    assert_same(
        reading_streams.stream_pollution_episodes(spark, input_dir),
        [(1, at(0), at(4), 3, 50.0)],
        2,
    )
    assert_same(
        reading_streams.stream_sensor_outages(spark, input_dir),
        [(1, at(4), at(6) + TICK), (3, at(4), None)],
        2,
    )


def test_reading_exactly_one_day_late_is_included(spark, tmp_path):
    max_delay = timedelta(hours=24)
    rows = [
        make_reading(1, at(0), 0.0),
        make_reading(1, at(0), 0.0, max_delay),
        make_reading(1, at(0), 1000.0, max_delay),
    ]
    rows += [
        make_reading(1, at(0), 7.0, max_delay + TICK),
        make_reading(1, at(0), 1000.5),
        make_reading(1, at(0), math.nan),
    ]
    hourly_df = reading_streams.stream_hourly_pm25(
        spark, write_tables(tmp_path, pm25_readings=rows)
    )
    assert_same(hourly_df, [(1, at(0), 2, 500.0, 1000.0)], 2)


def test_variogram_and_nearest_sensor_distances(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sensor_locations=make_equator_locations(0, 0, 300, 3301),
        pm25_readings=[
            make_reading(n, at(0), level)
            for n, level in enumerate((10.0, 14.0, 20.0, 99.0), 1)
        ],
    )
    assert_same(
        air_quality.pm25_variogram(spark, input_dir),
        [(0, 1, 0.0, 8.0), (250, 2, 300.0, 34.0)],
        1,
        1e-6,
    )
    nearest_df = siting.nearest_sensors(spark, input_dir).filter("sensor_id = 3")
    assert_same(
        nearest_df, [(3, 1, 1, 300.0), (3, 2, 2, 300.0), (3, 3, 4, 3001.0)], 2, 1e-6
    )


def test_idw_clamps_distance_to_at_least_one_metre(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sensor_locations=make_equator_locations(0, 2, 1003),
        grid_points=make_equator_locations(0, 2500, key="grid_id"),
        pm25_readings=[
            make_reading(n, at(0), level)
            for n, level in enumerate((10.0, 20.0, 99.0), 1)
        ],
    )
    assert_same(
        air_quality.pm25_idw_grid(spark, input_dir), [(1, at(0), 2, 12.0)], 2, 1e-6
    )
    expected_errors = [(power, START.date(), 2, 10.0, 10.0) for power in (1, 2, 3)]
    assert_same(
        air_quality.idw_leave_one_out(spark, input_dir), expected_errors, 2, 1e-6
    )


def test_neighbourhood_jobs_with_clustered_and_isolated_sensors(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sensor_locations=make_equator_locations(0, 0, 400, 899, 5000),
        pm25_readings=[
            make_reading(n, at(0), level)
            for n, level in enumerate((10.0, 10.0, 10.0, 10.0, 60.0), 1)
        ],
    )
    assert_same(
        air_quality.neighbour_agreement(spark, input_dir),
        [(n, 1, 10.0, 10.0, 1.0) for n in range(1, 5)],
        1,
    )
    expected_hotspots = [
        *((n, 4, -2.0, "cold") for n in range(1, 5)),
        (5, 1, 2.0, "hot"),
    ]
    assert_same(air_quality.pm25_hotspots(spark, input_dir), expected_hotspots, 1)
    expected_clusters = [
        (1, "border", 3),
        (2, "border", 3),
        (3, "core", 3),
        (4, "border", 3),
        (5, "noise", None),
    ]
    assert_same(siting.sensor_density_clusters(spark, input_dir), expected_clusters, 1)


def test_spike_must_exceed_4x_and_stuck_value_must_last_four_hours(spark, tmp_path):
    rows = [
        make_reading(1, at(hour), value)
        for hour, value in enumerate((99.0, 10.0, 40.0, 10.0, 40.5, 10.0))
    ]
    for sensor_id, end_time in ((2, at(4)), (3, at(4) - TICK)):
        rows += [
            make_reading(sensor_id, observed_at, 7.0)
            for observed_at in (*map(at, (0, 0.5, 1, 2, 3)), end_time)
        ]
    faults_df = readings.reading_faults(
        spark, write_tables(tmp_path, pm25_readings=rows)
    )
    assert_same(
        faults_df,
        [(1, "spike", at(4), at(4), 40.5, 1), (2, "stuck", at(0), at(4), 7.0, 6)],
        3,
    )


def test_location_lines_are_classified_by_first_matching_rule(spark, tmp_path):
    status_by_line = {
        "1,180,85": "ok",
        " ": "blank",
        "1,,3,4": "field_count",
        "x,,3": "missing_value",
        "1.0,200,3": "bad_number",
        "1,180,85.001": "out_of_range",
        '"1", 1.8e2 ,85\r': "repeated_row",
        "1,0,0": "key_conflict",
    }
    numbered_lines = enumerate(["sensor_id,lon,lat", *status_by_line], 1)
    lines = [
        {"line_id": n, "file_name": "a.csv", "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]
    input_dir = write_tables(tmp_path, location_lines=lines)
    expected = [
        ("a.csv", status, 1, n) for n, status in enumerate(status_by_line.values(), 2)
    ]
    assert_same(locations.location_constraint_report(spark, input_dir), expected, 2)
    assert_same(
        locations.location_csv_import(spark, input_dir),
        [(1, 180.0, 85.0, "a.csv", 2)],
        1,
    )


def test_location_upsert_union_and_buffers_on_equator(spark, tmp_path):
    existing_rows = make_equator_locations(0, 0)
    incoming_rows = make_equator_locations(0, 1, 0)
    input_dir = write_tables(
        tmp_path, sensor_locations=existing_rows, extra_locations=incoming_rows
    )
    outcomes_df = locations.location_upsert(spark, input_dir).select(
        "sensor_id", "outcome"
    )
    assert_same(outcomes_df, [(1, "unchanged"), (2, "moved"), (3, "inserted")], 1)
    assert_same(
        locations.location_sets_union(spark, input_dir),
        [(1, 0, 0), (2, 0, 0), (2, DEGREES_PER_METRE, 0), (3, 0, 0)],
        3,
    )
    assert_same(locations.location_key_report(spark, input_dir), [(2, 2)], 1)
    # At the equator, one degree is 111,319.4908 metres in longitude and 110,574.2758 metres in latitude.
    for job, metres_per_lat_degree in (
        (buffers.planar_buffers, 111_319.4908),
        (buffers.geodesic_buffers, 110_574.2758),
    ):
        vertices_df = job(spark, input_dir).filter(
            "sensor_id = 1 AND buffer_size = 100 AND vertex_no IN (0, 8)"
        )
        expected = [(0, 100 / 111_319.4908, 0.0), (8, 0.0, 100 / metres_per_lat_degree)]
        assert_same(
            vertices_df.select("vertex_no", "vertex_lon", "vertex_lat"),
            expected,
            1,
            1e-11,
        )


def test_every_input_row_is_loaded_or_rejected(spark, data_dir, world, tmp_path):
    store = Store(spark, str(tmp_path))
    loaded_df = locations.location_csv_import(spark, data_dir, store.root).select(
        "file_name", "line_no"
    )
    rejected_df = (
        store.read("rejected_location_lines")
        .filter("reason IS NOT NULL")
        .select("file_name", "line_no")
    )
    lines = [
        (row["file_name"], row["line_no"])
        for row in world.table("location_lines")
        if row["line_no"] != 1
    ]
    assert sorted(collect_rows(loaded_df.union(rejected_df))) == sorted(lines)

    locations.location_upsert(spark, data_dir, store.root)
    accepted_ids = {location[0] for location in world.locations("extra_locations")}
    candidate_rejects = [
        (row["sensor_id"], "out_of_range") for row in world.table("extra_locations")
    ]
    assert_same(
        store.read("rejected_locations").drop("lon", "lat"),
        [r for r in candidate_rejects if r[0] not in accepted_ids],
        1,
    )

    n_loaded = (
        readings.readings_load(spark, data_dir, store.root)
        .selectExpr("sum(n_copies)")
        .first()[0]
    )
    rejection_counts = dict(
        store.read("rejected_readings").groupBy("reason").count().collect()
    )
    assert rejection_counts.keys() == {"missing", "not_a_number", "out_of_range"}
    assert n_loaded + sum(rejection_counts.values()) == len(
        world.table("pm25_readings")
    )
