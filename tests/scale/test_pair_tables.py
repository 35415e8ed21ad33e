import numpy as np

from ambit.plans.context import geodesic_pair_measures
from tests.support import shapes
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import write_tables


def test_pairs_are_written_once_without_shuffle_when_locations_exceed_broadcast_threshold(
    spark, tmp_path, limits
):
    sensors = [
        {"sensor_id": n, "lon": 10.0, "lat": 50 + max(n, 3) / 1e7} for n in range(400)
    ]
    stop_wkb = shapes.to_wkb("point", [[[(10.0, 50.0)]]])
    points = [
        {"ogc_fid": n, "highway": "stop", "wkb_geometry": stop_wkb} for n in range(100)
    ]
    data_dir = write_tables(tmp_path, sensor_locations=sensors, map_points=points)
    with limits(broadcastBytes=10_000), measured(spark) as io_metrics:
        actual = collect_rows(
            geodesic_pair_measures(spark, data_dir, kinds=["point"], radii=[100])
        )
    expected = [
        (*sensor.values(), 100, "point", point["ogc_fid"], "highway", "stop", 1)
        for sensor in sensors
        for point in points
    ]
    assert_same(actual, expected, 7)
    assert io_metrics.rows + io_metrics.rows_written < 1.5 * len(actual)


def test_dense_pairs_compress_well_regardless_of_feature_order(spark, tmp_path):
    rng = np.random.default_rng(3)
    origin = np.array([10.0, 50.0])
    extent = np.array([0.02, 0.0125])
    sensor_coords, point_coords = (
        (origin + rng.random((count, 2)) * extent).tolist() for count in (150, 12_000)
    )
    sensors = [
        {"sensor_id": n, "lon": lon, "lat": lat}
        for n, (lon, lat) in enumerate(sensor_coords)
    ]
    points = [
        {
            "ogc_fid": n,
            "highway": "stop",
            "wkb_geometry": shapes.to_wkb("point", [[[tuple(position)]]]),
        }
        for n, position in enumerate(point_coords)
    ]
    data_dir = write_tables(tmp_path, sensor_locations=sensors, map_points=points)
    n_pairs = geodesic_pair_measures(
        spark, data_dir, str(tmp_path / "out"), kinds=["point"], radii=[500]
    ).count()
    n_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "out/point_pairs").rglob("*.parquet")
    )
    assert n_bytes < 0.75 * n_pairs
