"""Test nearest features, road corridors, land cover, exposure and kriging against a brute-force reference."""

from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from ambit.functions import geometry
from ambit.plans import exposure
from ambit.sources.store import Store
from ambit.sources.tables import read_sensors
from tests.support import shapes
from tests.support.compare import assert_same


def project_parts(parts):
    return [
        [shapes.project(np.array(ring)).tolist() for ring in part] for part in parts
    ]


@pytest.fixture(scope="module")
def in_mercator(jts):
    return cache(lambda shape: jts.read(shape.kind, project_parts(shape.parts)))


@pytest.fixture(scope="module")
def by_type(world):
    groups = defaultdict(list)
    for shape, tags in world.features().items():
        for tag in tags if len(shape.points) else ():
            groups[shape.kind, *tag].append(shape)
    return {
        feature_key: (group, np.array([project_bbox(shape.box) for shape in group]))
        for feature_key, group in groups.items()
    }


def project_bbox(bbox):
    return shapes.project(np.reshape(bbox, (2, 2)))


def bbox_distances(bboxes, bbox):
    return np.linalg.norm(
        np.maximum(np.maximum(bboxes[:, 0] - bbox[1], bbox[0] - bboxes[:, 1]), 0),
        axis=1,
    )


def test_home_exposure_uses_nearest_sensor_per_day_and_overwrites_reprocessed_days(
    spark, data_dir, world, in_mercator, tmp_path
):
    hourly_pdf = world.hourly_means.reset_index()
    positions = {sensor_id: position for sensor_id, *position in world.locations()}
    daily_means = (
        hourly_pdf.groupby([hourly_pdf.hour.dt.date, "sensor_id"])
        .pm25.agg(["mean", "size"])
        .query("size >= 18")["mean"]
    )
    homes = world.usable(
        "polygon", building=["house", "residential", "apartments", "detached"]
    )
    centroids = [
        (centroid.getX(), centroid.getY())
        for centroid in (in_mercator(home).getCentroid() for home in homes)
    ]
    expected = []
    for day, means in daily_means.groupby(level=0):
        sensor_ids = means.index.get_level_values(1)
        sensor_coords = shapes.project(
            np.array([positions[sensor_id] for sensor_id in sensor_ids])
        )
        distance_matrix = np.linalg.norm(
            np.array(centroids)[:, None] - sensor_coords, axis=2
        )
        for home, distances in zip(homes, distance_matrix):
            nearest = np.argmax(distances <= distances.min() + 1e-6)
            expected.append(
                (
                    home.fid,
                    day,
                    sensor_ids[nearest],
                    distances[nearest],
                    means.iloc[nearest],
                )
            )
    store = Store(spark, str(tmp_path))
    assert_same(
        exposure.home_daily_exposure(spark, data_dir, store.root), expected, 2, 1e-4
    )

    day, empty_sensors_df = expected[0][1], read_sensors(spark, data_dir).limit(0)
    reprocessed_df = exposure.store_exposure(
        store, empty_sensors_df, exposure.read_home_centroids(spark, data_dir), [day]
    )
    assert_same(reprocessed_df, [row for row in expected if row[1] != day], 2, 1e-4)


@pytest.mark.job(run=exposure.pm25_kriging_grid)
def test_kriging_uses_sixteen_nearest_sensors(rows, world):
    sensors = sorted(
        location for location in world.locations() if location[0] in world.levels
    )
    sensor_coords = np.array([sensor[1:] for sensor in sensors])
    levels = np.array([world.levels[s[0]] for s in sensors])
    distance_matrix = shapes.haversine_distance(sensor_coords[:, None], sensor_coords)
    i, j = np.nonzero(np.triu(distance_matrix < 3000, 1))
    lags = distance_matrix[i, j]
    semivariances = (levels[i] - levels[j]) ** 2 / 2

    def variogram(distance, range_m, partial_sill_ratio):
        return levels.var() * (1 - partial_sill_ratio * np.exp(-distance / range_m))

    def weighted_squared_error(params):
        bin_masks = [lags // 250 == bin_index for bin_index in np.unique(lags // 250)]
        return sum(
            mask.sum()
            * (variogram(lags[mask].mean(), *params) - semivariances[mask].mean()) ** 2
            for mask in bin_masks
        )

    best_params = min(
        product(range(100, 3001, 100), np.arange(1, 10) / 10),
        key=weighted_squared_error,
    )
    expected = []
    for grid_id, *position in world.locations("grid_points"):
        distances = shapes.haversine_distance(np.array(position), sensor_coords)
        nearest = np.argsort(distances, kind="stable")[:16]
        kriging_matrix = np.pad(
            variogram(distance_matrix[nearest][:, nearest], *best_params),
            (0, 1),
            constant_values=1,
        ) * (1 - np.eye(len(nearest) + 1))
        rhs = np.append(variogram(distances[nearest], *best_params), 1)
        weights = np.linalg.solve(kriging_matrix, rhs)
        expected.append(
            (grid_id, weights[:-1] @ levels[nearest], weights @ rhs, *best_params)
        )
    assert_same(rows, expected, 1, 1e-6)
