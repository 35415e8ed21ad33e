"""Tests for sensor network siting jobs against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from ambit.operators.buffers import distinct_positions
from ambit.operators.voronoi import compute_cell_areas
from ambit.plans import buffers, siting
from ambit.sources.location_csv import read_location_csv
from ambit.sources.tables import read_sensors
from tests.support import shapes
from tests.support.compare import assert_same, flatten_dict

# In square metres. A one-ULP error in a projected coordinate rotates the boundary between two sensors
# a metre apart enough to shift this much area over a kilometre.
AREA_TOLERANCE = 2e-3


def clipped_area(ring, normals, offsets):
    """Return the area of a convex ring clipped to the half-planes dot(point, normal) <= offset."""
    for normal, offset in zip(normals, offsets):
        excess = ring @ normal - offset
        if (excess > 0).any():
            clipped = []
            for a, b, excess_a, excess_b in zip(ring, ring[1:], excess, excess[1:]):
                clipped += [a] if excess_a <= 0 else []
                clipped += (
                    [a + (b - a) * excess_a / (excess_a - excess_b)]
                    if (excess_a <= 0) != (excess_b <= 0)
                    else []
                )
            ring = np.array(clipped + clipped[:1]).reshape(-1, 2)
    return shapes.cross(ring[:-1], ring[1:]).sum() / 2


@pytest.mark.job(run=buffers.buffer_overlaps)
def test_buffer_overlaps(rows, world):
    sensors = sorted(world.locations())
    ring = shapes.make_regular_ring(500)
    centres = shapes.project([sensor[1:] for sensor in sensors])
    normals = (ring[:-1] + ring[1:]) / 2
    expected = []
    for i, j in zip(
        *np.nonzero(
            np.triu(np.linalg.norm(centres[:, None] - centres, axis=2) < 1000, 1)
        )
    ):
        area = clipped_area(
            ring, normals, (normals * (normals + (centres[j] - centres[i]))).sum(1)
        )
        if area >= 1:
            expected.append(
                (
                    sensors[i][0],
                    sensors[j][0],
                    area,
                    area / (4e6 * math.sin(math.pi / 16)),
                )
            )
    assert_same(rows, expected, 2, 1e-6)


def voronoi_areas(world):
    positions = list({location[1:] for location in world.locations()})
    centres, areas = shapes.project(positions), {}
    for position, centre in zip(positions, centres):
        neighbours = (centres - centre)[
            np.linalg.norm(centres - centre, axis=1) <= 2000
        ]
        areas[position] = clipped_area(
            shapes.make_regular_ring(1000), neighbours, (neighbours**2).sum(1) / 2
        )
    return areas


@pytest.mark.job(run=siting.sensor_service_areas)
def test_service_areas(rows, world):
    areas = voronoi_areas(world)
    sensor_counts = Counter(location[1:] for location in world.locations())
    expected = [
        (
            location[0],
            sensor_counts[location[1:]],
            areas[location[1:]] / sensor_counts[location[1:]],
        )
        for location in world.locations()
    ]
    assert_same(rows, expected, 1, AREA_TOLERANCE)


def test_voronoi_areas_are_unchanged_when_neighbours_are_batched(
    spark, data_dir, world
):
    assert_same(
        compute_cell_areas(
            distinct_positions(read_sensors(spark, data_dir)), 1000, rivals_at_once=8
        ),
        flatten_dict(voronoi_areas(world)),
        2,
        AREA_TOLERANCE,
    )


def test_thinning_matches_sequential_reference(spark, data_dir, world, tmp_path):
    retained, expected = [], []
    for sensor_id, *position in sorted(world.locations()):
        nearby = np.flatnonzero(
            shapes.haversine_distance(
                position, np.reshape([other[1:] for other in retained], (-1, 2))
            )
            <= 500
        )
        expected.append(
            (
                sensor_id,
                not len(nearby),
                retained[nearby[0]][0] if len(nearby) else sensor_id,
            )
        )
        retained += [] if len(nearby) else [(sensor_id, *position)]
    assert_same(siting.sensor_thinning(spark, data_dir, str(tmp_path)), expected, 1)
    assert_same(
        read_location_csv(spark, str(tmp_path / "kept_sensors" / "version=1")),
        retained,
        3,
    )


@pytest.mark.job(run=siting.sensor_placement)
def test_placement_is_greedy(rows, world):
    buildings = np.array(
        [
            np.reshape(shape.box, (2, 2)).mean(0)
            for shape in world.usable("polygon", building=...)
        ]
    )
    for _, *position in world.locations():
        buildings = buildings[shapes.haversine_distance(position, buildings) > 500]
    candidates = sorted(world.locations("grid_points"))
    expected = []
    for pick_no in range(1, 11):
        coverage = [
            shapes.haversine_distance(candidate[1:], buildings) <= 500
            for candidate in candidates
        ]
        best_idx = np.argmax(np.sum(coverage, axis=1))
        if coverage[best_idx].any():
            buildings = buildings[~coverage[best_idx]]
            expected.append(
                (
                    pick_no,
                    candidates[best_idx][0],
                    coverage[best_idx].sum(),
                    len(buildings),
                )
            )
    assert_same(rows, expected, 1)
