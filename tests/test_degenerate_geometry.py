"""Test the spatial operators against JTS on degenerate input: vertices exactly on edges and overlapping edges."""

from itertools import combinations

import numpy as np
import pytest

from ambit.functions import geometry
from ambit.functions.metrics import GEODESIC, PLANAR
from ambit.operators.buffers import build_buffers
from ambit.operators.overlay import overlay, intersection_boundaries
from ambit.operators.touching import link_touching_polygons
from ambit.sources.tables import create_small_df
from tests.support import shapes
from tests.support.compare import assert_same, collect_rows
from tests.support.tables import create_shapes_df

# Both are exactly representable in binary and in seven decimal places, so rounding preserves collinearity.
ORIGIN, STEP = np.array([-8.0, 40.0]), 2**-7


def filter_above_threshold(threshold, rows):
    return [row for row in rows if row[-1] > threshold]


@pytest.fixture(scope="module")
def polygons(jts):
    return [
        parts
        for parts in shapes.generate_lattice_polygons(300, ORIGIN, STEP, 6)
        if jts.is_valid("polygon", parts)
    ]


@pytest.fixture(scope="module")
def polygon_table(spark, polygons):
    return create_shapes_df(spark, [("polygon", parts) for parts in polygons])


def test_touching_polygons(spark, jts, polygons):
    offsets = STEP * 4 * np.random.default_rng(8).integers(0, 7, (len(polygons), 2))
    translated = [
        [[ring + offset for ring in part] for part in parts]
        for parts, offset in zip(polygons, offsets)
    ]
    geometries = [jts.read("polygon", parts) for parts in translated]
    expected = {
        (a, b)
        for a, b in combinations(range(len(translated)), 2)
        if geometries[a].intersects(geometries[b])
    }
    links_df = link_touching_polygons(
        create_shapes_df(
            spark, [("polygon", parts) for parts in translated]
        ).selectExpr("*", "1 AS use"),
        "use",
    )
    assert {tuple(sorted(link)) for link in collect_rows(links_df)} == expected


@pytest.mark.parametrize("metric", [PLANAR, GEODESIC], ids=lambda metric: metric.name)
def test_overlay_with_vertices_on_buffer_boundary_and_axes(spark, jts, metric):
    rng = np.random.default_rng(9)
    centre = np.array([-123.61, 33.79])
    geodesic = metric is GEODESIC
    boundary = shapes.make_buffer_ring(*centre, 100, geodesic)
    vertices = np.vstack(
        [
            boundary[:32:2],
            (boundary[:8] + boundary[1:9]) / 2,
            3 * boundary[16:18] - 2 * boundary[15:17],
            2 * boundary[:32:4] - centre,
            centre,
        ]
    )
    rings = (
        vertices[rng.choice(len(vertices), rng.integers(3, 7), replace=False)].tolist()
        for _ in range(3000)
    )
    polygons = [
        parts
        for parts in ([[ring + ring[:1]]] for ring in rings)
        if jts.is_valid("polygon", parts)
    ]
    intersections = (
        jts.parts(jts.intersection(jts.read("polygon", parts), jts.polygon(boundary)))
        for parts in polygons
    )
    expected = filter_above_threshold(
        0.01, enumerate(shapes.area(parts, geodesic) for parts in intersections)
    )

    buffers_df = build_buffers(
        create_small_df(spark, [centre.tolist()], "lon double, lat double"),
        [100],
        metric,
    )
    polygons_df = create_shapes_df(spark, [("polygon", parts) for parts in polygons])
    assert_same(
        filter_above_threshold(
            0.01,
            collect_rows(overlay(buffers_df, polygons_df).select("ogc_fid", "value")),
        ),
        expected,
        1,
        1e-3,
    )
    intersections_df = intersection_boundaries(buffers_df, polygons_df).withColumn(
        "parts", geometry.polygons_from_edges("boundary")
    )
    areas = collect_rows(
        intersections_df.selectExpr("ogc_fid", geometry.area("parts", metric))
    )
    assert_same(filter_above_threshold(0.01, areas), expected, 1, 1e-3)
