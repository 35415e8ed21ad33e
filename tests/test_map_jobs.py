"""Tests for feature tables and map-only jobs against brute-force reference implementations."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from ambit.functions import geometry
from ambit.plans import features, tiles
from ambit.plans import shapes as shape_jobs
from ambit.sources.store import Store
from ambit.sources.tables import read_layers
from tests.support import shapes
from tests.support.compare import assert_same, flatten_dict, collect_rows
from tests.support.world import TAGS, connected_components


@pytest.mark.parametrize("kind", TAGS)
def test_feature_tables_contain_frequent_specific_tags_with_valid_geometry(
    spark, data_dir, world, kind
):
    rows = collect_rows(getattr(features, f"{kind}_features_build")(spark, data_dir))
    expected = [
        (
            shape.fid,
            shape.row["osm_id"],
            *tag,
            shape.row["wkb_geometry"],
        )
        for shape, tags in world.features().items()
        for tag in tags
        if shape.kind == kind
    ]
    assert_same([row[1:] for row in rows], expected, 3)
    assert len({row[0] for row in rows}) == len(rows)


def parse_tags(text):
    """Parse a tag list into key-value pairs, one character at a time."""
    tokens = []
    structure = ""
    token = None
    escaped = False
    for character in text or "":
        if token is None:
            token, structure = (
                ("", structure) if character == '"' else (None, structure + character)
            )
        elif escaped or character not in '"\\':
            token, escaped = token + character, False
        elif character == "\\":
            escaped = True
        else:
            tokens = [*tokens, token]
            token = None
            structure = structure + '"'
    well_formed = token is None and structure == ",".join(['"=>"'] * (len(tokens) // 2))
    return (
        list(dict(reversed(list(zip(tokens[::2], tokens[1::2])))).items())
        if well_formed
        else []
    )


@pytest.mark.job(run=features.other_tags_features)
def test_features_from_other_tags(rows, world):
    frequent_tags = world.frequent(
        {shape: parse_tags(shape.row["other_tags"]) for shape in world.layers}
    )
    assert_same(
        rows,
        [
            (shape.kind, shape.fid, *tag)
            for shape, tags in frequent_tags.items()
            for tag in tags
        ],
        3,
    )


@pytest.mark.job(run=features.duplicate_features)
def test_detects_duplicates_regardless_of_encoding(rows, world):
    groups = defaultdict(list)
    for shape in world.usable():
        vertices = tuple(tuple(map(tuple, part)) for part in shape.parts)
        groups[
            shape.kind, vertices, *(shape.row[tag] for tag in TAGS[shape.kind])
        ].append(shape.fid)
    expected = [
        (key[0], fid, min(fids), len(fids))
        for key, fids in groups.items()
        for fid in fids
        if fid != min(fids)
    ]
    assert_same(rows, expected, 2)


@pytest.mark.job(run=features.land_use_patches)
def test_land_use_patches(rows, world):
    polygons = world.usable("polygon", landuse=...)
    bboxes = np.array([shape.box for shape in polygons]).reshape(-1, 4)
    edges = [
        (first.fid, second.fid)
        for first in polygons
        for second in (
            polygons[i]
            for i in np.flatnonzero(
                (
                    (bboxes[:, :2] <= first.box[2:]) & (bboxes[:, 2:] >= first.box[:2])
                ).all(1)
            )
        )
        if first.fid < second.fid
        and first.row["landuse"] == second.row["landuse"]
        and world.geometry(first).intersects(world.geometry(second))
    ]
    patches = connected_components([shape.fid for shape in polygons], edges)
    assert_same(
        rows,
        [(shape.fid, shape.row["landuse"], *patches[shape.fid]) for shape in polygons],
        1,
    )


def test_decode_returns_all_vertices_and_quarantines_unreadable_rows(
    spark, data_dir, world, tmp_path
):
    expected = [
        (shape.kind, shape.fid, part_no, ring_no, vertex_no, *vertex)
        for shape in world.layers
        for part_no, part in enumerate(shape.parts or [])
        for ring_no, ring in enumerate(part)
        for vertex_no, vertex in enumerate(ring)
    ]
    assert_same(shape_jobs.geometry_decode(spark, data_dir, str(tmp_path)), expected, 5)
    quarantined_df = (
        Store(spark, str(tmp_path))
        .read("unreadable_geometry")
        .select("geom_type", "ogc_fid")
    )
    assert_same(
        quarantined_df,
        [
            (shape.kind, shape.fid)
            for shape in world.layers
            if shape.status == "unreadable"
        ],
        2,
    )


def test_geometry_validity(spark, data_dir, world):
    validity_df = shape_jobs.geometry_validity(spark, data_dir).selectExpr(
        "geom_type", "ogc_fid", "status", "reason IS NULL"
    )
    assert_same(
        validity_df,
        [
            (shape.kind, shape.fid, shape.status, shape.status == "valid")
            for shape in world.layers
        ],
        2,
    )


@pytest.mark.job(run=shape_jobs.geometry_to_mercator)
def test_projection_preserves_structure_and_round_trips(rows, world):
    expected = [
        (
            shape.kind,
            shape.fid,
            len(shape.points),
            *shapes.project(np.reshape(shape.box, (2, 2))).ravel(),
        )
        for shape in world.usable()
    ]
    assert_same([row[:-1] for row in rows], expected, 2)
    unprojected = [
        (
            *row[:2],
            [
                [shapes.unproject(ring).tolist() for ring in part]
                for part in shapes.from_wkb(row[0], row[-1])
            ],
        )
        for row in rows
    ]
    assert_same(
        unprojected,
        [(shape.kind, shape.fid, shape.parts) for shape in world.usable()],
        2,
    )


@pytest.mark.job(run=shape_jobs.geometry_flip_axes)
def test_flip_axes_exports_canonical_wkb(rows, world):
    def to_flipped_wkb_hex(shape):
        parts = [
            [[vertex[::-1] for vertex in ring] for ring in part]
            for part in shape.parts
            if len(shape.points)
        ]
        return shapes.to_wkb(shape.kind, parts).hex().upper()

    expected = [
        (shape.kind, shape.fid, to_flipped_wkb_hex(shape))
        for shape in world.layers
        if shape.status == "valid"
    ]
    assert_same(rows, expected, 2)


@pytest.mark.job(run=shape_jobs.feature_measures)
def test_feature_lengths_and_areas(rows, world):
    def compute_measures(shape):
        if shape.kind == "polygon" or not len(shape.points):
            return [
                shapes.area(shape.parts if len(shape.points) else [], geodesic)
                for geodesic in (False, True)
            ]
        return [
            sum(length_fn(path[:-1], path[1:]).sum() for path in shape.paths)
            for length_fn in (shapes.planar_length, shapes.ground_length)
        ]

    expected = [
        (shape.kind, shape.fid, *compute_measures(shape))
        for shape in world.layers
        if shape.status == "valid" and shape.kind != "point"
    ]
    assert_same(rows, expected, 2, 1e-3)


@pytest.mark.job(run=shape_jobs.polygon_repair)
def test_repair_returns_valid_polygons_covering_enclosed_region(rows, world):
    invalid_by_fid = {
        shape.fid: shape
        for shape in world.layers
        if shape.kind == "polygon" and shape.status == "invalid"
    }
    assert sorted(row[0] for row in rows) == sorted(invalid_by_fid)
    for fid, area, blob in rows:
        parts = shapes.from_wkb("polygon", blob)
        assert world.jts.is_valid("polygon", parts)
        assert area == pytest.approx(shapes.area(parts), abs=1e-4)
        assert shapes.count_coverage_mismatches(invalid_by_fid[fid].parts, parts) == 0


def test_repair_handles_partition_with_only_empty_results(spark, samples):
    """In the smallest sample, some of the eight partitions hold one invalid polygon, which is empty after repair."""
    layer_df = read_layers(spark, str(samples / "sf0.001"), ["polygon"]).repartition(
        8, "ogc_fid"
    )
    repaired_df = (
        geometry.with_geometry(layer_df)
        .filter("status = 'invalid'")
        .withColumn("parts", geometry.repair_polygon("parts"))
    )
    assert (shapes.to_wkb("polygon", []),) in collect_rows(
        repaired_df.select(geometry.to_wkb("'polygon'", "parts"))
    )


def douglas_peucker_count(points, tolerance):
    distances = shapes.segment_distance(points[1:-1], points[0], points[-1])
    if not len(distances) or distances.max() <= tolerance:
        return 2
    split = distances.argmax() + 1
    return (
        douglas_peucker_count(points[: split + 1], tolerance)
        + douglas_peucker_count(points[split:], tolerance)
        - 1
    )


@pytest.mark.job(run=shape_jobs.line_simplify)
def test_simplified_lines_stay_within_tolerance_and_vertex_limit(rows, world):
    simplified = defaultdict(dict)
    for fid, part_no, vertex_no, *position in rows:
        simplified[fid, part_no][vertex_no] = position
    paths = {
        (shape.fid, part_no): path
        for shape in world.usable("line")
        for part_no, path in enumerate(shape.paths)
    }
    assert simplified.keys() == paths.keys()
    for key, path in paths.items():
        indices, points = sorted(simplified[key]), shapes.project(path)
        assert (indices[0], indices[-1]) == (0, len(path) - 1) and [
            simplified[key][i] for i in indices
        ] == path[indices].tolist()
        assert all(
            shapes.segment_distance(points[a:b], points[a], points[b]).max() <= 10
            for a, b in zip(indices, indices[1:])
        )
    assert sum(map(len, simplified.values())) <= 1.01 * sum(
        douglas_peucker_count(shapes.project(path), 10) for path in paths.values()
    )


@pytest.mark.job(run=tiles.cell_context)
def test_context_of_kilometre_cells(rows, world):
    totals, jts = defaultdict(float), world.jts
    for shape, tags in world.features().items():
        cells = np.floor(shapes.project(shape.points) / 1000).astype(int)
        value_by_cell = dict.fromkeys(map(tuple, cells.tolist()), 1.0)
        if shape.kind != "point" and value_by_cell:
            full_geom = jts.read(
                shape.kind,
                [[shapes.project(ring) for ring in part] for part in shape.parts],
            )
            geoms = [full_geom]
            if shape.kind == "line" and len(value_by_cell) > 1:
                geoms = [
                    jts.read("line", [[shapes.project(path[i : i + 2])]])
                    for path in shape.paths
                    for i in range(len(path) - 1)
                ]
            is_single_cell = len(value_by_cell) == 1
            for x, y in product(
                *(range(low, high + 1) for low, high in zip(cells.min(0), cells.max(0)))
            ):
                cell_polygon = (
                    None
                    if is_single_cell
                    else jts.polygon(
                        shapes.make_rectangle(
                            1000 * x, 1000 * y, 1000 * x + 1000, 1000 * y + 1000
                        )
                    )
                )
                clipped = (
                    geoms
                    if is_single_cell
                    else [jts.intersection(geom, cell_polygon) for geom in geoms]
                )
                value_by_cell[x, y] = sum(
                    geom.getLength() if shape.kind == "line" else geom.getArea()
                    for geom in clipped
                )
        for (cell, value), tag in product(value_by_cell.items(), tags):
            totals[*cell, shape.kind, *tag] += value
    assert_same(rows, [row for row in flatten_dict(totals) if row[-1] >= 0.01], 5, 1e-4)


def test_tile_store_indexes_by_tile_and_reads_region_without_duplicates(
    spark, data_dir, world, tmp_path
):
    def lonlat_to_tile(lon, lat):
        x = 4096 * (lon + 180) / 360
        y = 2048 * (
            1 - math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)) / math.pi
        )
        return [min(max(math.floor(value), 0), 4095) for value in (x, y)]

    expected = []
    for shape in world.usable():
        (left, bottom), (right, top) = lonlat_to_tile(*shape.box[:2]), lonlat_to_tile(
            *shape.box[2:]
        )
        expected += [
            (x, y, shape.kind, shape.fid, (x, y) == (left, top))
            for x, y in product(range(left, right + 1), range(top, bottom + 1))
        ]
    assert_same(tiles.feature_tile_store(spark, data_dir, str(tmp_path)), expected, 4)

    bbox_min = np.array([9.7, 49.8])
    bbox_max = np.array([10.004, 50.3])
    region_df = tiles.read_region(
        Store(spark, str(tmp_path)), *bbox_min, *bbox_max
    ).select("geom_type", "ogc_fid")
    assert_same(
        region_df,
        [
            (shape.kind, shape.fid)
            for shape in world.usable()
            if (shape.box[:2] <= bbox_max).all() and (shape.box[2:] >= bbox_min).all()
        ],
        2,
    )
