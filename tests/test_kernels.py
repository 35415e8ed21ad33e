"""Tests for the numpy kernels on random geometries. Small-lattice vertices make touches and overlaps common."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambit.kernels import wkb
from ambit.kernels.graph import component_roots
from tests.support import shapes
from tests.support.odd_rows import INVALID_POLYGONS, VALID_POLYGONS
from tests.support.world import connected_components

NUMBERS = st.floats(allow_nan=False)
PATHS = st.lists(st.tuples(NUMBERS, NUMBERS), max_size=5)
PARTS = {
    "point": st.tuples(NUMBERS, NUMBERS).map(lambda vertex: [[vertex]]),
    "line": PATHS.map(lambda path: [path]),
    "polygon": st.lists(PATHS, max_size=3),
}
GEOMETRIES = st.sampled_from(list(PARTS)).flatmap(
    lambda kind: st.tuples(st.just(kind), st.lists(PARTS[kind], max_size=3))
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def decode(kind, blobs):
    return wkb.decode(pa.array([kind] * len(blobs)), pa.array(blobs, pa.binary()))


def encode(kind, parts):
    return wkb.encode(pa.array([kind] * len(parts)), parts).to_pylist()


@deterministic_settings
@given(GEOMETRIES, st.sampled_from("<>"), st.booleans())
def test_wkb_round_trip_is_exact_for_any_encoding(geometry, byte_order, srid):
    kind, parts = geometry
    decoded = decode(
        kind,
        [None, shapes.to_wkb(kind, parts, byte_order, srid, single=len(parts) == 1)],
    )
    assert encode(kind, decoded.field("parts")[1:]) == [shapes.to_wkb(kind, parts)]


@deterministic_settings
@given(GEOMETRIES, st.integers(0), st.binary(max_size=4))
def test_corrupt_wkb_does_not_fail_batch(geometry, offset, noise):
    kind, parts = geometry
    blob = shapes.to_wkb(kind, parts)
    offset %= len(blob)
    # Corrupt the WKB in two ways: truncate it, and overwrite part of it with random bytes.
    corrupted = [blob[:offset], blob[:offset] + noise + blob[offset + len(noise) :]]
    readable = [
        status != "unreadable"
        for status in decode(kind, corrupted).field("status").to_pylist()
    ]
    assert not readable[0] and (
        shapes.from_wkb(kind, corrupted[1]) is not None or not readable[1]
    )


def test_polygon_validity_for_known_cases():
    cases = VALID_POLYGONS | INVALID_POLYGONS
    statuses = decode(
        "polygon", [shapes.to_wkb("polygon", parts) for parts in cases.values()]
    ).field("status")
    assert dict(zip(cases, statuses.to_pylist())) == {
        name: "valid" if name in VALID_POLYGONS else "invalid" for name in cases
    }


@pytest.mark.parametrize(
    ("origin", "step"), [((0, 0), 1), ((-123.4567, 33.1234), 0.0001)]
)
def test_polygon_validity_matches_jts(jts, origin, step):
    polygons = shapes.generate_lattice_polygons(4000, origin, step, seed=1)
    statuses = (
        decode("polygon", [shapes.to_wkb("polygon", parts) for parts in polygons])
        .field("status")
        .to_pylist()
    )
    assert [
        parts
        for parts, status in zip(polygons, statuses)
        if (status == "valid") != jts.is_valid("polygon", parts)
    ] == []


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_component_roots(edges):
    expected = connected_components(range(20), edges)
    assert component_roots(20, *np.array(edges).T).tolist() == [
        expected[node][0] for node in range(20)
    ]


def make_ring_edges(*vertices):
    return [(*start, *end) for start, end in zip(vertices, vertices[1:] + vertices[:1])]
