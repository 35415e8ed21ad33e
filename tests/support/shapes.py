"""Geometry helpers on nested lists (parts > rings > (x, y) vertices), with a standalone WKB reader and writer."""

import math
import struct

import numpy as np

WKB_TYPE_CODES = {"point": 1, "line": 2, "polygon": 3}
EARTH_RADIUS = 6378137.0
ECCENTRICITY_SQUARED = 1 - (1 - 1 / 298.257223563) ** 2


def to_wkb(kind, parts, order="<", srid=False, single=False):
    def encode_header(type_code, with_srid):
        type_bytes = (
            struct.pack(f"{order}II", type_code | 0x20000000, 4326)
            if with_srid
            else struct.pack(f"{order}I", type_code)
        )
        return bytes([order == "<"]) + type_bytes

    def encode_sequence(items):
        return struct.pack(f"{order}I", len(items)) + b"".join(items)

    def encode_part(part):
        rings = [
            [struct.pack(f"{order}dd", *vertex) for vertex in ring] for ring in part
        ]
        if kind == "point":
            return rings[0][0]
        return (
            encode_sequence(rings[0])
            if kind == "line"
            else encode_sequence([encode_sequence(ring) for ring in rings])
        )

    if single:
        return encode_header(WKB_TYPE_CODES[kind], srid) + encode_part(parts[0])
    return encode_header(WKB_TYPE_CODES[kind] + 3, srid) + encode_sequence(
        [
            encode_header(WKB_TYPE_CODES[kind], False) + encode_part(part)
            for part in parts
        ]
    )


def from_wkb(kind, wkb, collections=False):
    """Parse WKB into parts, or return None if unreadable. With `collections`, skip members of other geometry types."""
    remaining = memoryview(wkb)

    def unpack(fmt):
        nonlocal remaining
        values, remaining = (
            struct.unpack_from(fmt, remaining),
            remaining[struct.calcsize(fmt) :],
        )
        return values

    def read_geometry():
        order = "><"[unpack("B")[0]]
        (type_code,) = unpack(f"{order}I")
        if type_code & 0x20000000:
            unpack("<I")
        type_code &= ~0x20000000
        if not collections and type_code not in (
            WKB_TYPE_CODES[kind],
            WKB_TYPE_CODES[kind] + 3,
        ):
            raise ValueError(type_code)

        def read_sequence(read_item):
            return [read_item() for _ in range(unpack(f"{order}I")[0])]

        def read_ring():
            return read_sequence(lambda: unpack(f"{order}dd"))

        if type_code > 3:
            return [part for member in read_sequence(read_geometry) for part in member]
        part = (
            [[unpack(f"{order}dd")]]
            if type_code == 1
            else [read_ring()] if type_code == 2 else read_sequence(read_ring)
        )
        return [part] if type_code == WKB_TYPE_CODES[kind] else []

    try:
        parts = read_geometry()
    except (struct.error, IndexError, ValueError):
        return None
    return None if len(remaining) else parts


def make_rectangle(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def generate_lattice_polygons(count, origin, step, seed):
    """Generate random, possibly invalid polygons with vertices on a 9x9 lattice."""
    rng = np.random.default_rng(seed)

    def make_ring(extent, n_vertices):
        vertices = rng.integers(0, 9 - extent, 2) + rng.integers(
            0, extent + 1, (n_vertices, 2)
        )
        return [
            tuple(vertex)
            for vertex in np.round(
                origin + step * vertices[[*range(n_vertices), 0]], 7
            ).tolist()
        ]

    shell = make_rectangle(*origin, *np.round(np.add(origin, 8 * step), 7).tolist())
    factories = (
        lambda: [[make_ring(8, rng.integers(3, 9))]],
        lambda: [[shell, *(make_ring(4, 3) for _ in range(rng.integers(1, 4)))]],
        lambda: [[make_ring(4, 3)] for _ in range(rng.integers(2, 4))],
        lambda: [[shell, make_ring(8, 4)], [make_ring(2, 3)]],
    )
    return [factories[i % len(factories)]() for i in range(count)]


def get_vertices(parts):
    return np.array(
        [vertex for part in parts for ring in part for vertex in ring], float
    ).reshape(-1, 2)


def project(points):
    points = np.asarray(points, float)
    return EARTH_RADIUS * np.stack(
        [
            np.radians(points[..., 0]),
            np.log(np.tan(math.pi / 4 + np.radians(points[..., 1]) / 2)),
        ],
        -1,
    )


def unproject(points):
    points = np.asarray(points, float) / EARTH_RADIUS
    return np.degrees(
        np.stack([points[..., 0], np.arctan(np.sinh(points[..., 1]))], -1)
    )


def make_regular_ring(radius):
    angles = np.arange(33) % 32 * math.pi / 16
    return radius * np.column_stack([np.cos(angles), np.sin(angles)])


def make_buffer_ring(lon, lat, radius, geodesic=False):
    if not geodesic:
        return unproject(project((lon, lat)) + make_regular_ring(radius))
    w = math.sqrt(1 - ECCENTRICITY_SQUARED * math.sin(math.radians(lat)) ** 2)
    return (lon, lat) + np.degrees(
        make_regular_ring(radius)
        / (
            EARTH_RADIUS * math.cos(math.radians(lat)) / w,
            EARTH_RADIUS * (1 - ECCENTRICITY_SQUARED) / w**3,
        )
    )


def cross(u, v):
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


def _zone_area(lat):
    sin_lat = np.sin(np.radians(lat))
    e = math.sqrt(ECCENTRICITY_SQUARED)
    return (
        EARTH_RADIUS**2
        * (1 - ECCENTRICITY_SQUARED)
        / 2
        * (
            sin_lat / (1 - ECCENTRICITY_SQUARED * sin_lat**2)
            + np.arctanh(e * sin_lat) / e
        )
    )


def ring_area(ring, geodesic=False):
    ring = np.asarray(ring, float).reshape(-1, 2)
    if not geodesic:
        offsets = project(ring) - project(ring[:1])
        return abs(cross(offsets[:-1], offsets[1:]).sum()) / 2
    nodes, weights = np.polynomial.legendre.leggauss(8)
    zone_areas = _zone_area(
        ring[:-1, 1:] + np.diff(ring[:, 1:], axis=0) * (nodes + 1) / 2
    ) - _zone_area(ring[:1, 1:])
    return abs(np.radians(np.diff(ring[:, 0])) @ zone_areas @ weights) / 2


def area(parts, geodesic=False):
    return float(
        sum(
            ring_area(ring, geodesic) * (-1 if ring_index else 1)
            for part in parts
            for ring_index, ring in enumerate(part)
        )
    )


def ground_length(starts, ends):
    """Approximate geodesic lengths from chords through the ellipsoid. Accurate for edges up to about 100 km."""

    def to_ecef(points):
        lon = np.radians(points[:, 0])
        lat = np.radians(points[:, 1])
        normal_radius = EARTH_RADIUS / np.sqrt(
            1 - ECCENTRICITY_SQUARED * np.sin(lat) ** 2
        )
        return normal_radius * np.array(
            [
                np.cos(lat) * np.cos(lon),
                np.cos(lat) * np.sin(lon),
                (1 - ECCENTRICITY_SQUARED) * np.sin(lat),
            ]
        )

    return (
        2
        * EARTH_RADIUS
        * np.arcsin(
            np.linalg.norm(to_ecef(ends) - to_ecef(starts), axis=0) / 2 / EARTH_RADIUS
        )
    )


def planar_length(starts, ends):
    return np.linalg.norm(project(ends) - project(starts), axis=-1)


def haversine_distance(first, second):
    first = np.asarray(first, float)
    second = np.asarray(second, float)
    haversines = np.sin(np.radians(second - first) / 2) ** 2
    cos_product = np.cos(np.radians(first[..., 1])) * np.cos(np.radians(second[..., 1]))
    return (
        2
        * 6371008.8
        * np.arcsin(
            np.sqrt(
                np.minimum(1, haversines[..., 1] + cos_product * haversines[..., 0])
            )
        )
    )


def segment_distance(point, starts, ends):
    deltas = ends - starts
    t = np.clip(
        ((point - starts) * deltas).sum(-1) / np.maximum((deltas**2).sum(-1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(point - starts - t[..., None] * deltas, axis=-1)


def covers(parts, points):
    """Return a point-in-polygon mask for arbitrary rings: apply the even-odd rule, subtract holes and union parts."""

    def ring_contains(ring):
        starts = np.array(
            [
                vertex
                for vertex in ring
                if math.isfinite(vertex[0]) and abs(vertex[1]) < 90
            ]
        ).reshape(-1, 2)
        ends = np.roll(starts, -1, axis=0)
        spans_y = (starts[:, 1] > points[:, 1:]) != (ends[:, 1] > points[:, 1:])
        return (
            spans_y
            & (
                cross(ends - starts, points[:, None] - starts) * (ends - starts)[:, 1]
                > 0
            )
        ).sum(1) % 2 == 1

    inside = np.zeros(len(points), bool)
    for shell, *holes in filter(None, parts):
        inside |= ring_contains(shell) & ~np.any(
            [ring_contains(hole) for hole in holes], axis=0
        )
    return inside


def count_coverage_mismatches(first, second, n_points=2000):
    """Sample points in the combined bounding box of two polygons and count those covered by exactly one."""
    vertices = np.concatenate([get_vertices(first), get_vertices(second)])
    vertices = vertices[np.isfinite(vertices).all(1)]
    points = np.random.default_rng(0).uniform(
        vertices.min(0), vertices.max(0), (n_points, 2)
    )
    return int((covers(first, points) != covers(second, points)).sum())


class JtsReference:
    """Reference implementation backed by the JTS geometry library bundled with Spark."""

    def __init__(self, spark):
        package = spark._jvm.org.locationtech.jts
        self._reader = package.io.WKBReader()
        self._writer = package.io.WKBWriter()
        self._overlay = package.operation.overlayng.OverlayNGRobust.overlay

    def read(self, kind, parts):
        return self._reader.read(to_wkb(kind, parts))

    def polygon(self, ring):
        return self.read("polygon", [[ring]])

    def intersection(self, first, second):
        return self._overlay(first, second, 1)

    def union(self, first, second):
        return self._overlay(first, second, 2)

    def parts(self, geometry, kind="polygon"):
        return from_wkb(kind, bytes(self._writer.write(geometry)), collections=True)

    def is_valid(self, kind, parts):
        points = get_vertices(parts)
        rings = [ring for part in parts for ring in part]
        if not len(points):
            return True
        if not (np.isfinite(points).all() and (abs(points[:, 1]) < 90).all()):
            return False
        if kind != "polygon":
            return kind == "point" or all(len(set(ring)) > 1 for ring in rings)
        return (
            all(len(ring) > 3 and ring[0] == ring[-1] for ring in rings)
            and self.read(kind, parts).isValid()
        )
