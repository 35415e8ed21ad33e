"""Planar (Web Mercator) and geodesic (ground unit) metrics for building buffers and measuring shapes.

A buffer is a 32-gon whose vertex 0 lies due east of its centre. It is never stored as a polygon:
vertices are computed on demand from `lon`, `lat`, `buffer_size`, `lon_radius` and `datum`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from ambit.functions import ellipsoid, mercator
from ambit.functions.sql import double

BUFFER_SIDES = 32
SIDE_ANGLE = 2 * math.pi / BUFFER_SIDES


def buffer_area(radius: float) -> float:
    return BUFFER_SIDES / 2 * math.sin(SIDE_ANGLE) * radius**2


@dataclass(frozen=True)
class Metric:
    """SQL expressions over the columns of a buffer row.

    `datum` is a value precomputed per buffer for use in the other expressions, and `lon_radius` is the radius
    in degrees of longitude. `lat_at` converts an offset in metres north of the centre to a latitude, and
    `northing` is its inverse. `edge_length` and `edge_area` measure an edge given in degrees.
    """

    name: str
    datum: str
    lon_radius: str
    lat_at: Callable[[str], str]
    northing: Callable[[str], str]
    edge_length: Callable[[str, str, str, str], str]
    edge_area: Callable[[str, str, str, str], str]

    def vertex(self, index: str) -> tuple[str, str]:
        """Return the longitude and latitude of a vertex. Indices increase anticlockwise and wrap around."""
        angle = f"({index}) * {double(SIDE_ANGLE)}"
        return f"(lon + lon_radius * cos({angle}))", self.lat_at(
            f"(buffer_size * sin({angle}))"
        )

    def outline(self) -> tuple[str, str]:
        """Return the longitude and latitude arrays of the buffer's closed ring."""
        return tuple(
            f"transform(sequence(0, {BUFFER_SIDES}), k -> {coord})"
            for coord in self.vertex(f"k % {BUFFER_SIDES}")
        )

    def bearing(self, lon: str, lat: str) -> str:
        """Return a point's direction from the centre as a fractional vertex index: -16 (west) through 0 (east) to 16."""
        angle = f"atan2(abs({self.northing(lat)}) * lon_radius, ({lon} - lon) * buffer_size)"
        return f"({angle} * if({lat} >= lat, {double(1 / SIDE_ANGLE)}, {double(-1 / SIDE_ANGLE)}))"


PLANAR = Metric(
    name="planar",
    datum=mercator.y("lat"),
    lon_radius=mercator.lon("buffer_size"),
    lat_at=lambda metres: mercator.lat(f"(datum + {metres})"),
    northing=lambda lat: f"({mercator.y(lat)} - datum)",
    edge_length=mercator.edge_length,
    edge_area=mercator.edge_area,
)

GEODESIC = Metric(
    name="geodesic",
    datum=ellipsoid.meridional_radius("lat"),
    lon_radius=f"degrees(buffer_size / {ellipsoid.parallel_radius('lat')})",
    lat_at=lambda metres: f"(lat + degrees({metres} / datum))",
    northing=lambda lat: f"(radians({lat} - lat) * datum)",
    edge_length=ellipsoid.short_edge_length,
    edge_area=ellipsoid.edge_area,
)
