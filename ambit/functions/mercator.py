"""Conversions between Web Mercator (EPSG:3857) and degrees (EPSG:4326), and projected measures of lon/lat edges."""

from __future__ import annotations

from ambit.functions import plane
from ambit.functions.sql import double

RADIUS_METRES = 6378137
RADIUS = double(RADIUS_METRES)
# Upper bound on the absolute x and y coordinates of any valid location.
EXTENT = 2.0**25


def x(lon: str) -> str:
    return f"({RADIUS} * radians({lon}))"


def y(lat: str) -> str:
    return f"({RADIUS} * ln(tan(pi() / 4 + radians({lat}) * 0.5D)))"


def lon(easting: str) -> str:
    return f"degrees({easting} / {RADIUS})"


def lat(northing: str) -> str:
    return f"(atan(exp({northing} * (1 / {RADIUS}))) * (360 / pi()) - 90)"


def edge_length(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return plane.length(x(f"{lon2} - {lon1}"), f"{y(lat2)} - {y(lat1)}")


def edge_area(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the signed area between an edge and the equator. Summing over an anticlockwise ring gives its area."""
    return f"({x(f'{lon1} - {lon2}')} * ({y(lat1)} + {y(lat2)}) * 0.5D)"
