"""Great-circle distances on a sphere with the Earth's mean radius."""

from __future__ import annotations

import math

from ambit.functions.sql import double

MEAN_RADIUS = 6371008.8
HALF_CIRCUMFERENCE = math.pi * MEAN_RADIUS


def distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term, lon_term = (
        f"pow(sin(radians({b} - {a}) * 0.5D), 2)"
        for a, b in ((lat1, lat2), (lon1, lon2))
    )
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    return f"({double(2 * MEAN_RADIUS)} * asin(sqrt(least(1D, {haversine}))))"


def cartesian(lon: str, lat: str) -> dict[str, str]:
    """Return Earth-centred Cartesian coordinates in metres, which are continuous across the antimeridian."""
    radius = double(MEAN_RADIUS)
    return {
        "x": f"({radius} * cos(radians({lat})) * cos(radians({lon})))",
        "y": f"({radius} * cos(radians({lat})) * sin(radians({lon})))",
        "z": f"({radius} * sin(radians({lat})))",
    }


def proximity_cell(lon: str, lat: str, max_distance: float) -> str:
    """Return the key of a 3D grid cell sized so that any two points in it are at most `max_distance` metres apart."""
    cell_size = double(
        0.999
        * 2
        * MEAN_RADIUS
        * math.sin(max_distance / (2 * MEAN_RADIUS))
        / math.sqrt(3)
    )
    return f"concat_ws(':', {', '.join(f'floor({coord} / {cell_size})' for coord in cartesian(lon, lat).values())})"
