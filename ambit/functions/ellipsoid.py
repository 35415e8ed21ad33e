"""Lengths and areas on the WGS84 ellipsoid, for coordinates in degrees."""

from __future__ import annotations

from math import comb
from typing import NamedTuple

from pyspark.sql import DataFrame

from ambit.functions import plane
from ambit.functions.sql import derive_columns, double

# The defining constants of WGS84.
SEMI_MAJOR = 6378137.0
FLATTENING = 1 / 298.257223563

SEMI_MINOR = SEMI_MAJOR * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Series for the area between the equator and a latitude, per radian of longitude: the sum of
# coefficient * sin(harmonic * latitude). Higher harmonics add less than one part in 10^10.
ZONE_SERIES = {
    2 * k
    + 1: (-1) ** k
    * SEMI_MINOR**2
    * sum(
        (n + 1) / (2 * n + 1) * (ECCENTRICITY_SQUARED / 4) ** n * comb(2 * n + 1, n - k)
        for n in range(k, 10)
    )
    for k in range(4)
}

# Up to this chord length, the mean-curvature approximation is accurate to 0.02 mm.
_SHORT_CHORD_METRES = 10_000
# Enough to converge to double precision, even for the tiny angles of edges along the equator.
_BISECTION_ITERATIONS = 110


def _curvature_term(lat: str) -> str:
    return f"(1 - {double(ECCENTRICITY_SQUARED)} * pow(sin(radians({lat})), 2))"


def meridional_radius(lat: str) -> str:
    return f"({double(SEMI_MAJOR * (1 - ECCENTRICITY_SQUARED))} * pow({_curvature_term(lat)}, -1.5D))"


def parallel_radius(lat: str) -> str:
    """Return the radius of the circle of latitude."""
    return (
        f"({double(SEMI_MAJOR)} * cos(radians({lat})) / sqrt({_curvature_term(lat)}))"
    )


def short_edge_length(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Approximate an edge's length from the curvature at its midpoint, to within 1 mm over a few kilometres."""
    mid_lat = f"(({lat1} + {lat2}) * 0.5D)"
    return plane.length(
        f"{parallel_radius(mid_lat)} * radians({lon2} - {lon1})",
        f"{meridional_radius(mid_lat)} * radians({lat2} - {lat1})",
    )


def edge_area(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the signed area between the equator and an edge of any length that is linear in lon/lat."""
    mid_lat = f"radians({lat1} + {lat2}) * 0.5D"
    half_span = f"greatest(abs(radians({lat2} - {lat1})) * 0.5D, 1e-30D)"
    terms = (
        f"{double(coeff / k)} * sin({mid_lat} * {k}) * sin({half_span} * {k})"
        for k, coeff in ZONE_SERIES.items()
    )
    return f"(radians({lon1} - {lon2}) * ({' + '.join(terms)}) / {half_span})"


def with_geodesic_length(edges: DataFrame) -> DataFrame:
    """Add `length`, the geodesic distance from (x1, y1) to (x2, y2), with sub-millimetre accuracy for any two points.

    Short edges use the chord length plus a curvature correction. Long edges use Vincenty's (1975) series and
    solve for the azimuth at one endpoint by bisection, which converges even for antipodal points (Karney 2013).
    """
    a, b, f = map(double, (SEMI_MAJOR, SEMI_MINOR, FLATTENING))
    # Normalise so the first endpoint is southern and farther from the equator; longitude then increases with azimuth.
    normalised = derive_columns(
        edges,
        far="if(abs(y1) >= abs(y2), y1, y2)",
        near="if(abs(y1) >= abs(y2), y2, y1) * if(far > 0, -1, 1)",
        reduced1=f"least(atan((1 - {f}) * tan(radians(-abs(far)))), -1e-18D)",
        reduced2=f"atan((1 - {f}) * tan(radians(near)))",
        sin1="sin(reduced1)",
        cos1="cos(reduced1)",
        sin2="sin(reduced2)",
        cos2="cos(reduced2)",
        turn="radians(abs(x2 - x1 - 360 * rint((x2 - x1) / 360)))",
        chord=f"sqrt(pow({a} * (cos2 - cos1), 2) + pow({b} * (sin2 - sin1), 2) "
        f"+ cos1 * cos2 * pow(2 * {a} * sin(turn / 2), 2))",
    )
    trial = _build_geodesic_arc("guess")
    c = f"({f} / 16 * {trial.tilt} * (4 + {f} * (4 - 3 * {trial.tilt})))"
    periodic_term = f"{trial.cos_middle} + {c} * cos({trial.arc}) * (2 * pow({trial.cos_middle}, 2) - 1)"
    lon_correction = f"(1 - {c}) * {f} * {trial.sin_heading} * ({trial.arc} + {c} * sin({trial.arc}) * ({periodic_term}))"
    next_guess = f"guess + if({trial.turn} - {lon_correction} < turn, 1, -1) * pi() * pow(0.5D, step)"
    bisection = f"aggregate(sequence(2, {_BISECTION_ITERATIONS}), 0D, (guess, step) -> {next_guess})"
    with_azimuth = derive_columns(
        normalised,
        south_of_east=f"CASE WHEN chord > {_SHORT_CHORD_METRES} THEN {bisection} END",
    )

    solution = _build_geodesic_arc("south_of_east")
    with_length = derive_columns(
        with_azimuth,
        arc=solution.arc,
        cos_middle=solution.cos_middle,
        u=f"{solution.tilt} * {double((SEMI_MAJOR / SEMI_MINOR) ** 2 - 1)}",
        stretch="1 + u / 16384 * (4096 + u * (u * (320 - 175 * u) - 768))",
        wobble="u / 1024 * (256 + u * (u * (74 - 47 * u) - 128))",
        third_order="wobble / 6 * cos_middle * (4 * pow(sin(arc), 2) - 3) * (4 * cos_middle * cos_middle - 3)",
        second_order="wobble / 4 * (cos(arc) * (2 * cos_middle * cos_middle - 1) - third_order)",
        length=f"""coalesce({b} * stretch * (arc - wobble * sin(arc) * (cos_middle + second_order)),
                            chord * (1 + pow(chord / {a}, 2) / 24))""",
    )
    return with_length.selectExpr(*edges.columns, "length")


class _GeodesicArc(NamedTuple):
    """SQL expressions for a geodesic on the auxiliary sphere, from the first endpoint to the latitude of the second."""

    arc: str
    turn: str
    sin_heading: str
    tilt: str
    cos_middle: str


def _build_geodesic_arc(south_of_east: str) -> _GeodesicArc:
    sin_heading = f"(cos({south_of_east}) * cos1)"
    northward1 = f"(-sin({south_of_east}) * cos1)"
    northward2 = (
        f"sqrt(greatest(pow({northward1}, 2) + (sin1 - sin2) * (sin1 + sin2), 0D))"
    )
    sigma1 = f"atan2(sin1, {northward1})"
    sigma2 = f"atan2(sin2, {northward2})"
    return _GeodesicArc(
        arc=f"({sigma2} - {sigma1})",
        turn=f"(atan2({sin_heading} * sin2, {northward2}) - atan2({sin_heading} * sin1, {northward1}))",
        sin_heading=sin_heading,
        tilt=f"(1 - pow({sin_heading}, 2))",
        cos_middle=f"cos({sigma1} + {sigma2})",
    )
