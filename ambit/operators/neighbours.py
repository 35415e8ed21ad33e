"""Radius and k-nearest-neighbour searches by great-circle distance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions import sphere
from ambit.functions.sql import aggregate, derive_columns, double
from ambit.operators.box_join import Grid, box_join
from ambit.operators.joins import balanced_join, repartition_across_cores
from ambit.operators.nearest import SITE, as_sites, nearest_sensors_to
from ambit.operators.ordering import with_range_blocks
from ambit.operators.positions import POSITION, expand_to_locations
from ambit.sources.scratch import materialize

CENTRE = ("centre_lon", "centre_lat")
AS_CENTRE = ("lon AS centre_lon", "lat AS centre_lat")
FROM_CENTRE = ("centre_lon AS lon", "centre_lat AS lat")
DISTANCE_TO_CENTRE = sphere.distance(*CENTRE, *POSITION)

_MULTILEVEL_GRID = Grid(1e-5, ratio=4)
_MAX_DISTANCE = double(sphere.HALF_CIRCUMFERENCE)
_CELLS_PER_RADIUS = 8


def pairs_within(
    points: DataFrame,
    centres: DataFrame,
    radius: float | str,
    typical_radius: float | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each centre (`centre_lon`, `centre_lat`) to the points (`lon`, `lat`) at most `radius` metres away.

    Returns the columns of both sides plus `distance`. `radius` may be a SQL expression over `centres`,
    ideally with a `typical_radius`. At least one side must be deduplicated by position to avoid
    a quadratic number of pairs among co-located rows. `on` lists additional equi-join keys.
    """
    if not isinstance(radius, str):
        radius, typical_radius = double(radius), radius
    half_width = "degrees(asin(sin(radians(half_height)) / cos(radians(centre_lat))))"
    with_extents = derive_columns(
        centres,
        half_height=f"degrees(({radius}) / {double(sphere.MEAN_RADIUS)}) + 1e-9D",
        half_width=f"if(abs(centre_lat) + half_height < 89.9D, {half_width}, 360D)",
    )
    # A circle that crosses the antimeridian gets a second bounding box on the other side.
    crosses_antimeridian = "half_width < 360 AND abs(centre_lon) + half_width >= 180"
    centre_lons = f"if({crosses_antimeridian}, array(centre_lon, centre_lon - 360 * signum(centre_lon)), array(centre_lon))"
    bbox = (
        "middle - half_width",
        "centre_lat - half_height",
        "middle + half_width",
        "centre_lat + half_height",
    )
    grid = (
        Grid(1.5 * math.degrees(typical_radius / sphere.MEAN_RADIUS))
        if typical_radius
        else _MULTILEVEL_GRID
    )
    candidates = box_join(
        points,
        POSITION,
        derive_columns(with_extents, middle=f"explode({centre_lons})"),
        bbox,
        grid,
        on,
    )
    with_distance = candidates.selectExpr(
        *centres.drop(*on).columns, *points.columns, f"{DISTANCE_TO_CENTRE} AS distance"
    )
    return with_distance.filter(f"distance <= {radius}")


def summarize_cells(sites: DataFrame, cell: str, **totals: str) -> DataFrame:
    """Aggregate each small cell into a centre (one member's position), a bounding radius `span` and `totals`."""
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)"
        for axis in sphere.cartesian(*POSITION).values()
    )
    centre = {"centre_lon": "min(lon)", "centre_lat": "min(struct(lon, lat)).lat"}
    return aggregate(
        sites, [cell], **centre, span=f"1.01D * sqrt({squared_diagonal})", **totals
    )


def sum_within_radius(
    sites: DataFrame, radius: float, columns: Sequence[str]
) -> DataFrame:
    """Sum `columns` over all sites within `radius` of each site, including itself. Positions must be distinct.

    Cells fully inside the radius contribute pre-aggregated sums, which avoids pairwise joins in
    dense clusters. Only cells on the circle's boundary are expanded to individual sites.
    """
    sum_exprs = {name: f"sum({name})" for name in columns}
    radius_sql = double(radius)
    cell_sites = derive_columns(
        sites, cell=sphere.proximity_cell(*POSITION, radius / _CELLS_PER_RADIUS)
    )
    positions = repartition_across_cores(sites.select(*POSITION), *POSITION)
    nearby_cells = pairs_within(
        positions,
        summarize_cells(cell_sites, "cell", **sum_exprs),
        f"{radius_sql} + span",
        radius,
    )
    contained_cells = nearby_cells.filter(f"distance + span <= {radius_sql}")
    boundary_cells = nearby_cells.filter(f"distance + span > {radius_sql}")
    candidates = balanced_join(
        boundary_cells.select(*POSITION, "cell"),
        cell_sites.selectExpr("cell", *AS_CENTRE, *columns),
        ["cell"],
    )
    contained_sites = candidates.filter(f"{DISTANCE_TO_CENTRE} <= {radius_sql}")
    return aggregate(
        contained_cells.unionByName(contained_sites, allowMissingColumns=True),
        POSITION,
        **sum_exprs,
    )


def nearest_neighbours(sensors: DataFrame, k: int) -> DataFrame:
    """Return each sensor's `k` nearest other sensors at any distance, breaking ties by lowest `sensor_id`."""
    eligible = _lowest_ids_per_position(sensors, k + 1)
    excluding_self = (
        f"slice(filter(closest, other -> other.sensor_id != sensor_id), 1, {k})"
    )
    return (
        expand_to_locations(
            _nearest_within_bound(_search_radii(eligible, k), eligible, k + 1), sensors
        )
        .selectExpr("sensor_id", f"posexplode({excluding_self}) AS (place, other)")
        .selectExpr(
            "sensor_id",
            "place + 1 AS neighbour_rank",
            "other.sensor_id AS neighbour_id",
            "other.distance",
        )
    )


def closest_sensors(positions: DataFrame, sensors: DataFrame, k: int) -> DataFrame:
    """Return `closest` for each distinct position: the `k` nearest sensors at any range, each with its `distance`.

    By the triangle inequality, they lie within the distance to a nearby sensor plus that sensor's k-nearest radius.
    """
    eligible = _lowest_ids_per_position(sensors, k)
    anchors = as_sites(
        _search_radii(eligible, k - 1).selectExpr(
            "sensor_id", *CENTRE, "bound AS radius", *FROM_CENTRE
        )
    )
    sites = materialize(as_sites(positions.selectExpr("*", "struct(lon, lat) AS own")))
    nearest_anchors = nearest_sensors_to(sites.select(*SITE).distinct(), anchors).join(
        sites, list(SITE)
    )
    bound = f"least({sphere.distance(*CENTRE, 'own.lon', 'own.lat')} + radius, {_MAX_DISTANCE}) + 0.001D AS bound"
    search_circles = nearest_anchors.selectExpr(
        "own.lon AS centre_lon", "own.lat AS centre_lat", bound
    )
    return _nearest_within_bound(materialize(search_circles), eligible, k)


def _lowest_ids_per_position(sensors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest sensor ids per position, since the rest can never rank among the `k` nearest."""
    ranked = derive_columns(
        sensors, place="row_number() OVER (PARTITION BY lon, lat ORDER BY sensor_id)"
    )
    return materialize(ranked.filter(f"place <= {k}"))


def _nearest_within_bound(
    search_circles: DataFrame, eligible: DataFrame, k: int
) -> DataFrame:
    """Return `closest`, the `k` nearest sensors within `bound` of each centre (`lon`, `lat`), breaking ties by lowest id."""
    sensors = repartition_across_cores(eligible.drop("place"), "sensor_id")
    candidates = derive_columns(
        pairs_within(sensors, search_circles.select(*CENTRE, "bound"), "bound"),
        place=f"row_number() OVER (PARTITION BY {', '.join(CENTRE)} ORDER BY distance, sensor_id)",
    )
    closest = f"sort_array(collect_list(struct(distance, sensor_id, {', '.join(sensors.drop('sensor_id').columns)})))"
    return aggregate(
        candidates.filter(f"place <= {k}"), CENTRE, closest=closest
    ).selectExpr(*FROM_CENTRE, "closest")


def _search_radii(eligible: DataFrame, k: int) -> DataFrame:
    """Compute a density-adaptive search radius `bound` per position that contains at least k + 1 sensors.

    The radius is derived from neighbouring sensors along a Z-order curve.
    """
    # Parsing binary digits as base 4 spreads the bits so the two axes can be interleaved into a Morton code.
    spread_bits = [
        f"bigint(conv(bin(floor(({axis} + 180) * {2**22})), 4, 10))"
        for axis in POSITION
    ]
    blocks = with_range_blocks(
        derive_columns(eligible, curve=f"{spread_bits[0]} + 2 * {spread_bits[1]}"),
        "curve",
        "sensor_id",
    )
    window = f"PARTITION BY block ORDER BY curve, sensor_id ROWS BETWEEN {2 * k} PRECEDING AND {2 * k} FOLLOWING"
    curve_neighbours = derive_columns(
        blocks, beside=f"collect_list(struct(lon, lat)) OVER ({window})"
    ).filter("place = 1")
    distances = f"sort_array(transform(beside, other -> {sphere.distance(*POSITION, 'other.lon', 'other.lat')}))"
    bound = f"coalesce(get({distances}, {k}), {_MAX_DISTANCE}) + 1e-6D"
    return materialize(
        curve_neighbours.selectExpr("sensor_id", *AS_CENTRE, f"{bound} AS bound")
    )
