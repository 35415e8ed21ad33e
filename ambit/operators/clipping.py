"""Clip individual edges to a buffer using closed-form expressions that run in whole-stage code generation.

Edges and buffer sides are straight lines in lon/lat space. When scaled by the buffer's radii, its
vertices lie (almost) on the unit circle. A line therefore enters the buffer through one of the two
sides at the vertex nearest to where it enters that circle, and only those two need testing.

All expressions expect rows with a buffer's local frame columns (see `Buffers.join`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ambit.functions import plane
from ambit.functions.geometry import make_ring
from ambit.functions.metrics import SIDE_ANGLE, BUFFER_SIDES, Metric
from ambit.functions.sql import lerp, derive_columns, double, filter_without_pushdown
from ambit.operators.runs import EDGE
from ambit.operators.site_blocks import BLOCK_COLUMN

# Up to this radius in metres, the scaled vertices stay within DISTORTION of the unit circle.
MAX_RADIUS = 25_000
DISTORTION = 0.0025

# Squared scaled distance thresholds: a point is always inside below the inner one and outside above the outer one.
INNER_RADIUS_SQUARED = double((math.cos(SIDE_ANGLE / 2) - DISTORTION) ** 2)
OUTER_RADIUS_SQUARED = double((1 + DISTORTION) ** 2)

# Points on the boundary, or within coordinate rounding error of it, count as inside.
TOLERANCE_METRES = 2e-8

SEGMENT_COLUMNS = ("start_lon", "start_lat", "end_lon", "end_lat")

_FRAME_COLUMNS = ("lon", "lat", "buffer_size", "datum", "lon_radius", "slack")
# Polygon edges that may cross a ray cast west from the centre are needed to test if the polygon contains the buffer.
_MAY_CROSS_WEST_RAY = "filled AND (y1 >= lat) != (y2 >= lat) AND (x1 < lon OR x2 < lon)"


def _scaled_squared_distance(dx: str, dy: str) -> str:
    return f"(pow({dx} * per_lon, 2) + pow({dy} * per_lat, 2))"


def box_inside(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return a predicate that is true only if the box is entirely inside the buffer."""
    max_distance_sq = _scaled_squared_distance(
        f"greatest(lon - {xmin}, {xmax} - lon)", f"greatest(lat - {ymin}, {ymax} - lat)"
    )
    return f"({max_distance_sq} <= {INNER_RADIUS_SQUARED})"


def box_may_intersect(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return a predicate that is false only if the box is entirely outside the buffer."""
    return f"({_scaled_squared_distance(plane.interval_distance('lon', xmin, xmax), plane.interval_distance('lat', ymin, ymax))} <= {OUTER_RADIUS_SQUARED})"


def contains(metric: Metric, x: str, y: str) -> str:
    """Return a predicate for whether a point is inside the buffer or on its boundary."""
    distance_sq = _scaled_squared_distance(f"({x} - lon)", f"({y} - lat)")
    side = f"floor({metric.bearing(x, y)})"
    return f"({distance_sq} <= {OUTER_RADIUS_SQUARED} AND ({distance_sq} < {INNER_RADIUS_SQUARED} OR {_inside_half_plane(metric, side, x, y)}))"


def clip_edges(pairs: DataFrame, metric: Metric, columns: Sequence[str]) -> DataFrame:
    """Clip each row's `EDGE` to its buffer; a point is an edge with identical endpoints.

    Returns `columns`, the endpoint flags `inside1` and `inside2`, `meets`, and the clipped `SEGMENT_COLUMNS`.
    Edges that do not intersect the buffer are dropped, unless `west_winding` may need them. Whether a vertex
    is inside depends on that vertex alone, so consecutive edges are always consistent.
    """
    passthrough_columns = [
        name
        for name in dict.fromkeys([*columns, *_FRAME_COLUMNS, *EDGE, "filled"])
        if name != BLOCK_COLUMN
    ]
    with_corners = _with_entry_corners(
        _locate_endpoints(pairs, metric, passthrough_columns),
        metric,
        passthrough_columns,
    )
    intersects = "inside1 OR inside2 OR outside1 + outside2 <= 1"
    clipped_coords = (
        lerp(f"{axis}{end}", f"{axis}{3 - end}", f"outside{end}")
        for end in (1, 2)
        for axis in "xy"
    )
    segment_exprs = (
        f"{value} AS {name}" for value, name in zip(clipped_coords, SEGMENT_COLUMNS)
    )
    output_exprs = ("inside1", "inside2", f"{intersects} AS meets", *segment_exprs)
    return filter_without_pushdown(
        _with_entry_fractions(with_corners, metric),
        f"{intersects} OR {_MAY_CROSS_WEST_RAY}",
        *passthrough_columns,
        *output_exprs,
        beside=[BLOCK_COLUMN],
    )


def _endpoint_columns(**expr_builders: Callable[[int], str]) -> dict[str, str]:
    """Build `<name>1` and `<name>2` column expressions by calling each builder with the endpoint number."""
    return {
        f"{name}{end}": build_expr(end)
        for name, build_expr in expr_builders.items()
        for end in (1, 2)
    }


def _signed_depth(start: Sequence[str], end: Sequence[str], x: str, y: str) -> str:
    """Return an expression that is non-negative if the point is in the inner half-plane of buffer side start->end."""
    return f"({plane.orientation(*start, *end, x, y)} + slack)"


def _inside_half_plane(metric: Metric, side: str, x: str, y: str) -> str:
    return (
        f"{_signed_depth(metric.vertex(side), metric.vertex(f'{side} + 1'), x, y)} >= 0"
    )


def _locate_endpoints(
    pairs: DataFrame, metric: Metric, passthrough_columns: list[str]
) -> DataFrame:
    """Scale edges to (u, v) and keep those that are `near` the unit circle or may cross the west ray.

    If an endpoint is too close to the boundary to classify by squared distance (`reach`), `side` is the side to test.
    """
    scaled_edges = derive_columns(
        pairs,
        **_endpoint_columns(
            u=lambda end: f"(x{end} - lon) * per_lon",
            v=lambda end: f"(y{end} - lat) * per_lat",
        ),
        du="(x2 - x1) * per_lon",
        dv="(y2 - y1) * per_lat",
        span="du * du + dv * dv",
        towards="-(u1 * du + v1 * dv)",
        **_endpoint_columns(
            reach=lambda end: f"u{end} * u{end} + v{end} * v{end}",
            side=lambda end: f"CASE WHEN reach{end} >= {INNER_RADIUS_SQUARED} AND reach{end} <= {OUTER_RADIUS_SQUARED} "
            f"THEN floor({metric.bearing(f'x{end}', f'y{end}')}) END",
        ),
        near=f"reach1 <= {OUTER_RADIUS_SQUARED} OR reach2 <= {OUTER_RADIUS_SQUARED} "
        f"OR towards > 0 AND towards < span AND (reach1 - {OUTER_RADIUS_SQUARED}) * span <= towards * towards",
    )
    scaled_columns = (
        "u1",
        "v1",
        "du",
        "dv",
        "span",
        "towards",
        "reach1",
        "reach2",
        "side1",
        "side2",
        "near",
    )
    return filter_without_pushdown(
        scaled_edges,
        f"near OR {_MAY_CROSS_WEST_RAY}",
        *passthrough_columns,
        *scaled_columns,
        beside=[BLOCK_COLUMN],
    )


def _with_entry_corners(
    scaled_edges: DataFrame, metric: Metric, passthrough_columns: list[str]
) -> DataFrame:
    """Flag each endpoint as `inside`; for those outside, add the `corner` nearest to where the line enters the circle."""
    with_corners = derive_columns(
        scaled_edges,
        half_chord="sqrt(greatest(towards * towards + (1 - reach1) * span, 0D))",
        at1="towards - half_chord",
        at2="towards + half_chord",
        **_endpoint_columns(
            inside=lambda end: f"if(side{end} IS NULL, reach{end} < 1, "
            f"{_inside_half_plane(metric, f'side{end}', f'x{end}', f'y{end}')})",
            corner=lambda end: f"CASE WHEN near AND span > 0 AND NOT inside{end} "
            f"THEN rint(atan2(v1 * span + dv * at{end}, u1 * span + du * at{end}) * {double(1 / SIDE_ANGLE)}) END",
        ),
    )
    return filter_without_pushdown(
        with_corners,
        "true",
        *passthrough_columns,
        "inside1",
        "inside2",
        "corner1",
        "corner2",
        beside=[BLOCK_COLUMN],
    )


def _with_entry_fractions(edges: DataFrame, metric: Metric) -> DataFrame:
    """Add `outside` per endpoint: the fraction of the edge before it enters the buffer, or above 1 if it never does."""
    exprs = {}
    for end in (1, 2):
        corners = [(f"lon{end}_{k}", f"lat{end}_{k}") for k in range(3)]
        for k, names in enumerate(corners):
            exprs.update(zip(names, metric.vertex(f"corner{end} + {k - 1}")))
        fractions = []
        for k in range(2):
            depth = f"here{end}_{k}"
            other_depth = f"there{end}_{k}"
            exprs[depth] = _signed_depth(
                corners[k], corners[k + 1], f"x{end}", f"y{end}"
            )
            exprs[other_depth] = _signed_depth(
                corners[k], corners[k + 1], f"x{3 - end}", f"y{3 - end}"
            )
            fractions.append(
                f"if({depth} >= 0, 0D, if({other_depth} >= 0, {depth} / ({depth} - {other_depth}), 2D))"
            )
        exprs[f"outside{end}"] = (
            f"if(inside{end}, 0D, greatest({', '.join(fractions)}))"
        )
    return derive_columns(edges, **exprs)


def west_winding() -> str:
    """Return a clipped edge's winding number term. A polygon's sum is 1 if it covers the buffer's west vertex, else 0."""
    before_entry = plane.west_crossing(*EDGE[:2], *SEGMENT_COLUMNS[:2], "lon", "lat")
    after_exit = plane.west_crossing(*SEGMENT_COLUMNS[2:], *EDGE[2:], "lon", "lat")
    return f"if(meets, {before_entry} + {after_exit}, {plane.west_crossing(*EDGE, 'lon', 'lat')})"


def boundary_crossing(metric: Metric, lon: str, lat: str) -> str:
    """Build a struct for an intersection of the polygon and buffer boundaries, sortable by bearing."""
    return (
        f"named_struct('bearing', {metric.bearing(lon, lat)}, 'x', {lon}, 'y', {lat})"
    )


def boundary_paths_inside(metric: Metric) -> str:
    """Return the arcs of the buffer's boundary that lie inside a polygon, as an array of open rings.

    Each arc runs anticlockwise from one of the sorted `exits` to the next of the sorted `entries`.
    `winding` indicates whether the west vertex, where the sort order starts, lies on such an arc.
    """
    entry = "entries[pmod(i + winding, size(exits))]"
    n_wraps = "floor((i + winding) / size(exits))"
    start_index = "floor(leaving.bearing)"
    end_index = f"greatest(ceil({entry}.bearing) + {BUFFER_SIDES} * {n_wraps}, {start_index} + 1)"
    arcs = f"transform(exits, (leaving, i) -> struct(leaving AS head, {entry} AS tail, {start_index} AS low, {end_index} AS high))"
    xs, ys = (
        "transform(sequence(arc.low, arc.high), k -> "
        f"CASE k WHEN arc.low THEN arc.head.{axis} WHEN arc.high THEN arc.tail.{axis} ELSE {value} END)"
        for axis, value in zip("xy", metric.vertex("k"))
    )
    return f"""(CASE WHEN size(exits) > 0 THEN transform({arcs}, arc -> {make_ring(xs, ys)})
                     WHEN winding != 0 THEN array({make_ring(*metric.outline())})
                     ELSE array() END)"""
