"""SQL expressions for planar geometry."""

from __future__ import annotations

from collections.abc import Sequence

from ambit.functions.sql import clamp


def length(dx: str, dy: str) -> str:
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def orientation(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return a positive value if (x, y) is left of the line from point 1 to point 2, negative if right, 0 if collinear."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def interval_distance(value: str, low: str, high: str) -> str:
    """Return the distance from `value` to the interval, or 0 if it lies inside."""
    return f"greatest({low} - {value}, {value} - {high}, 0D)"


def segment_bbox(x1: str, y1: str, x2: str, y2: str) -> tuple[str, ...]:
    return (
        f"least({x1}, {x2})",
        f"least({y1}, {y2})",
        f"greatest({x1}, {x2})",
        f"greatest({y1}, {y2})",
    )


def boxes_intersect(first: Sequence[str], second: Sequence[str]) -> str:
    return " AND ".join(
        f"{first[i]} <= {second[i + 2]} AND {second[i]} <= {first[i + 2]}"
        for i in (0, 1)
    )


def segments_intersect(first: Sequence[str], second: Sequence[str]) -> str:
    """Test whether two segments, each given as (x1, y1, x2, y2), intersect or touch."""
    straddles = (
        f"signum({orientation(*segment, *other[:2])}) * signum({orientation(*segment, *other[2:])}) <= 0"
        for segment, other in ((first, second), (second, first))
    )
    return " AND ".join(
        [boxes_intersect(segment_bbox(*first), segment_bbox(*second)), *straddles]
    )


def point_to_segment_distance(
    x1: str, y1: str, x2: str, y2: str, x: str, y: str
) -> str:
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    length_squared = f"greatest({dx} * {dx} + {dy} * {dy}, 1e-300D)"
    fraction = clamp(
        f"(({x} - {x1}) * {dx} + ({y} - {y1}) * {dy}) / {length_squared}", "0D", "1D"
    )
    return length(f"{x} - {x1} - {fraction} * {dx}", f"{y} - {y1} - {fraction} * {dy}")


def segment_to_segment_distance(first: Sequence[str], second: Sequence[str]) -> str:
    """Return the minimum distance between two segments, either of which may be a single point."""
    pairs = (
        (segment, point)
        for segment, other in ((first, second), (second, first))
        for point in (other[:2], other[2:])
    )
    endpoint_distances = ", ".join(
        point_to_segment_distance(*segment, *point) for segment, point in pairs
    )
    return f"if({segments_intersect(first, second)}, 0D, least({endpoint_distances}))"


def west_crossing(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return 1 if the edge crosses a westward ray from (x, y) going south, -1 if going north, and 0 otherwise.

    Summing over a boundary with the interior on its left gives the winding number: 1 inside and 0 outside.
    """
    side = orientation(x1, y1, x2, y2, x, y)
    return f"""(CASE WHEN ({y1} >= {y}) = ({y2} >= {y}) THEN 0
                     WHEN {y1} >= {y} THEN int({side} > 0)
                     ELSE -int({side} < 0) END)"""
