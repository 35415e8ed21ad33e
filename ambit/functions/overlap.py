"""Closed-form intersection area of two planar buffers of equal radius."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ambit.functions import plane
from ambit.functions.metrics import SIDE_ANGLE, BUFFER_SIDES, buffer_area
from ambit.functions.sql import (
    array_sum,
    derive_columns,
    double,
    filter_without_pushdown,
)

_SIDE_ANGLE_SQL = double(SIDE_ANGLE)
_APOTHEM = double(math.cos(SIDE_ANGLE / 2))
_TOP_VERTEX_INDEX = BUFFER_SIDES // 2 - 1


def _vertex_elevation(index: str) -> str:
    """Return a vertex's angle above the offset axis. In height order, vertices alternate between front and back."""
    return f"(shiftright({index} + 1, 1) * {_SIDE_ANGLE_SQL} + if(({index}) % 2 = 0, tilt, -tilt))"


def with_overlap_fraction(offsets: DataFrame, at_least: float) -> DataFrame:
    """Add `share`, the fraction of a buffer overlapping a copy offset by (`dx`, `dy`) radii; drop rows below `at_least`.

    Along any line parallel to the offset, the overlap is the buffer's chord length minus the offset
    distance. Chord length is linear between vertex heights, so the area is a sum of trapezoids.
    """
    height = f"sin(greatest({_vertex_elevation('v')}, 0D))"
    normal_angle = f"({_vertex_elevation('v - 1')} + {_SIDE_ANGLE_SQL} / 2)"
    chord = f"""CASE v WHEN -1 THEN 2 * {_APOTHEM} / cos({_SIDE_ANGLE_SQL} / 2 - tilt) WHEN {_TOP_VERTEX_INDEX} THEN 0D
                ELSE cos({_vertex_elevation("v")}) + ({_APOTHEM} - {height} * sin({normal_angle})) / cos({normal_angle}) END"""
    lower_width = "levels[i].common"
    upper_width = "levels[i + 1].common"
    mean_width = f"""CASE WHEN {upper_width} >= 0 THEN ({lower_width} + {upper_width}) / 2
                    WHEN {lower_width} > 0 THEN {lower_width} * {lower_width} / ({lower_width} - {upper_width}) / 2
                    ELSE 0D END"""
    overlaps = derive_columns(
        offsets,
        shift=plane.length("dx", "dy"),
        turn=f"pmod(atan2(dy, dx), {_SIDE_ANGLE_SQL})",
        tilt=f"least(turn, {_SIDE_ANGLE_SQL} - turn)",
        levels=f"transform(sequence(-1, {_TOP_VERTEX_INDEX}), v -> struct({height} AS height, {chord} - shift AS common))",
        half=array_sum(
            f"transform(sequence(0, {_TOP_VERTEX_INDEX}), i -> (levels[i + 1].height - levels[i].height) * {mean_width})"
        ),
        share=f"least(1D, half * {double(2 / buffer_area(1))})",
    )
    return filter_without_pushdown(
        overlaps, f"share >= {double(at_least)}", *offsets.columns, "share"
    )
