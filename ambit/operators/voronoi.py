"""Voronoi cells in Web Mercator, clipped to a buffer.

A cell is an array of vertices (x, y) relative to its position. Each vertex also stores the offset (dx, dy)
of the neighbour whose bisector forms its outgoing edge, or zeros if that edge is on the buffer boundary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ambit.functions import mercator, plane
from ambit.functions.metrics import SIDE_ANGLE, BUFFER_SIDES
from ambit.functions.sql import (
    aggregate,
    array_sum,
    derive_columns,
    double,
    double_array,
)
from ambit.operators.box_join import Grid, box_join
from ambit.operators.joins import balanced_join, repartition_across_cores
from ambit.operators.positions import POSITION
from ambit.sources.scratch import materialize

# Widths in metres of the grid squares whose representative sites give an initial bound on each cell's size.
_SQUARE_WIDTHS = (256, 64, 16, 4, 1, 0.25)
_MULTILEVEL_GRID = Grid(0.5, extent=mercator.EXTENT, ratio=4)
_CELL_TYPE = "array<struct<x: double, y: double, dx: double, dy: double>>"


def compute_cell_areas(
    positions: DataFrame, radius: float, rivals_at_once: int = 2000
) -> DataFrame:
    """Compute the `area` of each position's Voronoi cell within its buffer. Positions (`lon`, `lat`) must be distinct.

    A cell is its buffer clipped by one half-plane per neighbour. Positions with more than `rivals_at_once`
    neighbours are clipped in batches first, keeping only the neighbours that bound each batch's cell.
    """
    sites = derive_columns(
        repartition_across_cores(positions, *POSITION),
        x=mercator.x("lon"),
        y=mercator.y("lat"),
    )
    candidates = sites.selectExpr("x AS rival_x", "y AS rival_y")
    search_box = ("x - reach", "y - reach", "x + reach", "y + reach")
    pairs = box_join(
        candidates,
        candidates.columns,
        _with_search_radius(sites, radius),
        search_box,
        _MULTILEVEL_GRID,
    )
    offsets = derive_columns(pairs, dx="rival_x - x", dy="rival_y - y").filter(
        f"{plane.length('dx', 'dy')} <= reach"
    )
    neighbours = materialize(offsets.select(*POSITION, "dx", "dy"))

    n_batches = f"ceil(count(*) / greatest({rivals_at_once}, sqrt(count(*))))"
    skewed_positions = aggregate(neighbours, POSITION, n_portions=n_batches).filter(
        "n_portions > 1"
    )
    if not skewed_positions.isEmpty():
        with_batch_counts = balanced_join(
            neighbours, skewed_positions, POSITION, "left"
        )
        batched = derive_columns(
            with_batch_counts.filter("n_portions > 1"),
            portion="pmod(xxhash64(dx, dy), n_portions)",
        )
        bounding_neighbours = _cells(
            batched, [*POSITION, "portion"], radius
        ).selectExpr(*POSITION, "inline(cell)")
        unbatched = with_batch_counts.filter("n_portions IS NULL").drop("n_portions")
        neighbours = unbatched.unionByName(
            bounding_neighbours.select(neighbours.columns).distinct()
        )

    next_vertex = "cell[(i + 1) % size(cell)]"
    shoelace_terms = f"transform(cell, (corner, i) -> corner.x * {next_vertex}.y - corner.y * {next_vertex}.x)"
    return _cells(neighbours, list(POSITION), radius).selectExpr(
        *POSITION, f"{array_sum(shoelace_terms)} / 2 AS area"
    )


def _with_search_radius(sites: DataFrame, radius: float) -> DataFrame:
    """Add `reach`, the search radius beyond which no neighbour can affect a site's cell.

    Within a 60-degree sector, a cell extends no farther than any neighbour in that sector, and only
    neighbours within twice the cell's extent can clip it. One representative from each of the 25 grid
    squares around a site, at several resolutions, is enough to establish this bound.
    """
    square_key = ["width", "square_x", "square_y"]
    squares = derive_columns(
        derive_columns(sites, width=f"explode({double_array(_SQUARE_WIDTHS)})"),
        square_x="floor(x / width)",
        square_y="floor(y / width)",
        off_centre=plane.length(
            "x / width - square_x - 0.5D", "y / width - square_y - 0.5D"
        ),
    )
    nearby_squares = derive_columns(
        squares, place="explode(sequence(0, 24))"
    ).selectExpr(
        *sites.columns,
        "width",
        "square_x + place % 5 - 2 AS square_x",
        "square_y + place div 5 - 2 AS square_y",
    )
    representatives = derive_columns(
        balanced_join(
            nearby_squares,
            aggregate(squares, square_key, delegate="min(struct(off_centre, x, y))"),
            square_key,
        ),
        gap=plane.length("delegate.x - x", "delegate.y - y"),
        sector="pmod(floor(atan2(delegate.y - y, delegate.x - x) * 3 / pi()), 6)",
    )
    extents = (
        f"least(min(if(sector = {sector} AND gap > 0, gap, NULL)), {double(radius)})"
        for sector in range(6)
    )
    return materialize(
        aggregate(
            representatives,
            sites.columns,
            reach=f"2.001D * greatest({', '.join(extents)})",
        )
    )


def _cells(neighbours: DataFrame, key_cols: list[str], radius: float) -> DataFrame:
    """Build one `cell` per key by clipping the buffer against each neighbour's bisector, nearest first."""
    vertices = (
        _vertex_struct_sql(
            double(radius * math.cos(k * SIDE_ANGLE)),
            double(radius * math.sin(k * SIDE_ANGLE)),
            "0D",
            "0D",
        )
        for k in range(BUFFER_SIDES)
    )
    buffer = f"CAST(array({', '.join(vertices)}) AS {_CELL_TYPE})"
    sorted_neighbours = (
        "sort_array(collect_list(struct(dx * dx + dy * dy AS square, dx, dy)))"
    )
    grouped = aggregate(
        repartition_across_cores(neighbours, *key_cols),
        key_cols,
        rivals=sorted_neighbours,
    )
    return grouped.selectExpr(
        *key_cols,
        f"aggregate(rivals, {buffer}, (cell, rival) -> {_clip_by_bisector()}) AS cell",
    )


def _vertex_struct_sql(x: str, y: str, dx: str, dy: str) -> str:
    return f"struct({x} AS x, {y} AS y, {dx} AS dx, {dy} AS dy)"


def _clip_by_bisector() -> str:
    """Return SQL for one Sutherland-Hodgman step, removing the part of `cell` closer to the neighbour `rival`."""

    def bisector_offset(vertex: str) -> str:
        return f"(({vertex}.x - rival.dx / 2) * rival.dx + ({vertex}.y - rival.dy / 2) * rival.dy)"

    next_vertex = "cell[(i + 1) % size(cell)]"
    edge = f"struct(corner AS a, {next_vertex} AS b, {bisector_offset('corner')} AS over_a, {bisector_offset(next_vertex)} AS over_b)"
    edge_fraction = "side.over_a / (side.over_a - side.over_b)"
    intersection = [
        f"side.a.{axis} + (side.b.{axis} - side.a.{axis}) * {edge_fraction}"
        for axis in "xy"
    ]
    output_vertices = f"""CASE WHEN side.over_a <= 0 AND side.over_b <= 0 THEN array(side.a)
                       WHEN side.over_a <= 0 THEN array(side.a, {_vertex_struct_sql(*intersection, "rival.dx", "rival.dy")})
                       WHEN side.over_b <= 0 THEN array({_vertex_struct_sql(*intersection, "side.a.dx", "side.a.dy")})
                       ELSE array() END"""
    clipped = f"flatten(transform(transform(cell, (corner, i) -> {edge}), side -> {output_vertices}))"
    return (
        f"if(exists(cell, corner -> {bisector_offset('corner')} > 0), {clipped}, cell)"
    )
