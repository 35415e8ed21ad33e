"""Raster operations: exact totals per grid cell, and coverage fractions with a guaranteed error bound."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions import geometry, plane
from ambit.functions.metrics import SIDE_ANGLE, Metric, buffer_area
from ambit.functions.sql import aggregate, lerp, clamp, derive_columns, double
from ambit.operators.buffers import Buffers
from ambit.operators.joins import balanced_join, repartition_by_key
from ambit.operators.runs import (
    EDGE,
    SHADOW_BOX,
    extract_edges,
    split_edges,
    split_runs,
)
from ambit.operators.site_blocks import BLOCK_COLUMN
from ambit.sources.scratch import materialize
from ambit.sources.tables import union_all

_NEGLIGIBLE_METRES = "1e-6D"
_ENDPOINT_FUNCTIONS = {"bottom": "least", "top": "greatest"}


def measure_per_cell(
    shapes: DataFrame, group_by: Sequence[str], cell_size: float
) -> DataFrame:
    """Return the total `value` per Web Mercator cell (`cell_x`, `cell_y`) and `group_by`, which must include `geom_type`.

    Edges are split at cell boundaries. Each polygon segment adds the area east of it to its own cell
    (`own`) and propagates its signed height to the rest of the grid row (`carry`), so cells without vertices
    are filled by a running sum over at most one row of the global grid.
    """
    size_sql = double(cell_size)
    projected = shapes.filter("n_vertices > 0").selectExpr(
        *group_by, f"{geometry.to_mercator('parts')} AS parts"
    )
    cell = f"struct(floor(part[0].xs[0] / {size_sql}) AS cell_x, floor(part[0].ys[0] / {size_sql}) AS cell_y)"
    points = projected.filter("geom_type = 'point'").selectExpr(
        *group_by,
        f"inline(array_distinct(transform(parts, part -> {cell})))",
        "1D AS own",
        "0D AS carry",
    )
    east_area = f"(y1 - y2) * ((cell_x + 1) * {size_sql} - (x1 + x2) / 2)"
    segments = derive_columns(
        _split_edges_at_grid(
            _split_edges_at_grid(
                extract_edges(projected.filter("geom_type != 'point'")), "y", size_sql
            ),
            "x",
            size_sql,
        ),
        own=f"if(filled, {east_area}, {plane.length('x2 - x1', 'y2 - y1')})",
        carry="if(filled, y1 - y2, 0D)",
    )
    contributions = segments.select(points.columns).unionByName(points)
    cell_totals = aggregate(
        contributions,
        [*group_by, "cell_x", "cell_y"],
        own="sum(own)",
        carry="sum(carry)",
    )

    row_window = f"OVER (PARTITION BY {', '.join(group_by)}, cell_y ORDER BY cell_x)"
    running_totals = derive_columns(
        cell_totals,
        height=f"sum(carry) {row_window}",
        next_x=f"lead(cell_x) {row_window}",
    )
    last_x = f"if(height > {_NEGLIGIBLE_METRES}, coalesce(next_x - 1, cell_x), cell_x)"
    return derive_columns(
        running_totals, x=f"explode(sequence(cell_x, {last_x}))"
    ).selectExpr(
        "int(x) AS cell_x",
        "int(cell_y) AS cell_y",
        *group_by,
        f"if(x = cell_x, own + (height - carry) * {size_sql}, height * {size_sql}) AS value",
    )


def _split_edges_at_grid(edges: DataFrame, axis: str, cell_size: str) -> DataFrame:
    """Split edges at multiples of `cell_size` along one axis, and add the cell index as `cell_<axis>`."""
    start = f"{axis}1"
    end = f"{axis}2"
    cell = f"cell_{axis}"
    other_axis = "x" if axis == "y" else "y"
    exploded = edges.selectExpr(
        "*",
        f"explode(sequence(floor({start} / {cell_size}), floor({end} / {cell_size}))) AS {cell}",
    )
    endpoint_exprs = []
    for endpoint in (1, 2):
        clamped = clamp(
            f"{axis}{endpoint}", f"{cell} * {cell_size}", f"({cell} + 1) * {cell_size}"
        )
        interpolated = lerp(
            f"{other_axis}1",
            f"{other_axis}2",
            f"({clamped} - {start}) / ({end} - {start})",
        )
        endpoint_exprs.append(f"{clamped} AS {axis}{endpoint}")
        endpoint_exprs.append(
            f"if({start} = {end}, {other_axis}{endpoint}, {interpolated}) AS {other_axis}{endpoint}"
        )
    return exploded.selectExpr(*edges.drop(*EDGE).columns, cell, *endpoint_exprs)


def compute_coverage_fraction(
    buffers: Buffers, polygons: DataFrame, tolerance: float = 0.019
) -> DataFrame:
    """Estimate each buffer's covered fraction (`share`) to within `tolerance`, omitting buffers far from all polygons.

    Each buffer is split into west-east bands, and the polygon union is computed exactly along each band's
    central scanline. That holds for the full band height except in intervals crossed by edges, which bound the error.
    Buffers whose error bound exceeds the tolerance are recomputed with more bands.
    """
    keys = buffers.rows.columns
    metric = buffers.metric
    edges = split_edges(
        buffers.join(split_runs(polygons.select("geom_type", "parts")), SHADOW_BOX)
    )
    # Deduplicate edges, weighting each by its number of copies.
    edges = aggregate(
        edges, [BLOCK_COLUMN, *keys, "datum", "per_lon", *EDGE], n_copies="count(*)"
    ).drop(BLOCK_COLUMN)
    y_bounds = {
        name: f"{metric.northing(f'{function}(y1, y2)')} / buffer_size"
        for name, function in _ENDPOINT_FUNCTIONS.items()
    }
    edges = materialize(
        derive_columns(edges, **y_bounds).filter("bottom < 1 AND top > -1")
    )

    # Treating the buffer boundary as vertical within each band adds an error of at most boundary_error / n_bands.
    boundary_error = 4 / buffer_area(1)
    pending = derive_columns(
        edges, n_bands=f"{math.ceil(3 * boundary_error / tolerance)}L"
    )
    results = []
    while True:
        estimates = materialize(
            derive_columns(
                _sweep_bands(pending, buffers),
                error=f"doubt + {double(boundary_error)} / n_bands",
            )
        )
        results.append(
            estimates.filter(f"error <= {double(tolerance)}").select(*keys, "share")
        )
        if (unconverged := estimates.filter(f"error > {double(tolerance)}")).isEmpty():
            return union_all(results)
        refined_band_counts = unconverged.selectExpr(
            *keys, f"ceil(n_bands * 1.2D * error / {double(tolerance)}) AS n_bands"
        )
        pending = balanced_join(edges, refined_band_counts, keys)


def _sweep_bands(edges: DataFrame, buffers: Buffers) -> DataFrame:
    """Run a scanline sweep to compute each buffer's covered fraction (`share`) and uncertain fraction (`doubt`).

    Coverage depth increases where a scanline enters a polygon and decreases where it exits. Elsewhere in the
    band, depth differs by at most the number of active edges, so any greater depth guarantees coverage.
    Edges are partitioned by buffer first to avoid shuffling the far more numerous sweep events.
    """
    keys = ["buffer_no", *buffers.rows.columns, "n_bands"]
    edges = derive_columns(
        edges, buffer_no=f"xxhash64({', '.join(buffers.rows.columns)})"
    )
    n_events = edges.selectExpr(
        "3 * sum((least(top, 1) - greatest(bottom, -1)) * n_bands / 2 + 1)"
    ).first()[0]
    events = _band_sweep_events(
        repartition_by_key(edges, n_events or 0, "buffer_no"), buffers.metric, keys
    )
    deltas = aggregate(
        events,
        [*keys, "band", "half_width", "east"],
        step="sum(step)",
        passing="sum(passing)",
    )
    band_window = f"OVER (PARTITION BY {', '.join(keys)}, band ORDER BY east)"
    intervals = derive_columns(
        deltas,
        depth=f"sum(step) {band_window}",
        n_passing=f"sum(passing) {band_window}",
        part=f"(coalesce(lead(east) {band_window}, half_width) - east) * {double(2 / buffer_area(1))} / n_bands",
    )
    return aggregate(
        intervals,
        keys,
        share="least(1D, sum(if(depth > 0, part, 0D)))",
        doubt="sum(if(n_passing > 0 AND depth <= n_passing, part, 0D))",
    )


def _band_sweep_events(edges: DataFrame, metric: Metric, keys: list[str]) -> DataFrame:
    """Emit events where an edge enters a band, crosses its scanline and exits, in buffer radii `east` of the centre."""

    def band_index_sql(northing: str) -> str:
        return clamp(f"floor(({northing} + 1) * n_bands / 2)", 0, "n_bands - 1")

    def easting_sql(lon: str) -> str:
        return clamp(f"({lon} - lon) * per_lon", "-half_width", "half_width")

    def edge_easting_sql(offset: int, lon_if_horizontal: str) -> str:
        lat = metric.lat_at(f"((north + {offset} / n_bands) * buffer_size)")
        return easting_sql(
            f"if(y1 = y2, {lon_if_horizontal}, x1 + (x2 - x1) * {clamp(f'({lat} - y1) / (y2 - y1)', '0D', '1D')})"
        )

    side_angle = double(SIDE_ANGLE)
    bands = derive_columns(
        derive_columns(
            edges,
            band=f"explode(sequence({band_index_sql('bottom')}, {band_index_sql('top')}))",
        ),
        north="(2 * band + 1) / n_bands - 1",
        facing=f"(floor(asin(north) / {side_angle}) + 0.5D) * {side_angle}",
        half_width=f"(cos({side_angle} / 2) - north * sin(facing)) / cos(facing)",
        below=edge_easting_sql(-1, "x1"),
        middle=edge_easting_sql(0, "x1"),
        above=edge_easting_sql(1, "x2"),
        rise="if(bottom <= north AND north < top, if(y1 > y2, n_copies, -n_copies), 0L)",
        width="if(below = above, 0L, n_copies)",
    )
    events_expr = "stack(3, middle, rise, 0L, least(below, above), 0L, width, greatest(below, above), 0L, -width)"
    events = bands.selectExpr(
        *keys, "band", "half_width", f"{events_expr} AS (east, step, passing)"
    )
    return events.filter("step != 0 OR passing != 0")
