"""Measure the intersection of each shape with each buffer.

Most shapes near a buffer are fully contained and contribute their full measure without any vertex
tests. The rest are clipped edge by edge. A clipped polygon's area follows from Green's theorem: the
intersection is bounded by the polygon's edges inside the buffer and the buffer's boundary inside the polygon.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ambit.functions import geometry
from ambit.functions.geometry import BBOX_COLUMNS, get_attribute_columns
from ambit.functions.sql import (
    aggregate,
    derive_columns,
    indexes,
    filter_without_pushdown,
)
from ambit.operators import clipping
from ambit.operators.buffers import Buffers
from ambit.operators.clipping import SEGMENT_COLUMNS
from ambit.operators.copies import merge_copies
from ambit.operators.runs import EDGE, SHADOW_BOX, split_edges, split_runs
from ambit.operators.site_blocks import BLOCK_COLUMN
from ambit.session import run_concurrently

_BBOX_INSIDE = clipping.box_inside(*BBOX_COLUMNS)
_ALL_EDGES_INSIDE = "count_if(inside1 AND inside2) = max(n_edges)"


def overlay(
    buffers: Buffers, shapes: DataFrame, geom_type: str | None = None
) -> DataFrame:
    """Return one row per intersecting buffer and shape, with the non-geometry columns of both.

    `value` is 1 for points, otherwise the intersection's length or area; `within` flags fully contained shapes.
    `shapes` must have valid geometry and columns that uniquely identify each row. It is read twice, so it
    should be stored or materialized. If all shapes share one `geom_type`, passing it gives a simpler query plan.
    """
    return _measure_pairs_by_block(buffers, shapes, geom_type, by_place=True).drop(
        BLOCK_COLUMN
    )


def _measure_pairs_by_block(
    buffers: Buffers, shapes: DataFrame, geom_type: str | None, by_place: bool = False
) -> DataFrame:
    shapes = shapes.filter(buffers.gridded.in_region(BBOX_COLUMNS))
    clip = {"point": _clip_points, "line": _clip_lines}.get(geom_type, _clip_shapes)
    return _measure_contained_shapes(buffers, shapes, geom_type, by_place).unionByName(
        clip(buffers, shapes)
    )


def overlay_totals(
    buffers: Buffers,
    shapes: DataFrame,
    group_by: Sequence[str],
    geom_type: str | None = None,
) -> DataFrame:
    """Return `n_shapes` and their total `value` per buffer and `group_by`. Heavily duplicated shapes are measured once."""
    deduplicated, _ = run_concurrently(
        shapes.sparkSession, partial(merge_copies, shapes), lambda: buffers.gridded
    )
    pairs = _measure_pairs_by_block(buffers, deduplicated, geom_type)
    keys = [BLOCK_COLUMN, *buffers.rows.columns, *group_by]
    return aggregate(
        pairs, keys, n_shapes="sum(n_copies)", value="sum(value * n_copies)"
    ).drop(BLOCK_COLUMN)


def clipped_edges(
    buffers: Buffers, shapes: DataFrame, *run_columns: str, condition: str = "true"
) -> DataFrame:
    """Return each buffer's candidate edges, clipped by `clipping.clip_edges`."""
    runs = buffers.join(
        split_runs(shapes),
        SHADOW_BOX,
        f"{condition} AND {clipping.box_may_intersect(*SHADOW_BOX)}",
    )
    return clipping.clip_edges(
        split_edges(runs), buffers.metric, [*_pair_key(buffers, shapes), *run_columns]
    )


def join_contained_boxes(
    buffers: Buffers, bboxes: DataFrame, by_place: bool = False
) -> DataFrame:
    """Join each buffer to the rows whose bounding box lies well inside it, so their shapes need no clipping."""
    return buffers.join(bboxes, BBOX_COLUMNS, _BBOX_INSIDE, by_place)


def intersection_boundaries(buffers: Buffers, polygons: DataFrame) -> DataFrame:
    """Return intersecting buffer-polygon pairs that need clipping, with the intersection's directed edges as `boundary`."""

    def edge_struct_sql(*coords: str) -> str:
        return f"struct({', '.join(f'{coord} AS {name}' for coord, name in zip(coords, EDGE))})"

    keys = _pair_key(buffers, polygons)
    segments = (
        f"collect_list(CASE WHEN meets THEN {edge_struct_sql(*SEGMENT_COLUMNS)} END)"
    )
    pairs = _group_edges_by_pair(
        clipped_edges(buffers, polygons, condition=f"NOT {_BBOX_INSIDE}"),
        keys,
        buffers,
        stretches=segments,
    )
    path_edge = edge_struct_sql(
        "path.xs[e]", "path.ys[e]", "path.xs[e + 1]", "path.ys[e + 1]"
    )
    path_edges = f"transform({indexes('size(path.xs) - 1')}, e -> {path_edge})"
    buffer_edges = f"flatten(transform({clipping.boundary_paths_inside(buffers.metric)}, path -> {path_edges}))"
    # Spark cannot run a Python UDF directly on this expression, so prevent the optimizer from inlining it.
    return filter_without_pushdown(
        pairs, "true", *keys, f"concat(stretches, {buffer_edges}) AS boundary"
    )


def _pair_key(buffers: Buffers, shapes: DataFrame) -> list[str]:
    """Return a pair's grouping keys. Numeric shape columns come first: edges arrive in that order, so grouping is cheap."""
    dtypes = dict(shapes.dtypes)
    return sorted(
        [*get_attribute_columns(shapes), *buffers.rows.columns, BLOCK_COLUMN],
        key=lambda name: dtypes.get(name) == "string",
    )


def _measure_contained_shapes(
    buffers: Buffers, shapes: DataFrame, geom_type: str | None, by_place: bool
) -> DataFrame:
    measured = shapes.selectExpr(
        *get_attribute_columns(shapes),
        *BBOX_COLUMNS,
        f"{geometry.measure(buffers.metric, geom_type)} AS value",
    )
    contained = join_contained_boxes(buffers, measured, by_place)
    return contained.selectExpr(*_pair_key(buffers, shapes), "value", "true AS within")


def _clip_points(buffers: Buffers, shapes: DataFrame) -> DataFrame:
    coords = ("xs[0]", "ys[0]")
    points = shapes.selectExpr(
        *get_attribute_columns(shapes),
        "n_vertices",
        *BBOX_COLUMNS,
        "inline(flatten(parts))",
    )
    contained = buffers.join(
        points,
        coords,
        f"NOT {_BBOX_INSIDE} AND {clipping.contains(buffers.metric, *coords)}",
    )
    return aggregate(
        contained,
        _pair_key(buffers, shapes),
        value="1D",
        within="count(*) = max(n_vertices)",
    )


def _clip_partial_shape_edges(buffers: Buffers, shapes: DataFrame) -> DataFrame:
    with_edge_counts = derive_columns(
        shapes, n_edges="n_vertices - if(geom_type = 'point', 0, size(flatten(parts)))"
    )
    return clipped_edges(buffers, with_edge_counts, condition=f"NOT {_BBOX_INSIDE}")


def _clip_lines(buffers: Buffers, shapes: DataFrame) -> DataFrame:
    segments = _clip_partial_shape_edges(buffers, shapes).filter("meets")
    length = buffers.metric.edge_length(*SEGMENT_COLUMNS)
    return aggregate(
        segments,
        _pair_key(buffers, shapes),
        value=f"sum({length})",
        within=_ALL_EDGES_INSIDE,
    )


def _clip_shapes(buffers: Buffers, shapes: DataFrame) -> DataFrame:
    """Clip and measure polygons or any mix of geometry types."""
    keys = _pair_key(buffers, shapes)
    metric = buffers.metric
    edge_total = f"sum(if(meets, if(filled, {metric.edge_area(*SEGMENT_COLUMNS)}, {metric.edge_length(*SEGMENT_COLUMNS)}), 0D))"
    pairs = _group_edges_by_pair(
        _clip_partial_shape_edges(buffers, shapes),
        keys,
        buffers,
        edge_total=edge_total,
        within=_ALL_EDGES_INSIDE,
    )
    path_area = geometry.sum_over_edges("path", metric.edge_area)
    area = f"greatest(aggregate({clipping.boundary_paths_inside(metric)}, edge_total, (total, path) -> total + {path_area}), 0D)"
    value = f"CASE geom_type WHEN 'polygon' THEN {area} WHEN 'line' THEN edge_total ELSE 1D END"
    return pairs.selectExpr(*keys, f"{value} AS value", "within")


def _group_edges_by_pair(
    edges: DataFrame, keys: list[str], buffers: Buffers, **agg_exprs: str
) -> DataFrame:
    """Group clipped edges by buffer-shape pair, keeping intersecting pairs. Array sizes are bounded by the shape's vertex count."""
    entry_crossing = clipping.boundary_crossing(buffers.metric, *SEGMENT_COLUMNS[:2])
    exit_crossing = clipping.boundary_crossing(buffers.metric, *SEGMENT_COLUMNS[2:])
    pairs = aggregate(
        edges,
        keys,
        **agg_exprs,
        meets="bool_or(meets)",
        winding=f"int(sum(if(filled, {clipping.west_winding()}, 0)))",
        entries=f"sort_array(collect_list(CASE WHEN filled AND meets AND NOT inside1 THEN {entry_crossing} END))",
        exits=f"sort_array(collect_list(CASE WHEN filled AND meets AND NOT inside2 THEN {exit_crossing} END))",
    )
    intersecting = pairs.filter("meets OR winding != 0")
    return derive_columns(
        intersecting, datum=buffers.metric.datum, lon_radius=buffers.metric.lon_radius
    )
