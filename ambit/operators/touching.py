"""Find polygons that touch or overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ambit.functions import plane
from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.box_join import box_join
from ambit.operators.components import with_component_aggregates
from ambit.operators.joins import balanced_join
from ambit.operators.ordering import with_prefix_sum
from ambit.operators.polygons import (
    MAP_GRID,
    SEGMENT,
    as_others,
    other_box,
    points_in_polygons,
    with_other_edges,
)
from ambit.operators.runs import EDGE, RUN_BOX, split_edges, split_runs
from ambit.sources.scratch import materialize

# At least this many polygons around one point form an overlap group, whose members skip pairwise comparison.
MIN_OVERLAP_GROUP_SIZE = 64


def link_touching_polygons(polygons: DataFrame, join_key: str) -> DataFrame:
    """Return enough `ogc_fid` links (a, b) to connect all intersecting polygons with the same `join_key` value."""
    group_links = _link_overlap_groups(polygons, join_key)
    polygons = polygons.select("geom_type", "ogc_fid", join_key, "parts")
    if group_links is None:
        return _link_intersecting_polygons(polygons, polygons, [join_key])
    return group_links.unionByName(
        _link_intersecting_polygons(
            *_with_cross_group_join_keys(polygons, group_links), [join_key, "match"]
        )
    )


def _link_intersecting_polygons(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Link two polygons if their boundaries intersect or one contains a part of the other."""
    parts = right.selectExpr(
        "ogc_fid AS b", *join_keys, "explode(parts) AS part"
    ).filter("size(part) > 0")
    first_vertices = parts.selectExpr(
        "b", *join_keys, "part[0].xs[0] AS lon", "part[0].ys[0] AS lat"
    )
    containment_links = points_in_polygons(first_vertices, left, join_keys).selectExpr(
        "ogc_fid AS a", "b"
    )
    return (
        _link_intersecting_boundaries(left, right, join_keys)
        .unionByName(containment_links)
        .filter("a != b")
        .distinct()
    )


def _link_intersecting_boundaries(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    right_runs = materialize(as_others(split_runs(right), "ogc_fid AS b", *join_keys))
    run_pairs = box_join(
        split_runs(left), RUN_BOX, right_runs, other_box(RUN_BOX), MAP_GRID, join_keys
    ).filter("ogc_fid < b")
    edge_pairs = with_other_edges(
        split_edges(run_pairs).filter(
            plane.boxes_intersect(plane.segment_bbox(*EDGE), other_box(RUN_BOX))
        )
    )
    return edge_pairs.filter(plane.segments_intersect(EDGE, SEGMENT)).selectExpr(
        "ogc_fid AS a", "b"
    )


def _link_overlap_groups(polygons: DataFrame, join_key: str) -> DataFrame | None:
    """Find points where many polygons are centred, and link the polygons covering each to their minimum `ogc_fid`.

    Return None if there are no such points.
    """
    with_grid_step = derive_columns(
        polygons, step="pow(2, floor(log2(least(xmax - xmin, ymax - ymin))) - 1)"
    )
    centre_key = (
        "rint((xmin + xmax) / 2 / step) * step AS lon",
        "rint((ymin + ymax) / 2 / step) * step AS lat",
        join_key,
    )
    dense_centres = (
        aggregate(with_grid_step, centre_key, n="count(*)")
        .filter(f"n >= {MIN_OVERLAP_GROUP_SIZE}")
        .drop("n")
    )
    if dense_centres.isEmpty():
        return None
    covering_polygons = materialize(
        points_in_polygons(dense_centres, polygons, [join_key])
    )
    min_ids = aggregate(covering_polygons, dense_centres.columns, b="min(ogc_fid)")
    return balanced_join(covering_polygons, min_ids, dense_centres.columns).selectExpr(
        "ogc_fid AS a", "b"
    )


def _with_cross_group_join_keys(
    polygons: DataFrame, group_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join whose `match` key pairs any two polygons once, except within an overlap group.

    Groups are numbered as the leaves of a binary tree, and two groups match at the level where their paths diverge.
    """
    with_groups = with_component_aggregates(
        polygons, "ogc_fid", group_links, pile="min(ogc_fid)", n_members="count(*)"
    )
    groups = materialize(
        with_groups.filter(
            f"ogc_fid = pile AND n_members >= {MIN_OVERLAP_GROUP_SIZE}"
        ).select("pile")
    )
    depth = max(groups.count() - 1, 1).bit_length()
    leaves = with_prefix_sum(groups, "number", "1", ["pile"]).selectExpr(
        "pile", f"{2**depth} + number AS leaf"
    )
    with_leaves = materialize(
        balanced_join(with_groups, materialize(leaves), ["pile"], "left")
    )

    def explode_join_keys(
        ungrouped_keys: str, key_to_ungrouped: int, xor_mask: int
    ) -> DataFrame:
        path_keys = ", ".join(
            f"shiftright(leaf, {level}) ^ {xor_mask}" for level in range(depth)
        )
        keys_expr = f"if(leaf IS NULL, array({ungrouped_keys}), array({key_to_ungrouped}, {path_keys}))"
        return with_leaves.selectExpr(
            *polygons.columns, f"explode({keys_expr}) AS match"
        )

    return explode_join_keys("0", key_to_ungrouped=1, xor_mask=0), explode_join_keys(
        "0, 1", key_to_ungrouped=0, xor_mask=1
    )
