"""Split geometries into runs: short sequences of consecutive edges, each with its own bounding box.

Joins operate on runs, so a sensor is compared only with the nearby edges of a 12,000-vertex forest
polygon, and shuffled or replicated rows always stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ambit.functions.geometry import is_anticlockwise

EDGES_PER_RUN = 16

EDGE = ("x1", "y1", "x2", "y2")
RUN_BOX = ("run_west", "run_south", "run_east", "run_north")
# Ray casting: a point is inside a polygon if an odd number of edges pass west of it. A polygon run
# therefore affects points to its east, so the shadow box extends to the eastern bound of its ring.
SHADOW_BOX = ("run_west", "run_south", "shadow_east", "run_north")


def split_runs(geometries: DataFrame) -> DataFrame:
    """Explode `parts` into runs with `part_no`, `first_vertex`, vertex arrays `xs` and `ys`, and both boxes.

    Polygon runs are flagged as `filled` and oriented with the interior on their left.
    """
    passthrough_cols = [
        *(name for name in geometries.columns if name != "parts"),
        "filled",
    ]
    rings = (
        geometries.selectExpr(
            *passthrough_cols[:-1],
            "geom_type = 'polygon' AS filled",
            "posexplode(parts) AS (part_no, part)",
        )
        .selectExpr(*passthrough_cols, "part_no", "posexplode(part) AS (ring_no, ring)")
        .selectExpr(
            *passthrough_cols,
            "part_no",
            "ring.xs AS ring_xs",
            "ring.ys AS ring_ys",
            f"filled AND {is_anticlockwise('ring')} != (ring_no = 0) AS backwards",
            "CASE WHEN filled THEN array_max(ring.xs) END AS ring_east",
        )
    )
    vertex_indices = (
        f"sequence(start, least(start + {EDGES_PER_RUN}, size(ring_xs) - 1))"
    )
    xs, ys = (
        f"transform({vertex_indices}, i -> ring_{name}[i]) AS {name}"
        for name in ("xs", "ys")
    )
    run_struct = f"struct(start AS start, {xs}, {ys})"
    chunked_runs = f"transform(sequence(0, size(ring_xs) - 2, {EDGES_PER_RUN}), start -> {run_struct})"
    single_run = "array(struct(0 AS start, ring_xs AS xs, ring_ys AS ys))"
    runs_expr = (
        f"inline(if(size(ring_xs) > {EDGES_PER_RUN + 1}, {chunked_runs}, {single_run}))"
    )
    runs = rings.selectExpr(
        *passthrough_cols, "part_no", "backwards", "ring_east", runs_expr
    )
    return runs.selectExpr(
        *passthrough_cols,
        "part_no",
        "start AS first_vertex",
        "if(backwards, reverse(xs), xs) AS xs",
        "if(backwards, reverse(ys), ys) AS ys",
        "array_min(xs) AS run_west",
        "array_min(ys) AS run_south",
        "array_max(xs) AS run_east",
        "array_max(ys) AS run_north",
        "coalesce(ring_east, array_max(xs)) AS shadow_east",
    )


def split_edges(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per edge (x1, y1)->(x2, y2). A point yields one zero-length edge.

    For lines, `segment_no` is the index of the edge within its part.
    """
    passthrough_cols = [
        name
        for name in runs.columns
        if name not in ("first_vertex", "xs", "ys", *RUN_BOX, *SHADOW_BOX)
    ]
    next_index = "least(edge_no + 1, size(xs) - 1)"
    return (
        runs.selectExpr("*", "posexplode(xs) AS (edge_no, x1)")
        .filter("edge_no = 0 OR edge_no < size(xs) - 1")
        .selectExpr(
            *passthrough_cols,
            "first_vertex + edge_no AS segment_no",
            "x1",
            "get(ys, edge_no) AS y1",
            f"get(xs, {next_index}) AS x2",
            f"get(ys, {next_index}) AS y2",
        )
    )


def extract_edges(geometries: DataFrame) -> DataFrame:
    return split_edges(split_runs(geometries))


def extract_vertices(geometries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per stored vertex, with `columns` plus `part_no`, `ring_no`, `vertex_no`, `lon` and `lat`."""
    return (
        geometries.selectExpr(*columns, "posexplode(parts) AS (part_no, part)")
        .selectExpr(*columns, "part_no", "posexplode(part) AS (ring_no, ring)")
        .selectExpr(
            *columns,
            "part_no",
            "ring_no",
            "posexplode(arrays_zip(ring.xs, ring.ys)) AS (vertex_no, vertex)",
        )
        .selectExpr(
            *columns,
            "part_no",
            "ring_no",
            "vertex_no",
            "vertex.xs AS lon",
            "vertex.ys AS lat",
        )
    )
