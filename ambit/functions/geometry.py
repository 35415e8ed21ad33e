"""Functions for geometry columns.

Every geometry is stored in a `parts` column: an array of parts, each an array of rings, each a struct of
the coordinate arrays `xs` and `ys`. A line part has one ring, and a point is a ring with one vertex.
Coordinates are in degrees, longitude first, unless a column's name says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from ambit.functions import mercator
from ambit.functions.metrics import Metric
from ambit.functions.sql import array_sum, derive_columns, indexes
from ambit.kernels import rings, simplify, wkb

PARTS_TYPE = "array<array<struct<xs: array<double>, ys: array<double>>>>"
BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
GEOMETRY_COLUMNS = ("n_vertices", *BBOX_COLUMNS, "parts")

_BYTES_PER_SCAN_TASK = 128 << 20
_DECODED_TYPE = (
    "status string, reason string, n_vertices int, "
    f"xmin double, ymin double, xmax double, ymax double, parts {PARTS_TYPE}"
)


def _nondeterministic_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so that Catalyst does not inline it wherever its result is used."""
    return arrow_udf(func, return_type).asNondeterministic()


def with_geometry(df: DataFrame) -> DataFrame:
    """Decode and validate `wkb_geometry` as the row's `geom_type`.

    Adds the geometry columns, `status` (missing, unreadable, invalid or valid) and a `reason` for
    any status other than valid. Never raises on malformed input.
    """
    decoded = _nondeterministic_udf(wkb.decode, _DECODED_TYPE)(
        "geom_type", "wkb_geometry"
    )
    return (
        _ensure_parallelism(df)
        .withColumn("decoded", decoded)
        .selectExpr(*df.columns, "decoded.*")
    )


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input that is too small to give each core a scan task, since decoding is CPU-intensive.

    Input with enough files to occupy half the cores is decoded in the scan tasks, which is cheaper than a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    leaves = df._jdf.logicalPlan().collectLeaves()
    n_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    needs_repartition = (
        n_bytes < n_cores * _BYTES_PER_SCAN_TASK and 2 * len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores) if needs_repartition else df


def filter_valid_geometry(df: DataFrame) -> DataFrame:
    """Add the geometry columns and keep rows with valid geometry, including empty geometry."""
    return with_geometry(df).filter("status = 'valid'").drop("status", "reason")


def select_valid_shapes(df: DataFrame, *columns: str) -> DataFrame:
    """Select `geom_type`, the given columns and the geometry columns from rows with valid, non-empty geometry."""
    return (
        filter_valid_geometry(df)
        .filter("n_vertices > 0")
        .selectExpr("geom_type", *columns, *GEOMETRY_COLUMNS)
    )


def get_attribute_columns(shapes: DataFrame) -> list[str]:
    """Return the names of the non-geometry columns."""
    return [name for name in shapes.columns if name not in GEOMETRY_COLUMNS]


def from_hex(hex_string: str) -> str:
    """Decode a hex string to binary. Malformed input yields empty bytes, which count as unreadable geometry."""
    return f"""(CASE WHEN length({hex_string}) % 2 = 0 THEN coalesce(unhex({hex_string}), X'')
                     WHEN {hex_string} IS NOT NULL THEN X'' END)"""


def to_wkb(geom_type: str, parts: str) -> Column:
    """Encode a geometry as little-endian WKB of the corresponding multi-geometry type, without an SRID."""
    return _nondeterministic_udf(wkb.encode, "binary")(F.expr(geom_type), F.expr(parts))


def polygons_from_edges(edges: str) -> Column:
    """Assemble polygon parts from an array of directed edges (x1, y1, x2, y2) with the interior on their left."""
    return _nondeterministic_udf(rings.assemble, PARTS_TYPE)(F.expr(edges))


def repair_polygon(parts: str) -> Column:
    """Return a valid polygon covering the region enclosed by an invalid polygon's rings."""
    return _nondeterministic_udf(rings.repair, PARTS_TYPE)(F.expr(parts))


def simplified_vertex_indices(parts: str, tolerance: float) -> Column:
    """Return the indices of the vertices retained by Douglas-Peucker simplification for each part of a line."""
    return _nondeterministic_udf(simplify.kept_vertices, "array<array<int>>")(
        F.expr(parts), lit(float(tolerance))
    )


def make_ring(xs: str, ys: str) -> str:
    return f"named_struct('xs', {xs}, 'ys', {ys})"


def make_point(lon: str, lat: str) -> str:
    return f"array(array({make_ring(f'array({lon})', f'array({lat})')}))"


def _map_rings(parts: str, xs: str, ys: str) -> str:
    return f"transform({parts}, part -> transform(part, ring -> {make_ring(xs, ys)}))"


def map_coordinates(
    parts: str, map_x: Callable[[str], str], map_y: Callable[[str], str]
) -> str:
    return _map_rings(
        parts,
        f"transform(ring.xs, v -> {map_x('v')})",
        f"transform(ring.ys, v -> {map_y('v')})",
    )


def flip_axes(parts: str) -> str:
    return _map_rings(parts, "ring.ys", "ring.xs")


def to_mercator(parts: str) -> str:
    return map_coordinates(parts, mercator.x, mercator.y)


def project_shapes(shapes: DataFrame) -> DataFrame:
    """Project parts and bounding boxes to Web Mercator metres, dropping empty shapes."""
    bbox = (
        f"{project(name)} AS {name}"
        for project, name in zip((mercator.x, mercator.y) * 2, BBOX_COLUMNS)
    )
    parts = f"{to_mercator('parts')} AS parts"
    return shapes.filter("n_vertices > 0").selectExpr(
        *get_attribute_columns(shapes), "n_vertices", *bbox, parts
    )


def to_degrees(parts: str) -> str:
    return map_coordinates(parts, mercator.lon, mercator.lat)


def sum_over_edges(ring: str, term: Callable[[str, str, str, str], str]) -> str:
    edge_term = term(
        f"{ring}.xs[e]", f"{ring}.ys[e]", f"{ring}.xs[e + 1]", f"{ring}.ys[e + 1]"
    )
    return f"aggregate({indexes(f'size({ring}.xs) - 1')}, 0D, (subtotal, e) -> subtotal + {edge_term})"


def is_anticlockwise(ring: str) -> str:
    doubled_area = sum_over_edges(
        ring, lambda x1, y1, x2, y2: f"({x1} - {x2}) * ({y1} + {y2} - 2 * {ring}.ys[0])"
    )
    return f"({doubled_area} > 0)"


def length(parts: str, metric: Metric) -> str:
    return f"aggregate(flatten({parts}), 0D, (total, ring) -> total + {sum_over_edges('ring', metric.edge_length)})"


def area(parts: str, metric: Metric) -> str:
    """Return the area of the shells minus the holes, regardless of winding order."""
    signed_area = (
        f"if(place = 0, 1, -1) * abs({sum_over_edges('ring', metric.edge_area)})"
    )
    return array_sum(
        f"flatten(transform({parts}, part -> transform(part, (ring, place) -> {signed_area})))"
    )


def with_centroid(polygons: DataFrame) -> DataFrame:
    """Add the Web Mercator `area` and centroid (`x`, `y`) of non-empty polygons, excluding holes."""

    def ring_moment(factor: Callable[[str, str, str, str], str]) -> str:
        return sum_over_edges(
            "ring",
            lambda *edge: "({0} * {3} - {2} * {1}) * ".format(*edge) + factor(*edge),
        )

    def sum_moments(field: str) -> str:
        return array_sum(
            f"transform(moments, ring -> ring.role * signum(ring.area) * ring.{field})"
        )

    # Translate to the bounding box corner to keep the products small and limit rounding error.
    translated = map_coordinates(
        "parts",
        lambda v: mercator.x(f"{v} - xmin"),
        lambda v: f"{mercator.y(v)} - south",
    )
    moments = f"""struct(if(place = 0, 1, -1) AS role, {ring_moment(lambda *edge: "0.5D")} AS area,
                         {ring_moment(lambda x1, y1, x2, y2: f"({x1} + {x2})")} AS x,
                         {ring_moment(lambda x1, y1, x2, y2: f"({y1} + {y2})")} AS y)"""
    centroids = derive_columns(
        polygons,
        south=mercator.y("ymin"),
        moments=f"flatten(transform({translated}, part -> transform(part, (ring, place) -> {moments})))",
        area=sum_moments("area"),
        x=f"{mercator.x('xmin')} + coalesce(try_divide({sum_moments('x')}, 6 * area), 0D)",
        y=f"south + coalesce(try_divide({sum_moments('y')}, 6 * area), 0D)",
    )
    return centroids.drop("south", "moments")


def measure(metric: Metric, geom_type: str | None = None) -> str:
    """Return 1 for a point, the length of a line or the area of a polygon. Uses the row's `geom_type` by default."""
    measure_by_type = {
        "point": "1D",
        "line": length("parts", metric),
        "polygon": area("parts", metric),
    }
    cases = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in measure_by_type.items()
    )
    return measure_by_type[geom_type] if geom_type else f"(CASE geom_type {cases} END)"
