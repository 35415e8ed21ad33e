"""Map geometry jobs: decoding, validation, conversion, measurement and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions import ellipsoid, geometry, mercator
from ambit.functions.metrics import GEODESIC, PLANAR
from ambit.functions.sql import aggregate
from ambit.operators.runs import EDGE, extract_edges, extract_vertices
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import ALL_TAGS, LAYER_TAGS, read_layers


def geometry_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode all layers to one row per vertex, writing rows that fail to parse to `unreadable_geometry`."""
    decoded = geometry.with_geometry(read_layers(spark, data_dir))
    unreadable_wkb = "if(status = 'unreadable', wkb_geometry, NULL) AS wkb_geometry"
    decoded = materialize(
        decoded.selectExpr("geom_type", "ogc_fid", "reason", "parts", unreadable_wkb)
    )
    Store(spark, out_dir).replace(
        "unreadable_geometry", decoded.filter("wkb_geometry IS NOT NULL").drop("parts")
    )
    return extract_vertices(decoded, "geom_type", "ogc_fid")


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every map geometry as missing, unreadable, invalid or valid, with a reason unless it is valid."""
    return geometry.with_geometry(read_layers(spark, data_dir)).select(
        "geom_type", "ogc_fid", "status", "reason"
    )


def geometry_to_mercator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject valid shapes to Web Mercator metres and write them to `mercator_layers` with tags and bounding boxes."""
    shapes = geometry.select_valid_shapes(
        read_layers(spark, data_dir), "ogc_fid", *ALL_TAGS
    )
    bbox_exprs = (
        f"{project(column)} AS {column}"
        for column, project in zip(geometry.BBOX_COLUMNS, (mercator.x, mercator.y) * 2)
    )
    projected = shapes.withColumn(
        "wkb_mercator", geometry.to_wkb("geom_type", geometry.to_mercator("parts"))
    )
    projected = projected.selectExpr(
        "geom_type", "ogc_fid", *ALL_TAGS, "n_vertices", *bbox_exprs, "wkb_mercator"
    )
    return (
        Store(spark, out_dir)
        .replace("mercator_layers", projected, "geom_type")
        .drop(*ALL_TAGS)
    )


def geometry_flip_axes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid geometries to `flipped_layers` as normalized hex WKB in lat/lon axis order."""
    valid = geometry.filter_valid_geometry(read_layers(spark, data_dir))
    flipped = F.hex(
        geometry.to_wkb(
            "geom_type", f"if(n_vertices > 0, {geometry.flip_axes('parts')}, array())"
        )
    )
    exported = valid.select(
        "geom_type", "ogc_fid", *ALL_TAGS, flipped.alias("flipped_hex")
    )
    return (
        Store(spark, out_dir)
        .replace("flipped_layers", exported, "geom_type")
        .drop(*ALL_TAGS)
    )


def feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planar (Web Mercator) and geodesic lengths of valid lines and areas of valid polygons."""
    lines, polygons = (
        geometry.filter_valid_geometry(read_layers(spark, data_dir, [geom_type]))
        for geom_type in ("line", "polygon")
    )
    # Treat an empty line as a single point so its row is not dropped.
    parts_expr = (
        f"if(n_vertices > 0, parts, {geometry.make_point('0D', '0D')}) AS parts"
    )
    segments = extract_edges(
        lines.selectExpr("geom_type", "ogc_fid", parts_expr)
    ).select("geom_type", "ogc_fid", *EDGE)
    lengths = aggregate(
        ellipsoid.with_geodesic_length(segments),
        ["geom_type", "ogc_fid"],
        planar_measure=f"sum({mercator.edge_length(*EDGE)})",
        geodesic_measure="sum(length)",
    )
    area_exprs = (
        f"{geometry.area('parts', metric)} AS {metric.name}_measure"
        for metric in (PLANAR, GEODESIC)
    )
    return lengths.unionByName(polygons.selectExpr("geom_type", "ogc_fid", *area_exprs))


def polygon_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the invalid polygons that feature extraction drops, so their area can be included."""
    invalid = geometry.with_geometry(read_layers(spark, data_dir, ["polygon"])).filter(
        "status = 'invalid'"
    )
    repaired = invalid.select(
        "ogc_fid", geometry.repair_polygon("parts").alias("parts")
    )
    encoded = repaired.withColumn("repaired_wkb", geometry.to_wkb("'polygon'", "parts"))
    return encoded.selectExpr(
        "ogc_fid", f"{geometry.area('parts', PLANAR)} AS area", "repaired_wkb"
    )


def line_simplify(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 10,
) -> DataFrame:
    """Simplify the line layer to within `tolerance` Web Mercator metres and return the retained vertices.

    Writes `simplified_lines` with the tags, the new `wkb_geometry`, and each part's `kept` vertices with
    their original indices.
    """
    attribute_columns = ("ogc_fid", "osm_id", *LAYER_TAGS["line"])
    lines = geometry.select_valid_shapes(
        read_layers(spark, data_dir, ["line"]), *attribute_columns
    )
    vertex_expr = (
        "struct(place AS vertex_no, ring.xs[place] AS lon, ring.ys[place] AS lat)"
    )
    retained_vertices_expr = f"zip_with(flatten(parts), places, (ring, own) -> transform(own, place -> {vertex_expr}))"
    ring_expr = geometry.make_ring("vertices.lon", "vertices.lat")
    simplified = (
        lines.withColumn(
            "places",
            geometry.simplified_vertex_indices(
                geometry.to_mercator("parts"), tolerance
            ),
        )
        .selectExpr(*attribute_columns, f"{retained_vertices_expr} AS kept")
        .withColumn(
            "wkb_geometry",
            geometry.to_wkb(
                "'line'", f"transform(kept, vertices -> array({ring_expr}))"
            ),
        )
    )
    stored = Store(spark, out_dir).replace("simplified_lines", simplified)
    parts = stored.selectExpr("ogc_fid", "posexplode(kept) AS (part_no, vertices)")
    return parts.selectExpr("ogc_fid", "part_no", "inline(vertices)")
