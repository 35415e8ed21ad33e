"""Build feature tables from raw map layers, and provide the map subsets shared by other jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import geometry
from ambit.functions.geometry import GEOMETRY_COLUMNS
from ambit.functions.sql import derive_columns
from ambit.operators.components import with_component_aggregates
from ambit.operators.copies import with_duplicate_groups
from ambit.operators.joins import vocabulary_filter
from ambit.operators.tags import (
    FEATURE_TYPE,
    tags_from_columns,
    count_tags,
    frequent_features,
    frequent_types,
    is_frequent_and_specific,
    parse_hstore_tags,
    tagged_shapes,
)
from ambit.operators.touching import link_touching_polygons
from ambit.session import once
from ambit.sources.scratch import materialize
from ambit.sources.store import Store, with_gid
from ambit.sources.tables import (
    ALL_TAGS,
    LAYER_TAGS,
    read_layers,
    read_whole_layer,
    union_all,
)

# The tag columns to use, by geometry kind.
type Tags = Mapping[str, Sequence[str]]

# Feature table columns read by the context jobs.
MEASURED_COLUMNS = ("ogc_fid", *FEATURE_TYPE, *GEOMETRY_COLUMNS)
# Default tag expression for a row of any layer.
LAYER_TAG_VALUES = tags_from_columns(ALL_TAGS)
MAJOR_ROADS = ("motorway", "trunk", "primary", "secondary")


def select_shapes(
    spark: SparkSession, data_dir: str, kind: str, condition: str, *columns: str
) -> DataFrame:
    """Return a layer's valid, non-empty shapes matching a tag condition, materialized so they are decoded once."""
    return materialize(
        geometry.select_valid_shapes(
            read_layers(spark, data_dir, [kind]).filter(condition), *columns
        )
    )


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_shapes(
        spark, data_dir, "line", "highway IS NOT NULL", "ogc_fid", "highway"
    )


def read_major_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_shapes(
        spark, data_dir, "line", f"highway IN {MAJOR_ROADS}", "ogc_fid", "highway"
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_shapes(
        spark,
        data_dir,
        "polygon",
        "boundary = 'administrative'",
        "ogc_fid AS district_fid",
    )


def extract_features(layers: DataFrame) -> DataFrame:
    """Extract features from one or more layers using the default tag columns."""
    tags = tags_from_columns([tag for tag in ALL_TAGS if tag in layers.columns])
    return frequent_features(layers, tags).selectExpr(*MEASURED_COLUMNS)


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(extract_features(read_layers(spark, data_dir)))


def feature_table_builder(
    layers: Mapping[str, DataFrame], tags: Tags, store: Store
) -> Callable[[str], DataFrame]:
    """Return a function that overwrites `<kind>_features` with one row per valid geometry and frequent, specific tag value.

    Tags are counted once for all layers, when the first table needs them. The decoded geometry
    is stored alongside the original WKB so that downstream jobs stay in the JVM.
    """
    tag_counts = union_all(
        count_tags(layer, tags_from_columns(tags[kind]))
        for kind, layer in layers.items()
    )
    get_frequent_type_filter = once(
        partial(vocabulary_filter, frequent_types(tag_counts))
    )
    columns = ("ogc_fid", "osm_id", *FEATURE_TYPE, "wkb_geometry", *GEOMETRY_COLUMNS)

    def build(kind: str) -> DataFrame:
        shapes = tagged_shapes(layers[kind], tags_from_columns(tags[kind])).selectExpr(
            *columns
        )
        return store.replace(
            f"{kind}_features", with_gid(get_frequent_type_filter()(shapes))
        )

    return build


def text_columns(layer: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in layer.dtypes
        if dtype == "string" and name != "geom_type"
    ]


def check_tags(kind: str, tags: Sequence[str], columns: Sequence[str]) -> None:
    """Raise `ValueError` if any tag is not one of the layer's text columns."""
    if unknown_tags := sorted(set(tags) - set(columns)):
        raise ValueError(
            f"the {kind} layer has no text column {', '.join(unknown_tags)}"
        )


def read_layer_with_tags(
    spark: SparkSession, data_dir: str, kind: str, tags: Sequence[str]
) -> DataFrame:
    """Read a raw layer with the given tag columns. The file schema is inspected only for non-default tags."""
    if set(tags) <= set(LAYER_TAGS[kind]):
        return read_layers(spark, data_dir, [kind])
    layer = read_whole_layer(spark, data_dir, kind)
    check_tags(kind, tags, text_columns(layer))
    return layer


def build_layer_features(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    kind: str,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    tags = LAYER_TAGS[kind] if tags is None else tags
    return feature_table_builder(
        {kind: read_layer_with_tags(spark, data_dir, kind, tags)}, {kind: tags}, store
    )(kind)


def point_features_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: Sequence[str] = LAYER_TAGS["point"],
) -> DataFrame:
    """Build the `point_features` table from the raw point layer."""
    features = build_layer_features(
        spark, data_dir, Store(spark, out_dir), "point", tags
    )
    return features.drop("geom_type", *GEOMETRY_COLUMNS)


def line_features_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: Sequence[str] = LAYER_TAGS["line"],
) -> DataFrame:
    """Build the `line_features` table from the raw line layer."""
    features = build_layer_features(
        spark, data_dir, Store(spark, out_dir), "line", tags
    )
    return features.drop("geom_type", *GEOMETRY_COLUMNS)


def polygon_features_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: Sequence[str] = LAYER_TAGS["polygon"],
) -> DataFrame:
    """Build the `polygon_features` table from the raw polygon layer."""
    features = build_layer_features(
        spark, data_dir, Store(spark, out_dir), "polygon", tags
    )
    return features.drop("geom_type", *GEOMETRY_COLUMNS)


def tag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each tag column, and flag those included in the feature tables."""
    return derive_columns(
        count_tags(read_layers(spark, data_dir), LAYER_TAG_VALUES),
        kept=is_frequent_and_specific("n_rows"),
    )


def other_tags_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features for tags with no dedicated column, such as railways, applying the standard filters."""
    features = frequent_features(
        read_layers(spark, data_dir), parse_hstore_tags("other_tags")
    )
    return features.select("geom_type", "ogc_fid", "geo_feature", "feature_type")


def duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map rows that duplicate an earlier row's tags and vertices, inflating counts, lengths and areas."""
    shapes = geometry.select_valid_shapes(
        read_layers(spark, data_dir), "ogc_fid", *ALL_TAGS
    )
    return with_duplicate_groups(shapes, ALL_TAGS, "geom_type").filter(
        "ogc_fid != kept_fid"
    )


def land_use_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching or overlapping polygons with the same land use into patches, such as industrial estates."""
    layer = read_layers(spark, data_dir, ["polygon"]).filter("landuse IS NOT NULL")
    shapes = geometry.select_valid_shapes(layer, "ogc_fid", "landuse")
    polygons = with_duplicate_groups(
        shapes, ["landuse"], "geom_type", "landuse", *GEOMETRY_COLUMNS
    )
    edges = link_touching_polygons(polygons.filter("ogc_fid = kept_fid"), "landuse")
    members = polygons.select("ogc_fid", "landuse", "kept_fid")
    return with_component_aggregates(
        members, "kept_fid", edges, patch_id="min(ogc_fid)", n_polygons="count(*)"
    ).drop("kept_fid")
