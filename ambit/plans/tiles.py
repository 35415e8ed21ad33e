"""Gridded map jobs: per-cell context for the whole map, and a tile store for regional reads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import geometry
from ambit.operators import tiles
from ambit.operators.buffers import RADII
from ambit.operators.joins import balanced_join
from ambit.operators.raster import measure_per_cell
from ambit.operators.tags import (
    FEATURE_TYPE,
    count_tags,
    features_of_types,
    frequent_types,
)
from ambit.plans.context import measure_context
from ambit.plans.features import LAYER_TAG_VALUES, MEASURED_COLUMNS, map_features
from ambit.session import run_concurrently
from ambit.sources.scratch import materialize
from ambit.sources.store import Store, distinct_partition_values
from ambit.sources.tables import (
    ALL_TAGS,
    ROW_KEY,
    read_layers,
    read_sensors,
    create_small_df,
)

TILE_TABLE = "map_tiles"
TAG_COUNTS_TABLE = "map_tag_counts"
REGIONAL_TABLE = "regional_context"
# Side length of a square region, in tiles.
REGION_TILES = 8

_REGIONS_ACROSS = tiles.TILES_ACROSS // REGION_TILES


def cell_context(
    spark: SparkSession, data_dir: str, cell_size: float = 1000
) -> DataFrame:
    """Compute counts, lengths and areas per feature type for each cell of a Web Mercator grid."""
    return measure_per_cell(
        map_features(spark, data_dir), FEATURE_TYPE, cell_size
    ).filter("value >= 0.01D")


def feature_tile_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every valid shape to `map_tiles`, indexed by each zoom-12 tile its bounding box intersects.

    Global tag value counts are written to `map_tag_counts`, since they cannot be derived from a single region.
    """
    store = Store(spark, out_dir)
    layers = read_layers(spark, data_dir)
    shapes = geometry.select_valid_shapes(
        layers, "ogc_fid", "osm_id", *ALL_TAGS, "wkb_geometry"
    ).drop("parts", "n_vertices")
    stored, _ = run_concurrently(
        spark,
        lambda: store.replace(TILE_TABLE, tiles.index_by_tile(shapes), "block"),
        partial(store.replace, TAG_COUNTS_TABLE, count_tags(layers, LAYER_TAG_VALUES)),
    )
    return stored.select("tile_x", "tile_y", *ROW_KEY, "is_home")


def read_region(
    store: Store, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Read stored map rows whose bounding box intersects the given bounds in degrees, deduplicated without a shuffle."""
    return tiles.filter_by_bbox(store.read(TILE_TABLE), west, south, east, north)


def _assign_regions(sensors: DataFrame) -> DataFrame:
    return sensors.selectExpr(
        f"int({tiles.tile_x('lon')} div {REGION_TILES}) AS region_x",
        f"int({tiles.tile_y('lat')} div {REGION_TILES}) AS region_y",
        f"region_x * {_REGIONS_ACROSS} + region_y AS region",
        "*",
    )


def regional_context(
    store: Store,
    sensors: DataFrame,
    regions: Iterable[Sequence[int]],
    radii: Sequence[int] = RADII,
) -> DataFrame:
    """Overwrite the `regional_context` partitions for the given (x, y) regions and return the full table.

    Only tiles that intersect the buffers of those regions' sensors are read.
    """
    region_ids = {x * _REGIONS_ACROSS + y for x, y in regions}
    target_regions = create_small_df(store.spark, zip(region_ids), "region int")
    region_sensors = materialize(
        balanced_join(_assign_regions(sensors), target_regions, ["region"], "left_semi")
    )
    nearby_shapes = tiles.filter_near_locations(
        store.read(TILE_TABLE), region_sensors, max(radii), ROW_KEY
    )
    features = features_of_types(
        nearby_shapes, LAYER_TAG_VALUES, frequent_types(store.read(TAG_COUNTS_TABLE))
    )
    features = materialize(features.select(*MEASURED_COLUMNS))
    store.replace_partitions(
        REGIONAL_TABLE,
        measure_context(region_sensors, features, radii),
        "region",
        region_ids,
    )
    return store.read(REGIONAL_TABLE).drop("region")


def regional_context_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Iterable[Sequence[int]] | None = None,
) -> DataFrame:
    """Build the context table by region from the tile store, so each region can be recomputed independently.

    If `regions` is None, rebuild the tile store and process every region. Otherwise reuse the tile store if it exists.
    """
    store = Store(spark, out_dir)
    sensors = read_sensors(spark, data_dir)
    if regions is None or not (store.has(TILE_TABLE) and store.has(TAG_COUNTS_TABLE)):
        feature_tile_store(spark, data_dir, store.root)
    if regions is None:
        existing_regions = store.read(REGIONAL_TABLE, schema="region int").select(
            "region"
        )
        region_ids = distinct_partition_values(
            _assign_regions(sensors).select("region").union(existing_regions), "region"
        )
        regions = [divmod(region_id, _REGIONS_ACROSS) for region_id in region_ids]
    return regional_context(store, sensors, regions)
