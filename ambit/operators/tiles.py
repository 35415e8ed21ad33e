"""Index geometries by zoom-12 map tile, so jobs scan only the part of a stored map that they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions import mercator
from ambit.functions.geometry import BBOX_COLUMNS
from ambit.functions.sql import aggregate, clamp, derive_columns, double
from ambit.operators.joins import balanced_join
from ambit.operators.positions import distinct_positions
from ambit.sources.scratch import materialize

TILES_ACROSS = 2**12
# Each partition holds a square block with this many tiles per side, giving at most 4096 partition directories.
BLOCK_TILES = 64
TILE_COLUMNS = ("block", "tile_x", "tile_y")


def _tile_index(tile_coord: str) -> str:
    return f"int({clamp(f'floor({tile_coord})', 0, TILES_ACROSS - 1)})"


def tile_x(lon: str) -> str:
    return _tile_index(f"{TILES_ACROSS} * ({lon} + 180) / 360")


def tile_y(lat: str) -> str:
    return _tile_index(
        f"{TILES_ACROSS // 2} * (1 - ln(tan(pi() / 4 + radians({clamp(lat, -89, 89)}) / 2)) / pi())"
    )


def _explode_to_tiles(
    df: DataFrame, west: str, south: str, east: str, north: str
) -> DataFrame:
    with_tile_x = df.selectExpr(
        "*", f"explode(sequence({tile_x(west)}, {tile_x(east)})) AS tile_x"
    )
    tiles = with_tile_x.selectExpr(
        "*", f"explode(sequence({tile_y(north)}, {tile_y(south)})) AS tile_y"
    )
    return derive_columns(
        tiles,
        block=f"int(tile_x div {BLOCK_TILES} * {TILES_ACROSS} + tile_y div {BLOCK_TILES})",
    )


def index_by_tile(geometries: DataFrame) -> DataFrame:
    """Replicate each geometry to every tile of its bounding box, for storage partitioned by `block`.

    `is_home` flags a geometry's first tile. Rows are sorted so files hold evenly sized tile ranges:
    dense tiles are split across files, and regional queries skip most files.
    """
    tiled = _explode_to_tiles(materialize(geometries), *BBOX_COLUMNS)
    flagged = derive_columns(
        tiled, is_home=f"tile_x = {tile_x('xmin')} AND tile_y = {tile_y('ymax')}"
    )
    return flagged.orderBy(*TILE_COLUMNS, "ogc_fid")


def filter_by_bbox(
    tiles: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return stored rows whose bounding box intersects the given box (in degrees), deduplicated without a shuffle."""
    west, south, east, north = map(double, (west, south, east, north))
    left = tile_x(west)
    right = tile_x(east)
    top = tile_y(north)
    bottom = tile_y(south)
    conditions = (
        f"block div {TILES_ACROSS} BETWEEN {left} div {BLOCK_TILES} AND {right} div {BLOCK_TILES}",
        f"block % {TILES_ACROSS} BETWEEN {top} div {BLOCK_TILES} AND {bottom} div {BLOCK_TILES}",
        f"tile_x BETWEEN {left} AND {right} AND tile_y BETWEEN {top} AND {bottom}",
        f"xmin <= {east} AND xmax >= {west} AND ymin <= {north} AND ymax >= {south}",
        f"tile_x = greatest({left}, {tile_x('xmin')}) AND tile_y = greatest({top}, {tile_y('ymax')})",
    )
    return tiles.filter(" AND ".join(conditions)).drop(*TILE_COLUMNS, "is_home")


def filter_near_locations(
    tiles: DataFrame, locations: DataFrame, radius: float, key_cols: Sequence[str]
) -> DataFrame:
    """Return stored rows from the tiles within `radius` Web Mercator metres of any location.

    Rows are deduplicated on `key_cols`, which shuffles only geometries that span multiple tiles.
    """
    margin = double(radius + 1)
    mercator_y = mercator.y("lat")
    bounds = [
        (
            f"lon {sign} {mercator.lon(margin)}",
            mercator.lat(f"({mercator_y} {sign} {margin})"),
        )
        for sign in "-+"
    ]
    nearby_tiles = materialize(
        _explode_to_tiles(distinct_positions(locations), *bounds[0], *bounds[1])
        .select(*TILE_COLUMNS)
        .distinct()
    )
    # Each column has at most 4096 values. Filtering on them as literals enables partition and row group pruning.
    distinct_values = aggregate(
        nearby_tiles, [], **{name: f"collect_set({name})" for name in TILE_COLUMNS}
    ).first()
    for name in TILE_COLUMNS:
        tiles = tiles.filter(tiles[name].isin(distinct_values[name]))
    matched = balanced_join(tiles, nearby_tiles, TILE_COLUMNS, "left_semi").drop(
        *TILE_COLUMNS, "is_home"
    )
    in_one_tile = (
        f"{tile_x('xmin')} = {tile_x('xmax')} AND {tile_y('ymin')} = {tile_y('ymax')}"
    )
    return matched.filter(in_one_tile).unionByName(
        matched.filter(f"NOT ({in_one_tile})").dropDuplicates(list(key_cols))
    )
