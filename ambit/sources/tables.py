"""Schemas and readers for the input tables, each a `<name>.parquet` file or folder in a common data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ambit.settings import get_setting

KINDS = ("point", "line", "polygon")
ROW_KEY = ("geom_type", "ogc_fid")

# The tag columns of each map layer.
LAYER_TAGS = {
    "point": ("highway",),
    "line": ("highway", "waterway", "aerialway", "man_made"),
    "polygon": ("aeroway", "amenity", "building", "landuse", "natural_tag", "tourism"),
}
ALL_TAGS = LAYER_TAGS["line"] + LAYER_TAGS["polygon"]

# Web Mercator is unusable near the poles, so locations beyond 85 degrees latitude are excluded.
IN_RANGE = "abs(lon) <= 180 AND abs(lat) <= 85"


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def _layer_schema(*tags: str) -> str:
    return f"ogc_fid bigint, {_string_columns_ddl('osm_id', 'feature_name', *tags, 'other_tags')}, wkb_geometry binary"


SCHEMAS = {
    "sensor_locations": "sensor_id bigint, lon double, lat double",
    "extra_locations": "sensor_id bigint, lon double, lat double",
    "grid_points": "grid_id bigint, lon double, lat double",
    "location_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "map_points": _layer_schema(*LAYER_TAGS["point"]),
    "map_lines": _layer_schema(*LAYER_TAGS["line"]),
    "map_polygons": _layer_schema("osm_way_id", *LAYER_TAGS["polygon"], "boundary"),
    "map_edits": "edit_id bigint, edited_at timestamp, edit_kind string, geom_type string, ogc_fid bigint, "
    + _string_columns_ddl(*ALL_TAGS, "wkb_hex"),
    "pm25_readings": "sensor_id bigint, observed_at timestamp, received_at timestamp, pm25 double, humidity int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but fail fast if a column is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'absent')}, not {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(f"{name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_setting(spark, "bytesPerBatch")
    )
    # Use a glob pattern so that the path can match a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_sensors(
    spark: SparkSession, data_dir: str, name: str = "sensor_locations"
) -> DataFrame:
    """Read a location table, keeping only rows with coordinates in the supported range."""
    return read_table(spark, data_dir, name).where(IN_RANGE)


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sensors(spark, data_dir, "grid_points")


def read_layers(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Union the standard columns of the raw map layers and add `geom_type`. Columns missing from a layer are null."""
    layers = {
        kind: read_table(spark, data_dir, f"map_{kind}s") for kind in check_kinds(kinds)
    }
    return union_all(
        df.selectExpr(f"'{kind}' AS geom_type", "*") for kind, df in layers.items()
    )


def read_whole_layer(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read every column in the files of one raw map layer and add `geom_type`."""
    return spark.read.parquet(f"{data_dir}/map_{kind}s.parquet").selectExpr(
        f"'{kind}' AS geom_type", "*"
    )


def check_kinds(kinds: Sequence[str]) -> Sequence[str]:
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"geometry kinds must be among {KINDS}, not {kinds!r}")
    return kinds


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as a report or a model."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
