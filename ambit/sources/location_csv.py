"""Location CSV: a header `sensor_id,lon,lat`, then one location per line.

Delivered files are often untidy. A trailing carriage return, spaces around a field and one pair of
double quotes around its value are ignored; any other departure makes a line bad, for a named reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv

from ambit.functions.sql import derive_columns, filter_without_pushdown
from ambit.sources.tables import IN_RANGE

LOCATION_COLUMNS = ("sensor_id", "lon", "lat")

# Read fields as strings and validate them afterwards, since Spark's casts accept NaN, `1d` and `0x1p3`.
_FIELDS_SCHEMA = "sensor_id string, lon string, lat string, malformed string"
_FIELDS_OPTIONS = {
    "quote": "",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_location_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding `sensor_id`, `lon`, `lat` and `defect` (null for valid lines)."""
    cleaned = derive_columns(
        lines,
        text=r"regexp_replace(line_text, r'\r\z', '')",
        n_commas="length(text) - length(replace(text, ','))",
    )
    fields = from_csv(
        expr("if(n_commas = 2, text, NULL)"), _FIELDS_SCHEMA, _FIELDS_OPTIONS
    )
    parsed = derive_columns(
        cleaned.withColumn("fields", fields),
        **{
            f"{name}_text": _unquote_field(f"fields.{name}")
            for name in LOCATION_COLUMNS
        },
        sensor_id=_parse_number("sensor_id_text", _INTEGER_PATTERN, "bigint"),
        lon=_parse_number("lon_text", _DECIMAL_PATTERN, "double"),
        lat=_parse_number("lat_text", _DECIMAL_PATTERN, "double"),
    )
    defect = f"""CASE WHEN coalesce(trim(text), '') = '' THEN 'blank'
                      WHEN n_commas != 2 THEN 'field_count'
                      WHEN '' IN (sensor_id_text, lon_text, lat_text) THEN 'missing_value'
                      WHEN sensor_id IS NULL OR lon IS NULL OR lat IS NULL THEN 'bad_number'
                      WHEN NOT ({IN_RANGE}) THEN 'out_of_range' END"""
    return filter_without_pushdown(
        parsed, "true", *lines.columns, *LOCATION_COLUMNS, f"{defect} AS defect"
    )


def _unquote_field(field: str) -> str:
    return rf"""regexp_replace(trim(coalesce({field}, '')), r'(?s)^"(.*)"\z', '$1')"""


def _parse_number(column: str, pattern: str, data_type: str) -> str:
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"


def parse_delivered_locations(location_lines: DataFrame) -> DataFrame:
    """Parse a table of raw location CSV lines, skipping the header (line 1) of each file."""
    return parse_location_lines(location_lines.filter("line_no != 1"))


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read locations from a CSV file with a header, or a directory of such files, dropping invalid lines."""
    fields = spark.read.options(header=True, maxColumns=1 << 20, **_FIELDS_OPTIONS).csv(
        path, _FIELDS_SCHEMA
    )
    field_exprs = ", ".join(f"coalesce({name}, '')" for name in LOCATION_COLUMNS)
    lines = fields.selectExpr(
        f"coalesce(malformed, concat_ws(',', {field_exprs})) AS line_text"
    )
    return (
        parse_location_lines(lines).filter("defect IS NULL").select(*LOCATION_COLUMNS)
    )


def write_location_csv(locations: DataFrame, path: str) -> None:
    """Write locations to a new directory of CSV files with headers, preserving full coordinate precision."""
    locations.select(*LOCATION_COLUMNS).write.csv(path, header=True)
