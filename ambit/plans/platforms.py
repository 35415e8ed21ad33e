"""Benchmark the three context tasks on Spark and on a spatial database."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ambit.operators.buffers import RADII
from ambit.plans.context import measure_context
from ambit.plans.features import map_features
from ambit.sources.database import Database
from ambit.sources.tables import IN_RANGE, KINDS, read_sensors, create_small_df

_SUMMARY_AGGREGATES = ("count(*) AS n_rows", "sum(value) AS total_value")

_INTERSECTION_SQL = "ST_Transform(ST_Intersection(wkb_geometry, outline), 3857)"
_POSTGIS_MEASURES = {
    "point": "1",
    "line": f"ST_Length({_INTERSECTION_SQL})",
    "polygon": f"ST_Area({_INTERSECTION_SQL})",
}


def postgis_task(kind: str) -> str:
    """Build a PostGIS query over `sensor_locations` and `<kind>_features` that summarizes the context in one row."""
    return f"""
        WITH rings AS (
            SELECT sensor_id, radius, ST_Transform(ST_Buffer(centre, radius), 4326) AS outline
            FROM sensor_locations,
                LATERAL ST_Transform(ST_Point(lon, lat, 4326), 3857) AS centre,
                unnest(ARRAY{list(RADII)}) AS radius
            WHERE {IN_RANGE}
        ), context AS (
            SELECT sum({_POSTGIS_MEASURES[kind]}) AS value
            FROM rings JOIN {kind}_features ON ST_Intersects(wkb_geometry, outline)
            GROUP BY sensor_id, radius, geo_feature, feature_type
        )
        SELECT {", ".join(_SUMMARY_AGGREGATES)} FROM context"""


def platform_comparison(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    database_task: Callable[[str], str] = postgis_task,
) -> DataFrame:
    """Report the runtime in seconds, row count and total value of each kind's context task on each platform.

    Both platforms start from prebuilt feature tables, and tasks run sequentially. `database` defaults to
    the one configured in the environment; if there is none, its rows are marked "not configured".
    """
    database = database or (
        Database.from_environment() if Database.is_configured() else None
    )
    sensors = read_sensors(spark, data_dir)
    features = map_features(spark, data_dir)

    def run_on_spark(kind: str) -> DataFrame:
        return measure_context(
            sensors, features.filter(f"geom_type = '{kind}'"), kind=kind
        ).selectExpr(*_SUMMARY_AGGREGATES)

    def run_on_database(kind: str) -> DataFrame:
        return database.query(spark, database_task(kind))

    def time_task(task: Callable[[str], DataFrame], kind: str) -> tuple:
        start_time = time.perf_counter()
        n_rows, total = task(kind).first()
        return "measured", time.perf_counter() - start_time, n_rows, float(total or 0)

    not_configured = ("not configured", None, None, None)
    rows = [(kind, "spark", *time_task(run_on_spark, kind)) for kind in KINDS]
    rows += [
        (
            kind,
            "database",
            *(time_task(run_on_database, kind) if database else not_configured),
        )
        for kind in KINDS
    ]
    schema = "geom_type string, platform string, status string, seconds double, n_rows bigint, total_value double"
    return create_small_df(spark, rows, schema)
