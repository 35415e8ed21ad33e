"""Load, validate and merge the sensor location tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.sql import aggregate
from ambit.operators.constraints import enforce_key, find_key_violations
from ambit.session import run_concurrently
from ambit.sources.location_csv import LOCATION_COLUMNS, parse_delivered_locations
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import IN_RANGE, read_table, union_all

LOCATION_SETS = ("sensor_locations", "extra_locations")


def checked_locations(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return enforce_key(read_table(spark, data_dir, name), ["sensor_id"], name)


def classify_lines(location_lines: DataFrame) -> DataFrame:
    """Label each non-header line with a `verdict`: its validation error, `repeated_row`, `key_conflict` or `ok`.

    When valid lines share a key, the one with the lowest `line_id` is accepted.
    """
    lines = materialize(parse_delivered_locations(location_lines))
    valid_lines = lines.filter("defect IS NULL")
    for flag, key in (("new_row", LOCATION_COLUMNS), ("new_key", ["sensor_id"])):
        first_occurrences = aggregate(
            valid_lines, key, line_id="min(line_id)"
        ).selectExpr("line_id", f"true AS {flag}")
        lines = lines.join(first_occurrences, "line_id", "left")
    verdict_expr = """CASE WHEN defect IS NOT NULL THEN defect
                      WHEN new_key THEN 'ok'
                      WHEN new_row THEN 'key_conflict'
                      ELSE 'repeated_row' END"""
    return lines.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        *LOCATION_COLUMNS,
        f"{verdict_expr} AS verdict",
    )


def location_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import delivered files into `locations`, keyed by `sensor_id`, and write rejects to `rejected_location_lines`."""
    store = Store(spark, out_dir)
    lines = classify_lines(read_table(spark, data_dir, "location_lines"))
    rejected = lines.filter("verdict != 'ok'").selectExpr(
        "file_name", "line_no", "verdict AS reason", "line_text"
    )
    store.replace("rejected_location_lines", rejected)
    return store.replace(
        "locations",
        lines.filter("verdict = 'ok'").select(
            *LOCATION_COLUMNS, "file_name", "line_no"
        ),
    )


def location_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and first line number for each delivered file and schema or key validation result."""
    lines = classify_lines(read_table(spark, data_dir, "location_lines"))
    return aggregate(
        lines,
        ["file_name", "verdict"],
        n_lines="count(*)",
        first_line_no="min(line_no)",
    )


def location_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors with more than one position across the location sets and the delivered files.

    Context jobs sum over the buffers of all of a sensor's positions, so review this before combining sets.
    """
    delivered = parse_delivered_locations(
        read_table(spark, data_dir, "location_lines")
    ).filter("defect IS NULL")
    sources = [
        delivered.select(*LOCATION_COLUMNS),
        *(read_table(spark, data_dir, name) for name in LOCATION_SETS),
    ]
    return find_key_violations(union_all(sources).distinct(), ["sensor_id"]).selectExpr(
        "sensor_id", "n_rows AS n_positions"
    )


def location_sets_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated union of both location sets to `combined_locations`. A sensor may have two positions."""
    location_dfs = run_concurrently(
        spark,
        *(partial(checked_locations, spark, data_dir, name) for name in LOCATION_SETS),
    )
    return Store(spark, out_dir).replace(
        "combined_locations", union_all(location_dfs).distinct()
    )


def apply_location_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the in-range incoming rows into the current locations, recording each sensor's `outcome`."""
    accepted = incoming.filter(IN_RANGE).selectExpr(
        "sensor_id", "lon AS new_lon", "lat AS new_lat"
    )
    return current.join(accepted, "sensor_id", "full").selectExpr(
        "sensor_id",
        "coalesce(new_lon, lon) AS lon",
        "coalesce(new_lat, lat) AS lat",
        """CASE WHEN lon IS NULL THEN 'inserted'
                WHEN new_lon != lon OR new_lat != lat THEN 'moved'
                ELSE 'unchanged' END AS outcome""",
    )


def location_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert `extra_locations` into the `locations` table, initializing it from `sensor_locations` if missing."""
    store = Store(spark, out_dir)
    if not store.has("locations"):
        store.replace("locations", read_table(spark, data_dir, "sensor_locations"))
    incoming = checked_locations(spark, data_dir, "extra_locations")
    store.replace(
        "rejected_locations",
        incoming.filter(f"NOT ({IN_RANGE})").selectExpr(
            "*", "'out_of_range' AS reason"
        ),
    )
    return store.replace(
        "locations", apply_location_upserts(store.read("locations"), incoming)
    )
