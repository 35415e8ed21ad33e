"""File-based context jobs: read a location CSV and write one run-stamped result folder per feature table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import geometry
from ambit.operators.buffers import RADII, Buffers
from ambit.plans.context import (
    CONTEXT_KEY,
    measure_context_in_buffers,
    build_buffers_with_stats,
    sum_per_sensor,
)
from ambit.plans.features import build_layer_features
from ambit.session import once, run_concurrently
from ambit.sources.database import Database, kind_of, read_feature_table
from ambit.sources.location_csv import (
    parse_delivered_locations,
    read_location_csv,
    write_location_csv,
)
from ambit.sources.result_csv import (
    RunFolder,
    merge_run_folders,
    read_result_csv,
    write_run_folder,
)
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import KINDS, read_table


def _value_type(kind: str) -> str:
    return "bigint" if kind == "point" else "double"


def load_features(
    spark: SparkSession, source: Store | Database, feature_table: str
) -> DataFrame:
    """Load a feature table from a store or a database, with its geometry decoded for measurement."""
    kind = kind_of(feature_table)
    if isinstance(source, Store):
        return source.read(feature_table)
    raw_features = read_feature_table(spark, source, feature_table).selectExpr(
        "*", f"'{kind}' AS geom_type"
    )
    surrogate_key = "monotonically_increasing_id() AS ogc_fid"
    return materialize(
        geometry.select_valid_shapes(
            raw_features, surrogate_key, "geo_feature", "feature_type"
        )
    )


def run_context_job(
    spark: SparkSession,
    location_file: str,
    feature_table: str,
    out_path: str,
    source: Store | Database,
    radii: Sequence[int] = RADII,
) -> RunFolder:
    """Compute context from one feature table for the locations in a CSV file, and write it to a new run folder.

    Locations are deduplicated, and values are summed for a sensor listed at multiple positions.
    """
    features = load_features(spark, source, feature_table)
    return _measure_into_folder(
        *_read_locations(spark, location_file, radii), features, feature_table, out_path
    )


def _read_locations(
    spark: SparkSession, location_file: str, radii: Sequence[int]
) -> tuple[Buffers, DataFrame]:
    locations = materialize(read_location_csv(spark, location_file).distinct())
    return build_buffers_with_stats(locations, radii), locations


def _measure_into_folder(
    buffers: Buffers,
    locations: DataFrame,
    features: DataFrame,
    feature_table: str,
    out_path: str,
) -> RunFolder:
    kind = kind_of(feature_table)
    context = sum_per_sensor(
        measure_context_in_buffers(buffers, locations, features, kind)
    )
    result = context.selectExpr(
        *CONTEXT_KEY, f"CAST(value AS {_value_type(kind)}) AS value"
    )
    return write_run_folder(result, out_path, feature_table)


def _run_on_delivered_files(
    spark: SparkSession, data_dir: str, store: Store, kinds: Sequence[str]
) -> list[RunFolder]:
    """Combine the delivered files into one location CSV, build the feature tables, and run one job per kind."""

    @once
    def prepare_locations() -> tuple[Buffers, DataFrame]:
        location_file = store.next_version("location_csv")
        valid_locations = parse_delivered_locations(
            read_table(spark, data_dir, "location_lines")
        ).filter("defect IS NULL")
        write_location_csv(valid_locations, location_file)
        return _read_locations(spark, location_file, RADII)

    def process_kind(kind: str) -> RunFolder:
        features = build_layer_features(spark, data_dir, store, kind)
        return _measure_into_folder(
            *prepare_locations(), features, f"{kind}_features", store.path("results")
        )

    return run_concurrently(
        spark, prepare_locations, *(partial(process_kind, kind) for kind in kinds)
    )[1:]


def _run_job_for_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    (folder,) = _run_on_delivered_files(spark, data_dir, Store(spark, out_dir), [kind])
    return read_result_csv(spark, [folder.path], _value_type(kind))


def point_context_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count point features around the delivered locations and write a run folder under `results`."""
    return _run_job_for_kind(spark, data_dir, out_dir, "point")


def line_context_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum line lengths around the delivered locations and write a run folder under `results`."""
    return _run_job_for_kind(spark, data_dir, out_dir, "line")


def polygon_context_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum polygon areas around the delivered locations and write a run folder under `results`."""
    return _run_job_for_kind(spark, data_dir, out_dir, "polygon")


def result_folders_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three context jobs, and merge their folders into `results/geographic_features.csv`."""
    store = Store(spark, out_dir)
    _run_on_delivered_files(spark, data_dir, store, KINDS)
    return read_result_csv(
        spark, [merge_run_folders(spark, store.path("results")).path]
    )
