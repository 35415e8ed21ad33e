"""Incremental refresh of the stored context table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.geometry import BBOX_COLUMNS
from ambit.functions.sql import aggregate, derive_columns, double
from ambit.operators import clipping
from ambit.operators.buffers import RADII, build_position_buffers
from ambit.operators.joins import balanced_join, estimate_table_bytes
from ambit.operators.ordering import last_per_key
from ambit.operators.positions import expand_to_locations, distinct_positions
from ambit.operators.tags import (
    FEATURE_TYPE,
    count_tags,
    features_of_types,
    frequent_types,
)
from ambit.plans.context import (
    CONTEXT_KEY,
    CONTEXT_TABLE,
    check_run_compatible,
    measure_context,
    build_planar_run_config,
)
from ambit.plans.edits import EDIT_ORDER, apply_edits, with_initial_edit_columns
from ambit.plans.features import (
    LAYER_TAG_VALUES,
    MEASURED_COLUMNS,
    extract_features,
    map_features,
)
from ambit.plans.locations import apply_location_upserts
from ambit.session import run_concurrently
from ambit.settings import get_setting
from ambit.sources.scratch import materialize
from ambit.sources.store import Store, with_gid
from ambit.sources.tables import (
    IN_RANGE,
    ROW_KEY,
    read_layers,
    read_sensors,
    read_table,
)

# Basis tables hold the inputs the stored context was computed from. The context table's commit records
# their versions, so anything an interrupted refresh wrote to them is ignored by the next one.
BASIS_LOCATIONS = "context_locations"
BASIS_FEATURES = "context_features"
BASIS_EDITS = "context_edits"


def measure_context_for_subset(sensors: DataFrame, features: DataFrame) -> DataFrame:
    """Run `measure_context` for sensors covering a small part of the map, prefiltering features by bounding box.

    The prefilter is skipped if the matching keys are too large to broadcast, since it would shuffle the whole map.
    """
    bboxes = features.select(*ROW_KEY, *BBOX_COLUMNS).filter("xmin IS NOT NULL")
    nearby_keys = materialize(
        build_position_buffers(sensors)
        .gridded.join(bboxes, BBOX_COLUMNS)
        .select(*ROW_KEY)
    )
    if estimate_table_bytes(nearby_keys) <= get_setting(
        sensors.sparkSession, "broadcastBytes"
    ):
        features = balanced_join(features, nearby_keys, ROW_KEY, "left_semi")
    return measure_context(sensors, materialize(features))


def _join_nearby_boxes(sensors: DataFrame, bboxes: DataFrame) -> DataFrame:
    return build_position_buffers(sensors, [max(RADII)]).join(
        bboxes.filter("xmin IS NOT NULL"),
        BBOX_COLUMNS,
        clipping.box_may_intersect(*BBOX_COLUMNS),
    )


def find_affected_sensors(
    sensors: DataFrame, old_features: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Return sensors whose largest buffer intersects the bounding box of an added, removed or modified feature."""
    geometry_sizes = "transform(parts, part -> size(part)), transform(flatten(parts), ring -> size(ring.xs))"
    fingerprint = (
        *FEATURE_TYPE,
        "ogc_fid",
        *BBOX_COLUMNS,
        f"xxhash64(parts, {geometry_sizes}) AS digest",
    )
    combined = old_features.selectExpr(*fingerprint).unionByName(
        new_features.selectExpr(*fingerprint)
    )
    changed_bboxes = _symmetric_difference(combined).select(*BBOX_COLUMNS).distinct()
    return materialize(
        expand_to_locations(
            distinct_positions(_join_nearby_boxes(sensors, changed_bboxes)), sensors
        ).select(sensors.columns)
    )


def _symmetric_difference(combined: DataFrame) -> DataFrame:
    return (
        aggregate(combined, combined.columns, n_sets="count(*)")
        .filter("n_sets = 1")
        .drop("n_sets")
    )


def feature_changes(
    layers: DataFrame, applied: DataFrame, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of rows whose features may differ between `applied` and `edits`, and their updated features.

    A row is included if it has a new edit or a tag value whose count crosses the frequency threshold.
    No other geometry is shuffled or decoded.
    """

    def get_active_rows(df: DataFrame, edit_feed: DataFrame) -> DataFrame:
        return apply_edits(with_initial_edit_columns(df), edit_feed).filter(
            "NOT deleted"
        )

    def get_rows_and_types(edit_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
        active_rows = get_active_rows(layers, edit_feed)
        return active_rows, materialize(
            frequent_types(count_tags(active_rows, LAYER_TAG_VALUES))
        )

    (_, old_types), (new_rows, new_types) = run_concurrently(
        layers.sparkSession,
        partial(get_rows_and_types, applied),
        partial(get_rows_and_types, edits),
    )
    tag_values = new_rows.selectExpr(*ROW_KEY, f"inline({LAYER_TAG_VALUES})")
    crossed_threshold = balanced_join(
        tag_values,
        _symmetric_difference(old_types.unionByName(new_types)),
        FEATURE_TYPE,
        "left_semi",
    )
    new_edits = edits.join(applied, "edit_id", "left_anti")
    changed_keys = materialize(
        crossed_threshold.select(*ROW_KEY).union(new_edits.select(*ROW_KEY)).distinct()
    )
    filter_changed = partial(
        balanced_join, right=changed_keys, keys=ROW_KEY, how="left_semi"
    )
    features = features_of_types(
        filter_changed(get_active_rows(filter_changed(layers), edits)),
        LAYER_TAG_VALUES,
        new_types,
    )
    return changed_keys, materialize(features.select(*MEASURED_COLUMNS))


def _build_commit_metadata(store: Store, run: dict) -> dict:
    return {
        "run": run,
        "basis": {
            name: store.version(name)
            for name in (BASIS_LOCATIONS, BASIS_FEATURES, BASIS_EDITS)
        },
    }


def _open(spark: SparkSession, data_dir: str, out_dir: str | None) -> Store:
    """Open the store, ensuring its context derives from the raw tables and its basis tables match that context.

    Runs a full rebuild first if the context is missing or was built from different inputs.
    """
    store = Store(spark, out_dir)
    run_config = build_planar_run_config(spark, data_dir)
    check_run_compatible(store, run_config)
    metadata = store.notes(CONTEXT_TABLE)
    if metadata.get("run") == run_config and "basis" in metadata:
        store.rewind(metadata["basis"])
        return store
    store.rewind({BASIS_EDITS: 0})
    locations = store.replace(
        BASIS_LOCATIONS, read_table(spark, data_dir, "sensor_locations")
    )
    features = store.replace(
        BASIS_FEATURES, extract_features(read_layers(spark, data_dir))
    )
    if metadata.get("run") != run_config:
        context = measure_context(locations.filter(IN_RANGE), features)
        store.replace(
            CONTEXT_TABLE,
            with_gid(context),
            notes=_build_commit_metadata(store, run_config),
        )
    return store


def _recompute_context(store: Store, sensors: DataFrame) -> DataFrame:
    """Recompute and replace all context rows for `sensors` from the current basis tables, and return the full table."""
    max_gid = store.read(CONTEXT_TABLE).selectExpr("coalesce(max(gid), 0)").first()[0]
    updates = with_gid(
        measure_context_for_subset(sensors, store.read(BASIS_FEATURES)), max_gid
    )
    store.upsert(
        CONTEXT_TABLE,
        updates,
        ["sensor_id"],
        sensors,
        _build_commit_metadata(store, store.notes(CONTEXT_TABLE)["run"]),
    )
    return store.read(CONTEXT_TABLE).drop("gid")


def context_refresh_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge `extra_locations` into the stored context, recomputing and writing only new and moved sensors."""
    store = _open(spark, data_dir, out_dir)
    merged = apply_location_upserts(
        store.read(BASIS_LOCATIONS), read_table(spark, data_dir, "extra_locations")
    )
    changed_sensors = store.upsert(
        BASIS_LOCATIONS,
        merged.filter("outcome != 'unchanged'").drop("outcome"),
        ["sensor_id"],
    )
    return _recompute_context(store, changed_sensors)


def context_refresh_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply map edits to the stored context, recomputing and writing only the affected sensors."""
    store = _open(spark, data_dir, out_dir)
    edit_feed = read_table(spark, data_dir, "map_edits")
    applied = store.read(BASIS_EDITS, schema=edit_feed.schema)
    old_features = store.read(BASIS_FEATURES)
    latest_edits = last_per_key(applied.unionByName(edit_feed), ROW_KEY, EDIT_ORDER)
    store.upsert(
        BASIS_EDITS, latest_edits.join(applied, "edit_id", "left_anti"), ROW_KEY
    )

    changed_keys, new_features = feature_changes(
        read_layers(spark, data_dir), applied, store.read(BASIS_EDITS)
    )
    store.upsert(BASIS_FEATURES, new_features, ROW_KEY, changed_keys)
    replaced_features = balanced_join(old_features, changed_keys, ROW_KEY, "left_semi")
    return _recompute_context(
        store,
        find_affected_sensors(
            store.read(BASIS_LOCATIONS).filter(IN_RANGE),
            replaced_features,
            new_features,
        ),
    )


def diff_context_tables(
    old: DataFrame, new: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return the rows added, removed or changed by more than `tolerance` between two context tables."""
    old = old.withColumnRenamed("value", "old_value")
    new = new.withColumnRenamed("value", "new_value")
    change_type = f"""CASE WHEN old_value IS NULL THEN 'added'
                          WHEN new_value IS NULL THEN 'removed'
                          WHEN abs(old_value - new_value) > {double(tolerance)} THEN 'changed' END"""
    return (
        old.join(new, list(CONTEXT_KEY), "full")
        .selectExpr(
            *CONTEXT_KEY, f"{change_type} AS difference", "old_value", "new_value"
        )
        .filter("difference IS NOT NULL")
    )


def context_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the context before and after the map edits, ignoring changes within tolerance.

    Features common to both runs are measured once and contribute to both totals.
    """
    edits = read_table(spark, data_dir, "map_edits")
    compute_changes = partial(
        feature_changes, read_layers(spark, data_dir), edits.limit(0), edits
    )
    old_features, (changed_keys, new_features) = run_concurrently(
        spark, partial(map_features, spark, data_dir), compute_changes
    )
    flagged = balanced_join(
        old_features, derive_columns(changed_keys, only_in="'old'"), ROW_KEY, "left"
    ).fillna("", ["only_in"])
    features = materialize(
        flagged.unionByName(derive_columns(new_features, only_in="'new'"))
    )
    sensors = find_affected_sensors(
        read_sensors(spark, data_dir), features.filter("only_in = 'old'"), new_features
    )
    totals = aggregate(
        measure_context(materialize(with_gid(sensors)), features, by=["only_in"]),
        ["gid", *CONTEXT_KEY],
        old="sum(value) FILTER (WHERE only_in != 'new')",
        new="sum(value) FILTER (WHERE only_in != 'old')",
    )
    changed_totals = materialize(totals.filter("old IS DISTINCT FROM new"))
    old, new = (
        changed_totals.selectExpr(*CONTEXT_KEY, f"{column} AS value").dropna(
            subset="value"
        )
        for column in ("old", "new")
    )
    return diff_context_tables(old, new)
