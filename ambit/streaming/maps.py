"""Streaming jobs for location files and map edits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import geometry
from ambit.functions.sql import aggregate, derive_columns
from ambit.operators import tiles
from ambit.operators.buffers import RADII, Buffers, build_position_buffers
from ambit.operators.ordering import last_per_key
from ambit.operators.overlay import overlay
from ambit.operators.positions import POSITION, expand_to_locations
from ambit.operators.tags import FEATURE_TYPE, count_tags, is_frequent_and_specific
from ambit.plans.context import CONTEXT_SCHEMA, measure_context
from ambit.plans.edits import (
    EDIT_ORDER,
    normalize_layer_edits,
    with_initial_edit_columns,
)
from ambit.plans.features import LAYER_TAG_VALUES, extract_features
from ambit.sources.location_csv import LOCATION_COLUMNS, parse_delivered_locations
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import (
    ROW_KEY,
    read_layers,
    read_sensors,
    stream_table,
    union_all,
)
from ambit.streaming.runner import (
    deduplicate_across_batches,
    run_micro_batches,
    lookup_by_keys,
    write_changes,
)

STALE_SCHEMA = "sensor_id bigint, n_edits bigint, first_edited_at timestamp, last_edited_at timestamp"

# The key columns of a map row, in the sort order of the lookup tables.
_ROW_KEY = ("ogc_fid", "geom_type")
_ROW_TAGS = (*_ROW_KEY, f"{EDIT_ORDER} AS made", f"{LAYER_TAG_VALUES} AS tags")
_STALE_AGGREGATES = {
    "n_edits": "sum(n_edits)",
    "first_edited_at": "min(first_edited_at)",
    "last_edited_at": "max(last_edited_at)",
}


def _initialize_table_once(
    store: Store,
    name: str,
    build_df: Callable[[], DataFrame],
    partition_by: str | None = None,
) -> None:
    """Create the table if it does not exist, so the map is read only on first start, not per batch or on restart."""
    if not store.has(name):
        store.replace(name, build_df(), partition_by)


def stream_location_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `live_context` as location lines arrive, using each sensor's latest valid line as its location.

    Invalid lines are written to `quarantined_lines`.
    """
    store = Store(spark, out_dir)
    layers = read_layers(spark, data_dir)
    _initialize_table_once(
        store,
        "feature_tiles",
        lambda: tiles.index_by_tile(extract_features(layers).filter("n_vertices > 0")),
        "block",
    )
    run_micro_batches(
        stream_table(spark, data_dir, "location_lines"),
        store,
        "live_context",
        _apply_sensor_moves,
        interval,
    )
    return store.read("live_context", schema=CONTEXT_SCHEMA)


def _apply_sensor_moves(batch: DataFrame, store: Store) -> None:
    lines = materialize(parse_delivered_locations(batch))
    store.append(
        "quarantined_lines",
        lines.filter("defect IS NOT NULL").selectExpr(
            *batch.columns, "defect AS reason"
        ),
    )

    incoming = lines.filter("defect IS NULL").select(*LOCATION_COLUMNS, "line_id")
    existing = lookup_by_keys(
        store, "live_locations", incoming.select("sensor_id"), incoming.schema
    )
    latest = last_per_key(existing.unionByName(incoming), ["sensor_id"], "line_id")
    changed = write_changes(store, "live_locations", existing, latest, ["sensor_id"])

    moved_sensors = materialize(
        changed.join(existing, list(LOCATION_COLUMNS), "left_anti").drop("line_id")
    )
    nearby_features = tiles.filter_near_locations(
        store.read("feature_tiles"),
        moved_sensors,
        max(RADII),
        [*ROW_KEY, "geo_feature"],
    )
    store.upsert(
        "live_context",
        measure_context(moved_sensors, materialize(nearby_features)),
        ["sensor_id"],
        moved_sensors,
    )


def stream_tag_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `tag_counts` as map edits arrive, showing when a tag value crosses the frequency threshold."""
    store = Store(spark, out_dir)
    row_tags = with_initial_edit_columns(read_layers(spark, data_dir)).selectExpr(
        *_ROW_TAGS
    )
    counts = count_tags(row_tags, "tags").selectExpr(
        *FEATURE_TYPE, "n_rows AS n_before", "n_rows AS n_now"
    )
    _initialize_table_once(store, "row_tags", lambda: row_tags.orderBy(*_ROW_KEY))
    _initialize_table_once(store, "tag_counts", partial(_with_kept_flag, counts))
    run_micro_batches(
        stream_table(spark, data_dir, "map_edits"),
        store,
        "tag_counts",
        _update_tag_counts,
        interval,
    )
    return store.read("tag_counts")


def _update_tag_counts(batch: DataFrame, store: Store) -> None:
    """Decrement each edited row's old tag counts and increment its new ones. Only edits newer than the stored row apply."""
    incoming = normalize_layer_edits(batch).selectExpr(*_ROW_TAGS)
    existing = lookup_by_keys(store, "row_tags", incoming.select(*_ROW_KEY))
    changed = write_changes(
        store,
        "row_tags",
        existing,
        last_per_key(existing.unionByName(incoming), _ROW_KEY, "made"),
        _ROW_KEY,
    )

    deltas = union_all(
        df.selectExpr("geom_type", "inline(tags)", f"{sign}L AS step")
        for df, sign in (
            (changed, 1),
            (existing.join(changed, list(_ROW_KEY), "left_semi"), -1),
        )
    )
    net_deltas = materialize(
        aggregate(deltas, FEATURE_TYPE, gain="sum(step)").filter("gain != 0")
    )
    old_counts = net_deltas.join(
        store.read("tag_counts"), list(FEATURE_TYPE), "left"
    ).fillna(0)
    new_counts = old_counts.selectExpr(
        *FEATURE_TYPE, "n_before", "n_now + gain AS n_now"
    )
    store.upsert("tag_counts", _with_kept_flag(new_counts), FEATURE_TYPE, net_deltas)


def _with_kept_flag(counts: DataFrame) -> DataFrame:
    return derive_columns(
        counts.filter("n_before > 0 OR n_now > 0"),
        kept_now=is_frequent_and_specific("n_now"),
    )


def stream_stale_sensors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `stale_sensors`: sensors whose largest buffer intersects an edited row's new or original geometry."""
    store = Store(spark, out_dir)
    sensors = read_sensors(spark, data_dir)
    layers = read_layers(spark, data_dir)
    _initialize_table_once(
        store,
        "original_shapes",
        lambda: layers.select(*_ROW_KEY, "wkb_geometry").orderBy(*_ROW_KEY),
    )
    process_batch = partial(
        _mark_stale,
        sensors=sensors,
        buffers=build_position_buffers(sensors, [max(RADII)]).prepared(),
    )
    run_micro_batches(
        stream_table(spark, data_dir, "map_edits"),
        store,
        "stale_sensors",
        process_batch,
        interval,
    )
    return store.read("stale_sensors", schema=STALE_SCHEMA)


def _mark_stale(
    batch: DataFrame, store: Store, sensors: DataFrame, buffers: Buffers
) -> None:
    edits = normalize_layer_edits(batch).select(
        "edit_id", "edited_at", *ROW_KEY, "wkb_geometry"
    )
    # If a row's original geometry intersects a buffer, count all its edits; otherwise only those that intersect it.
    row_stats = aggregate(
        overlay(
            buffers,
            _edit_shapes(
                deduplicate_across_batches(edits, store, "seen_edits", ["edit_id"]),
                store,
            ),
        ),
        [*POSITION, *ROW_KEY],
        **{
            **_STALE_AGGREGATES,
            "n_edits": "if(bool_or(edit_id IS NULL), max(n_edits), sum(n_edits))",
        },
    )
    affected_sensors = materialize(
        expand_to_locations(
            aggregate(row_stats, POSITION, **_STALE_AGGREGATES), sensors
        ).drop(*POSITION)
    )
    existing = lookup_by_keys(
        store, "stale_sensors", affected_sensors.select("sensor_id"), STALE_SCHEMA
    )
    store.upsert(
        "stale_sensors",
        aggregate(
            existing.unionByName(affected_sensors), ["sensor_id"], **_STALE_AGGREGATES
        ),
        ["sensor_id"],
    )


def _edit_shapes(edits: DataFrame, store: Store) -> DataFrame:
    """Return each edit's geometry, plus each edited row's original geometry with its edit totals and a null `edit_id`."""
    edited_shapes = derive_columns(
        edits, n_edits="1L", first_edited_at="edited_at", last_edited_at="edited_at"
    )
    original_shapes = lookup_by_keys(store, "original_shapes", edits.select(*_ROW_KEY))
    combined = union_all(
        [
            edited_shapes,
            original_shapes.join(
                aggregate(edited_shapes, ROW_KEY, **_STALE_AGGREGATES), list(ROW_KEY)
            ),
        ]
    )
    return materialize(
        geometry.select_valid_shapes(combined, "ogc_fid", "edit_id", *_STALE_AGGREGATES)
    )
