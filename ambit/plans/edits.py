"""Apply a change feed of map edits to the stored layers, handling late-arriving and duplicate edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.geometry import from_hex
from ambit.functions.sql import derive_columns, quoted
from ambit.operators.joins import balanced_join, split_by_bloom_filter
from ambit.operators.ordering import last_per_key
from ambit.plans.features import text_columns
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import (
    ALL_TAGS,
    KINDS,
    LAYER_TAGS,
    ROW_KEY,
    read_table,
    read_whole_layer,
    union_all,
)

EDIT_ORDER = "struct(edited_at, edit_id)"
LAYERS_TABLE = "map_layers"


def normalize_layer_edits(edits: DataFrame) -> DataFrame:
    """Filter edits to the three layers, add `wkb_geometry` and `deleted`, and null out tags that do not apply."""

    def masked_tag_expr(tag: str) -> str:
        kinds = ", ".join(f"'{kind}'" for kind in KINDS if tag in LAYER_TAGS[kind])
        return f"if(geom_type IN ({kinds}) AND edit_kind != 'delete', {tag}, NULL) AS {tag}"

    return edits.filter(f"geom_type IN {KINDS}").selectExpr(
        *ROW_KEY,
        "edit_id",
        "edited_at",
        "edit_kind = 'delete' AS deleted",
        *map(masked_tag_expr, ALL_TAGS),
        "wkb_hex",
        f"{from_hex('wkb_hex')} AS wkb_geometry",
    )


def with_initial_edit_columns(layers: DataFrame) -> DataFrame:
    """Initialize the columns that `apply_edits` uses to track each row's latest edit."""
    return derive_columns(
        layers,
        edit_id="bigint(NULL)",
        edited_at="timestamp(NULL)",
        deleted="false",
        wkb_hex="string(NULL)",
    )


def apply_edits(layers: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit for each row into the layers, breaking ties by highest `edit_id`.

    Deleted rows are kept as tombstones, flagged `deleted`, so a late-arriving older edit cannot restore them.
    Unedited rows bypass the join, so the map is not shuffled when the edits are too large to broadcast.
    """
    latest_edits = materialize(
        last_per_key(normalize_layer_edits(edits), ROW_KEY, EDIT_ORDER)
    )
    update_columns = [name for name in latest_edits.columns if name not in ROW_KEY]
    edit_structs = latest_edits.selectExpr(
        *ROW_KEY, f"struct({', '.join(update_columns)}) AS edit"
    )
    is_newer_edit = (
        f"edit IS NOT NULL AND struct(edit.edited_at, edit.edit_id) > {EDIT_ORDER}"
    )
    candidates, unchanged = split_by_bloom_filter(layers, latest_edits, ROW_KEY)
    updated = balanced_join(candidates, edit_structs, ROW_KEY, "left").selectExpr(
        *map(quoted, layers.drop(*update_columns).columns),
        *(
            f"if({is_newer_edit}, edit.{name}, {name}) AS {name}"
            for name in update_columns
        ),
    )
    return union_all(
        [updated, unchanged, latest_edits.join(candidates, list(ROW_KEY), "left_anti")]
    )


def load_layers(spark: SparkSession, data_dir: str, store: Store) -> None:
    """Overwrite `map_layers` with the raw layers, recording each layer's text columns in the table's notes."""
    layers = {kind: read_whole_layer(spark, data_dir, kind) for kind in KINDS}
    text_columns_by_kind = {kind: text_columns(layer) for kind, layer in layers.items()}
    store.replace(
        LAYERS_TABLE,
        with_initial_edit_columns(union_all(layers.values())),
        "geom_type",
        text_columns_by_kind,
    )


def map_edits_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the map edits into the `map_layers` table, which is partitioned by layer.

    A missing table is initialized from the raw layers with all their columns.
    Columns absent from the edits keep their values.
    """
    store = Store(spark, out_dir)
    if not store.has(LAYERS_TABLE):
        load_layers(spark, data_dir, store)
    edited = apply_edits(
        store.read(LAYERS_TABLE), read_table(spark, data_dir, "map_edits")
    )
    merged = store.replace(LAYERS_TABLE, edited, "geom_type", store.notes(LAYERS_TABLE))
    return merged.filter("NOT deleted").selectExpr(
        *ROW_KEY,
        "edit_id",
        *ALL_TAGS,
        "coalesce(upper(wkb_hex), hex(wkb_geometry)) AS wkb_hex",
    )
