"""Build the context table: the amount of each feature type within each radius of each sensor.

`value` is a count for points, a length for lines and an area for polygons. A row exists whenever a
feature of that type intersects the buffer, even if it only touches it. Missing rows are not zero-filled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.metrics import GEODESIC, PLANAR, Metric
from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.buffers import (
    RADII,
    Buffers,
    build_buffers,
    build_position_buffers,
)
from ambit.operators.constraints import enforce_key
from ambit.operators.overlay import overlay, overlay_totals
from ambit.operators.positions import expand_to_locations, distinct_sites
from ambit.operators.tags import FEATURE_TYPE
from ambit.plans.buffers import store_buffers
from ambit.plans.edits import LAYERS_TABLE, load_layers, map_edits_merge
from ambit.plans.features import (
    MEASURED_COLUMNS,
    Tags,
    check_tags,
    feature_table_builder,
    read_layer_with_tags,
    map_features,
)
from ambit.plans.locations import (
    LOCATION_SETS,
    checked_locations,
    location_csv_import,
    location_sets_union,
    location_upsert,
)
from ambit.session import once, run_concurrently
from ambit.sources.files import HadoopFileSystem
from ambit.sources.location_csv import LOCATION_COLUMNS
from ambit.sources.scratch import materialize
from ambit.sources.store import Store, with_gid
from ambit.sources.tables import (
    IN_RANGE,
    KINDS,
    LAYER_TAGS,
    check_kinds,
    read_sensors,
    union_all,
)

LAND_AND_WAY_TAGS = {
    "point": ("highway",),
    "line": ("highway", "waterway"),
    "polygon": ("building", "landuse", "natural_tag", "boundary"),
}
CONTEXT_FEATURE_KEY = (*FEATURE_TYPE, "buffer_size")
CONTEXT_KEY = ("sensor_id", *CONTEXT_FEATURE_KEY)
CONTEXT_SCHEMA = "sensor_id bigint, geom_type string, geo_feature string, feature_type string, buffer_size int, value double"
CONTEXT_TABLE = "geographic_features"
PAIR_COLUMNS = (
    "sensor_id",
    "lon",
    "lat",
    "buffer_size",
    "geom_type",
    "ogc_fid",
    *FEATURE_TYPE[1:],
    "value",
)


def measure_feature_pairs(
    buffers: Buffers, features: DataFrame, kind: str | None = None
) -> DataFrame:
    """Compute the `value` that each feature contributes to each buffer it intersects."""
    return overlay(buffers, features.selectExpr(*MEASURED_COLUMNS), kind)


def measure_context(
    locations: DataFrame,
    features: DataFrame,
    radii: Sequence[int] = RADII,
    metric: Metric = PLANAR,
    kind: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute context rows for each row of `locations`. Its columns, except `lon` and `lat`, come first.

    Pass `kind` if all features share one geometry kind. `by` lists additional feature columns to group by.
    """
    return measure_context_in_buffers(
        build_buffers(distinct_sites(locations), radii, metric),
        locations,
        features,
        kind,
        by,
    )


def build_buffers_with_stats(
    locations: DataFrame, radii: Sequence[int], metric: Metric = PLANAR
) -> Buffers:
    """Build buffers for `measure_context_in_buffers`, precomputing the size statistics used to plan its joins."""
    return build_buffers(distinct_sites(locations), radii, metric).prepared()


def measure_context_in_buffers(
    buffers: Buffers,
    locations: DataFrame,
    features: DataFrame,
    kind: str | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `measure_context`, but take prebuilt buffers around `locations` so they can be reused across calls."""
    totals = overlay_totals(
        buffers, features.selectExpr(*MEASURED_COLUMNS, *by), [*FEATURE_TYPE, *by], kind
    )
    columns = (
        *locations.drop("lon", "lat").columns,
        *CONTEXT_FEATURE_KEY,
        *by,
        "value",
    )
    return expand_to_locations(totals, locations).selectExpr(*columns)


def sum_per_sensor(df: DataFrame) -> DataFrame:
    """Sum `value` by context key, across buffer-feature pairs or across a sensor's multiple positions."""
    return aggregate(df, CONTEXT_KEY, value="sum(value)")


def compute_sensor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of `planar_context` for downstream jobs, without writing its tables."""
    return measure_context(read_sensors(spark, data_dir), map_features(spark, data_dir))


def result_table_name(kind: str) -> str:
    return f"{kind}_{CONTEXT_TABLE}"


def _build_run_config(
    metric: Metric, radii: Sequence[int], tags: Tags, **inputs: object
) -> dict:
    """Collect the settings and inputs that determine a run's output.

    The config is committed with each result table, and only results with equal configs are merged.
    """
    check_kinds(list(tags) or KINDS)
    tags_by_kind = {
        kind: sorted(set(tags.get(kind, LAYER_TAGS[kind]))) for kind in KINDS
    }
    return {
        "metric": metric.name,
        "radii": sorted(set(radii)),
        "tags": tags_by_kind,
        **inputs,
    }


def _input_file_states(
    spark: SparkSession, data_dir: str, *location_tables: str
) -> list:
    fs = HadoopFileSystem(spark, data_dir)
    paths = [
        f"{data_dir}/{name}.parquet"
        for name in (*location_tables, *(f"map_{kind}s" for kind in KINDS))
    ]
    return [fs.state(path) for path in paths if fs.exists(path)]


def build_planar_run_config(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[int] = RADII,
    location_table: str = "sensor_locations",
    tags: Tags = LAYER_TAGS,
) -> dict:
    return _build_run_config(
        PLANAR,
        radii,
        tags,
        location_table=location_table,
        files=_input_file_states(spark, data_dir, location_table),
    )


def check_run_compatible(store: Store, run_config: dict) -> None:
    """Raise if the store's last run used a different metric or radii, since a partial run could not extend it."""
    previous, requested = (
        "{metric} buffers of {radii}".format(**config)
        for config in (store.recorded("run") or run_config, run_config)
    )
    if previous != requested:
        raise ValueError(
            f"{store.root} holds results for {previous}, which must not be merged with {requested}"
        )


def _begin_run(store: Store, run_config: dict, kinds: Sequence[str]) -> None:
    if set(check_kinds(kinds)) != set(KINDS):
        check_run_compatible(store, run_config)
    store.record("run", run_config)


def _finished_kinds(store: Store, run_config: dict) -> list[str]:
    return [
        kind
        for kind in KINDS
        if store.notes(result_table_name(kind)) == {"run": run_config}
    ]


def _publish_results(store: Store, run_config: dict) -> DataFrame:
    """Union the results of the run's finished kinds, and overwrite the merged table once all three are finished."""
    finished_results = [
        store.read(result_table_name(kind))
        for kind in _finished_kinds(store, run_config)
    ]
    if len(finished_results) < len(KINDS):
        return union_all(finished_results)
    return store.replace(
        CONTEXT_TABLE, with_gid(union_all(finished_results)), notes={"run": run_config}
    ).drop("gid")


def _for_each_kind(
    store: Store,
    run_config: dict,
    locations: Callable[[], DataFrame],
    layers: Mapping[str, DataFrame],
    measure: Callable[[Buffers, DataFrame, DataFrame, str], DataFrame],
) -> list[DataFrame]:
    """Overwrite the buffer and feature tables, and call `measure(buffers, locations, features, kind)` per layer.

    Locations are validated and buffered once for all kinds, concurrently with the feature table builds.
    """
    _begin_run(store, run_config, list(layers))
    metric = {PLANAR.name: PLANAR, GEODESIC.name: GEODESIC}[run_config["metric"]]
    get_locations = once(lambda: locations().select(*LOCATION_COLUMNS).filter(IN_RANGE))
    get_buffers = once(
        lambda: build_buffers_with_stats(get_locations(), run_config["radii"], metric)
    )
    build_features = feature_table_builder(layers, run_config["tags"], store)

    def process_kind(kind: str) -> DataFrame:
        features = build_features(kind)
        return measure(get_buffers(), get_locations(), features, kind)

    steps = (partial(process_kind, kind) for kind in layers)
    return run_concurrently(
        store.spark,
        get_buffers,
        lambda: store_buffers(get_locations(), run_config["radii"], metric, store),
        *steps,
    )[2:]


def _run_planar_pipeline(
    store: Store,
    run_config: dict,
    locations: Callable[[], DataFrame],
    layers: Mapping[str, DataFrame],
) -> DataFrame:
    def measure(
        buffers: Buffers, sensors: DataFrame, features: DataFrame, kind: str
    ) -> DataFrame:
        return store.replace(
            result_table_name(kind),
            measure_context_in_buffers(buffers, sensors, features, kind),
            notes={"run": run_config},
        )

    _for_each_kind(store, run_config, locations, layers, measure)
    return _publish_results(store, run_config)


def _read_raw_layers(
    spark: SparkSession, data_dir: str, run_config: dict, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        kind: read_layer_with_tags(spark, data_dir, kind, run_config["tags"][kind])
        for kind in check_kinds(kinds)
    }


def planar_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kinds: Sequence[str] = KINDS,
    radii: Sequence[int] = RADII,
    location_table: str = "sensor_locations",
    tags: Tags = LAYER_TAGS,
) -> DataFrame:
    """Run the full pipeline in Web Mercator, from raw layers to the `geographic_features` table.

    Also overwrites the buffer table, plus one feature table and one result table per geometry kind.
    `tags` overrides the default tag columns per layer. Until every kind has a result for the same
    inputs and settings, the finished results are returned and the merged table is not written.
    """
    run_config = build_planar_run_config(spark, data_dir, radii, location_table, tags)
    load_sensors = partial(checked_locations, spark, data_dir, location_table)
    return _run_planar_pipeline(
        Store(spark, out_dir),
        run_config,
        load_sensors,
        _read_raw_layers(spark, data_dir, run_config, kinds),
    )


def resume_planar_context(
    spark: SparkSession, data_dir: str, out_dir: str, **settings: object
) -> DataFrame:
    """Resume an interrupted `planar_context` run in its `out_dir`, skipping completed kinds.

    `radii`, `location_table` and `tags` default to the values recorded when the run started.
    Results from a different run, or from input files that have since changed, are recomputed.
    """
    store = Store(spark, out_dir)
    recorded_config = store.recorded("run")
    settings = {
        name: recorded_config[name]
        for name in ("radii", "location_table", "tags")
        if name in recorded_config
    } | settings
    run_config = build_planar_run_config(spark, data_dir, **settings)
    if pending_kinds := sorted(set(KINDS) - set(_finished_kinds(store, run_config))):
        store.record("run", run_config)
        return planar_context(spark, data_dir, out_dir, pending_kinds, **settings)
    return (
        store.read(CONTEXT_TABLE).drop("gid")
        if store.notes(CONTEXT_TABLE) == {"run": run_config}
        else _publish_results(store, run_config)
    )


def compute_context_from_store(
    store: Store, radii: Sequence[int] = RADII, tags: Tags = LAYER_TAGS
) -> DataFrame:
    """Run the `planar_context` pipeline on the `locations` and `map_layers` tables written by the load jobs."""
    locations = store.read("locations").select(*LOCATION_COLUMNS)
    active_map_rows = store.read(LAYERS_TABLE).filter("NOT deleted")
    run_config = _build_run_config(
        PLANAR,
        radii,
        tags,
        versions={name: store.version(name) for name in ("locations", LAYERS_TABLE)},
    )
    for kind, columns in store.notes(LAYERS_TABLE).items():
        check_tags(kind, run_config["tags"][kind], columns)
    layers = {kind: active_map_rows.filter(f"geom_type = '{kind}'") for kind in KINDS}
    return _run_planar_pipeline(
        store,
        run_config,
        partial(enforce_key, locations, ["sensor_id"], "locations"),
        layers,
    )


def stored_context_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radii: Sequence[int] = RADII,
    tags: Tags = LAND_AND_WAY_TAGS,
) -> DataFrame:
    """Import and upsert locations, load the map and merge its edits, then compute context from the stored tables."""
    store = Store(spark, out_dir)

    def load_locations() -> None:
        location_csv_import(spark, data_dir, store.root)
        location_upsert(spark, data_dir, store.root)

    def load_map() -> None:
        load_layers(spark, data_dir, store)
        map_edits_merge(spark, data_dir, store.root)

    run_concurrently(spark, load_locations, load_map)
    return compute_context_from_store(store, radii, tags)


def _run_geodesic_pipeline(
    spark: SparkSession,
    data_dir: str,
    store: Store,
    run_config: dict,
    kinds: Sequence[str],
    process_pairs: Callable[[DataFrame, str], DataFrame],
) -> list[DataFrame]:
    def measure(
        buffers: Buffers, locations: DataFrame, features: DataFrame, kind: str
    ) -> DataFrame:
        pairs = expand_to_locations(
            measure_feature_pairs(buffers, features, kind), locations
        )
        return process_pairs(
            store.replace(f"{kind}_pairs", pairs.select(*PAIR_COLUMNS)), kind
        )

    load_combined_locations = partial(location_sets_union, spark, data_dir, store.root)
    return _for_each_kind(
        store,
        run_config,
        load_combined_locations,
        _read_raw_layers(spark, data_dir, run_config, kinds),
        measure,
    )


def geodesic_pair_measures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kinds: Sequence[str] = KINDS,
    radii: Sequence[int] = RADII,
    tags: Tags = LAYER_TAGS,
) -> DataFrame:
    """Write each feature's contribution to each geodesic buffer, in one `<kind>_pairs` table per kind."""
    run_config = _build_run_config(
        GEODESIC, radii, tags, files=_input_file_states(spark, data_dir, *LOCATION_SETS)
    )
    return union_all(
        _run_geodesic_pipeline(
            spark,
            data_dir,
            Store(spark, out_dir),
            run_config,
            kinds,
            lambda pairs, kind: pairs,
        )
    )


def geodesic_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kinds: Sequence[str] = KINDS,
    radii: Sequence[int] = RADII,
    tags: Tags = LAYER_TAGS,
) -> DataFrame:
    """Run the full pipeline in true ground units for both location sets, summing over each sensor's positions.

    Geometry kinds can be run separately, as with `planar_context`.
    """
    store = Store(spark, out_dir)
    run_config = _build_run_config(
        GEODESIC, radii, tags, files=_input_file_states(spark, data_dir, *LOCATION_SETS)
    )

    def write_sensor_totals(pairs: DataFrame, kind: str) -> DataFrame:
        return store.replace(
            result_table_name(kind), sum_per_sensor(pairs), notes={"run": run_config}
        )

    _run_geodesic_pipeline(
        spark, data_dir, store, run_config, kinds, write_sensor_totals
    )
    return _publish_results(store, run_config)


def planar_geodesic_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's Web Mercator totals with its geodesic totals."""
    sensors = read_sensors(spark, data_dir)
    features = map_features(spark, data_dir)

    def compute_totals(metric: Metric) -> DataFrame:
        totals_by_kind = overlay_totals(
            build_position_buffers(sensors, RADII, metric), features, ["geom_type"]
        )
        return totals_by_kind.withColumnRenamed("value", metric.name)

    comparison = aggregate(
        union_all(
            run_concurrently(
                spark,
                partial(compute_totals, PLANAR),
                partial(compute_totals, GEODESIC),
            )
        ),
        ["lon", "lat", "geom_type", "buffer_size"],
        planar_total="coalesce(sum(planar), 0D)",
        geodesic_total="coalesce(sum(geodesic), 0D)",
    )
    ratios = derive_columns(
        comparison, ratio="if(geodesic_total < 1, NULL, planar_total / geodesic_total)"
    )
    return expand_to_locations(ratios, sensors).select(
        "sensor_id", *ratios.drop("lon", "lat").columns
    )
