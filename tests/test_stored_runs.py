"""Tests for jobs that share a store: persisted output, reuse, and recovery from a failure between commits."""

import math

import pytest

from ambit.plans import context, refresh, tiles
from ambit.sources.store import Store
from ambit.sources.tables import read_sensors
from tests.support.compare import assert_same, flatten_dict, collect_rows
from tests.support.stops import stopping_after


def assert_context(result, expected):
    assert_same(result, flatten_dict(expected), 5, 1e-4)


def test_per_kind_outputs_from_different_runs_are_never_merged(
    spark, data_dir, world, tmp_path
):
    store = Store(spark, str(tmp_path))
    first_context = world.context()
    context.planar_context(spark, data_dir, store.root)
    context.planar_context(
        spark, data_dir, store.root, ["point"], location_table="extra_locations"
    )
    assert_context(store.read("geographic_features").drop("gid"), first_context)

    with stopping_after("line_geographic_features"):
        context.resume_planar_context(spark, data_dir, store.root)
    assert_context(store.read("geographic_features").drop("gid"), first_context)
    second_context = world.context(world.locations("extra_locations"))
    assert_context(
        context.resume_planar_context(spark, data_dir, store.root), second_context
    )
    assert (
        store.version("point_geographic_features")
        == store.version("line_geographic_features")
        == 2
    )


def test_run_config_changes_when_input_files_change(spark, tmp_path):
    sensors_df = spark.range(3).toDF("sensor_id")
    input_dir = str(tmp_path)
    run_configs = []
    for mode in ("append", "ignore", "append", "overwrite"):
        sensors_df.write.mode(mode).parquet(f"{input_dir}/sensor_locations.parquet")
        run_configs.append(str(context.build_planar_run_config(spark, input_dir)))
    assert run_configs[0] == run_configs[1] and len(set(run_configs)) == 3


def test_refresh_uses_stored_context_and_writes_only_affected_sensors(
    spark, data_dir, world, tmp_path
):
    store = Store(spark, str(tmp_path))
    initial = world.locations()
    incoming = world.locations("extra_locations")
    current = {location[0]: location for location in initial + incoming}.values()

    def get_last_written_sensor_ids():
        version_dir = f"{store.path('geographic_features')}/version={store.version('geographic_features')}"
        return {row.sensor_id for row in spark.read.parquet(version_dir).collect()}

    assert_context(
        refresh.context_refresh_locations(spark, data_dir, store.root),
        world.context(current),
    )
    assert get_last_written_sensor_ids() == {
        location[0] for location in set(incoming) - set(initial)
    }

    # A full run overwrites that refresh, so subsequent refreshes start from the raw tables again.
    context.planar_context(spark, data_dir, store.root)
    assert_context(
        refresh.context_refresh_locations(spark, data_dir, store.root),
        world.context(current),
    )
    with stopping_after(refresh.BASIS_FEATURES):
        refresh.context_refresh_map(spark, data_dir, store.root)
    assert_context(
        store.read("geographic_features").drop("gid"), world.context(current)
    )
    assert_context(
        refresh.context_refresh_map(spark, data_dir, store.root),
        world.context(current, edited=True),
    )
    assert get_last_written_sensor_ids() < {location[0] for location in current}
    gids = [row.gid for row in store.read("geographic_features").collect()]
    assert len(set(gids)) == len(gids)

    context.planar_context(spark, data_dir, store.root, ["point"])
    assert_context(
        refresh.context_refresh_map(spark, data_dir, store.root),
        world.context(edited=True),
    )


def test_context_uses_stored_locations_and_layers_with_configured_tags(
    spark, data_dir, world, tmp_path
):
    store = Store(spark, str(tmp_path))
    raw_rows = {(shape.kind, shape.fid): shape.row for shape in world.layers}
    imported = {line[1]: line[1:] for line in reversed(world.good_lines)}
    sensors = (
        imported
        | {location[0]: location for location in world.locations("extra_locations")}
    ).values()

    def compute_expected(tags):
        rows = {
            shape: raw_rows.get((shape.kind, shape.fid), {}) | shape.row
            for shape in world.edited_layers
        }
        tag_values = {
            s: [(tag.removesuffix("_tag"), row.get(tag)) for tag in tags[s.kind]]
            for s, row in rows.items()
        }
        return world.context(sensors, features=world.frequent(tag_values))

    assert_context(
        context.stored_context_job(spark, data_dir, store.root),
        compute_expected(context.LAND_AND_WAY_TAGS),
    )
    way_ids_df = (
        store.read("map_layers")
        .filter("osm_way_id IS NOT NULL")
        .select("ogc_fid", "osm_way_id")
    )
    assert_same(
        way_ids_df,
        [
            (fid, row["osm_way_id"])
            for (_, fid), row in raw_rows.items()
            if row.get("osm_way_id")
        ],
        1,
    )

    custom_tags = {
        "point": [],
        "line": ["highway"],
        "polygon": ["other_tags", "feature_name"],
    }
    assert_context(
        context.compute_context_from_store(store, tags=custom_tags),
        compute_expected(custom_tags),
    )
    for invalid_tag in ("building", "wkb_geometry", "colour"):
        with pytest.raises(
            ValueError, match=f"line layer has no text column {invalid_tag}"
        ):
            context.compute_context_from_store(store, tags={"line": [invalid_tag]})


def test_regions_run_independently_and_skip_distant_tiles(
    spark, data_dir, world, tmp_path
):
    def lonlat_to_region(lon, lat):
        mercator_y = math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
        return (
            min(int(4096 * (lon + 180) / 360), 4095) // 8,
            int(2048 * (1 - mercator_y / math.pi)) // 8,
        )

    store = Store(spark, str(tmp_path))
    regions = {
        sensor_id: lonlat_to_region(*position)
        for sensor_id, *position in world.locations()
    }
    expected = [(*regions[row[0]], *row) for row in flatten_dict(world.context())]
    assert_same(
        tiles.regional_context_job(spark, data_dir, store.root), expected, 7, 1e-4
    )

    # Corrupt the tiles far from the region so that the run fails if it reads them.
    region = expected[0][:2]
    files = tmp_path.glob("map_tiles/*/*/*.parquet")
    distant_files = [
        file
        for file in files
        if abs(int(file.parent.name.removeprefix("block=")) // 4096 - region[0] // 8)
        > 1
    ]
    for file in distant_files:
        file.write_bytes(b"garbled")
    sensors_df = read_sensors(spark, data_dir)
    assert distant_files and collect_rows(tiles.regional_context(store, sensors_df, []))
    assert_same(
        tiles.regional_context(store, sensors_df.limit(0), [region]),
        [r for r in expected if r[:2] != region],
        7,
        1e-4,
    )
    assert_same(tiles.regional_context(store, sensors_df, [region]), expected, 7, 1e-4)
