"""Test every pipeline that builds the context table against a brute-force reference."""

import re
from collections import defaultdict
from pathlib import Path

import pytest

from ambit.plans import context, csv_jobs, refresh
from ambit.sources.store import Store
from tests.support.compare import assert_same, flatten_dict


def compute_geodesic_pairs(world):
    features = world.features()
    locations = set(world.locations() + world.locations("extra_locations"))
    return [
        (*location, radius, shape.kind, shape.fid, *tag, value)
        for location, radius, shape, value in world.pairs(
            locations, features, geodesic=True
        )
        for tag in features[shape]
    ]


def test_planar_context_persists_tables_and_skips_completed_kinds_on_resume(
    spark, data_dir, world, tmp_path
):
    store = Store(spark, str(tmp_path))
    expected = flatten_dict(world.context())
    points_df = context.planar_context(spark, data_dir, store.root, kinds=["point"])
    assert not store.has("geographic_features")
    # Simulate the files left behind by an incomplete write.
    points_df.write.parquet(store.path("line_geographic_features/version=1"))

    assert_same(
        context.resume_planar_context(spark, data_dir, store.root), expected, 5, 1e-4
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert_same(
        context.resume_planar_context(spark, data_dir, store.root), expected, 5, 1e-4
    )
    assert sorted(tmp_path.rglob("*")) == files_before
    assert len(list((tmp_path / "point_geographic_features").iterdir())) == 1
    assert store.read("geographic_features").select("gid").distinct().count() == len(
        expected
    )
    assert store.read("buffers").select("gid").distinct().count() == 3 * len(
        world.locations()
    )
    with pytest.raises(ValueError, match="must not be merged"):
        context.planar_context(spark, data_dir, store.root, kinds=["line"], radii=[50])


def test_geodesic_context_persists_pairs_and_sums_over_sensor_positions(
    spark, data_dir, world, tmp_path
):
    store = Store(spark, str(tmp_path))
    locations = set(world.locations() + world.locations("extra_locations"))
    assert_same(
        context.geodesic_context(spark, data_dir, store.root),
        flatten_dict(world.context(locations, geodesic=True)),
        5,
        1e-3,
    )
    pairs = compute_geodesic_pairs(world)
    for kind in ("point", "line", "polygon"):
        assert_same(
            store.read(f"{kind}_pairs"),
            [pair for pair in pairs if pair[4] == kind],
            7,
            1e-3,
        )


@pytest.mark.job(run=context.planar_geodesic_gap)
def test_gap_between_planar_and_geodesic_totals(rows, world):
    totals = defaultdict(lambda: [0.0, 0.0])
    for geodesic in (False, True):
        for (sensor_id, kind, _, _, radius), value in world.context(
            geodesic=geodesic
        ).items():
            totals[sensor_id, kind, radius][geodesic] += value
    expected = [
        (
            *key,
            planar_total,
            geodesic_total,
            planar_total / geodesic_total if geodesic_total >= 1 else None,
        )
        for key, (planar_total, geodesic_total) in totals.items()
    ]
    assert_same(rows, expected, 3, 1e-3)


def test_merged_csv_output_preserves_all_rows_and_strings(
    spark, data_dir, world, tmp_path
):
    expected = flatten_dict(world.context({line[1:] for line in world.good_lines}))
    assert_same(
        csv_jobs.result_folders_merge(spark, data_dir, str(tmp_path)), expected, 5, 1e-4
    )
    csv_text = Path(tmp_path, "results", "geographic_features.csv").read_text()
    kinds = re.findall(r"^-?\d+,(line|point|polygon),", csv_text, re.MULTILINE)
    assert csv_text.count("sensor_id,geom_type") == 1 and kinds == sorted(
        row[1] for row in expected
    )


def test_point_job_returns_integer_counts(spark, data_dir, world):
    counts_df = csv_jobs.point_context_job(spark, data_dir)
    assert dict(counts_df.dtypes)["value"] == "bigint"
    assert_same(
        counts_df,
        [
            row
            for row in flatten_dict(
                world.context({line[1:] for line in world.good_lines})
            )
            if row[1] == "point"
        ],
        5,
    )


@pytest.mark.job(run=csv_jobs.line_context_job)
def test_line_job(rows, world):
    expected = flatten_dict(world.context({line[1:] for line in world.good_lines}))
    assert_same(rows, [row for row in expected if row[1] == "line"], 5, 1e-4)


@pytest.mark.job(run=csv_jobs.polygon_context_job)
def test_polygon_job(rows, world):
    expected = flatten_dict(world.context({line[1:] for line in world.good_lines}))
    assert_same(rows, [row for row in expected if row[1] == "polygon"], 5, 1e-4)


@pytest.mark.job(run=context.geodesic_pair_measures)
def test_pair_measures(rows, world):
    assert_same(rows, compute_geodesic_pairs(world), 7, 1e-3)


def test_unknown_feature_table_and_kind_are_rejected(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown feature table"):
        csv_jobs.run_context_job(
            spark,
            "unread.csv",
            "raster_features",
            str(tmp_path),
            Store(spark, str(tmp_path)),
        )
    with pytest.raises(ValueError, match="geometry kinds"):
        context.planar_context(spark, data_dir, kinds=["raster"])


def test_location_refresh_matches_full_run_and_is_idempotent(
    spark, data_dir, world, tmp_path
):
    latest_locations = {
        location[0]: location
        for location in world.locations() + world.locations("extra_locations")
    }
    for _ in range(2):
        assert_same(
            refresh.context_refresh_locations(spark, data_dir, str(tmp_path)),
            flatten_dict(world.context(latest_locations.values())),
            5,
            1e-4,
        )


def test_map_refresh_matches_full_run_and_is_idempotent(
    spark, data_dir, world, tmp_path
):
    for _ in range(2):
        assert_same(
            refresh.context_refresh_map(spark, data_dir, str(tmp_path)),
            flatten_dict(world.context(edited=True)),
            5,
            1e-4,
        )


@pytest.mark.job(run=refresh.context_run_diff)
def test_differences_between_runs(rows, world):
    old = world.context()
    new = world.context(edited=True)
    expected = [
        (
            *key,
            "added" if key not in old else "removed" if key not in new else "changed",
            old.get(key),
            new.get(key),
        )
        for key in old.keys() | new.keys()
        if key not in old or key not in new or abs(old[key] - new[key]) > 0.01
    ]
    assert_same(rows, expected, 5, 1e-4)
