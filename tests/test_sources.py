"""Tests for file I/O, stored tables, the database reader and the CLI."""

import inspect
import random
from itertools import chain
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ambit import cli
from ambit.catalog import JOBS
from ambit.plans.csv_jobs import run_context_job
from ambit.plans.edits import apply_edits, with_initial_edit_columns
from ambit.plans.locations import location_upsert
from ambit.plans.platforms import platform_comparison
from ambit.sources import store as stored
from ambit.sources.location_csv import read_location_csv
from ambit.sources.result_csv import (
    merge_run_folders,
    read_result_csv,
    write_run_folder,
)
from ambit.sources.scratch import materialize, materialize_with_cleanup, scratch_scope
from ambit.sources.store import Store
from ambit.sources.tables import (
    read_checked_table,
    read_layers,
    read_table,
    create_small_df,
)
from tests.support import odd_rows, shapes
from tests.support.compare import assert_same, collect_rows

RESULT_SCHEMA = "sensor_id bigint, geom_type string, geo_feature string, feature_type string, buffer_size int, value double"
POINT_WKB = shapes.to_wkb("point", [[[(10.0, 50.0)]]])
DATABASE_ROWS = [
    (gid, "highway", " Stop" if gid > 0 else "", POINT_WKB)
    for gid in (-(2**63), -1, *range(1, 38), 2**63 - 1)
]


def test_reads_location_csv_with_malformed_lines(spark, tmp_path):
    lines = [
        "sensor_id,lon,lat\r",
        *(row["line_text"] or "" for row in odd_rows.location_lines()),
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines), newline="")
    expected = [
        (1, 10, 50),
        (2, 10.001, 50.001),
        (2, 10.001, 50.001),
        (2, 10.003, 50),
        (3, 0.5, 0),
        (3, 0.5, 0),
    ]
    expected += [(4, 10, 50), (-5, 180, -85), (2**63 - 1, 10.002, 50)]
    assert collect_rows(read_location_csv(spark, str(tmp_path / "odd.csv"))) == expected


def test_run_folders_are_never_overwritten_and_only_unambiguous_kinds_are_merged(
    spark, tmp_path
):
    texts = [
        "",
        ' a, "b" ',
        "\\",
        '\\"',
        "x\ny",
        "x\ry",
        "x\r\n",
        '""',
        "#",
        "null",
        "\t",
        "小径",
        "﻿a",
    ]
    rows = [(i, "line", "highway", text, 100, i / 3) for i, text in enumerate(texts)]
    df = create_small_df(spark, rows, RESULT_SCHEMA)
    results_dir = str(tmp_path)
    assert write_run_folder(df, results_dir, "line_features", now=5999).path.endswith(
        "line_features_5"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_run_folder(df.limit(1), results_dir, "line_features", now=5000)
    for now in (1000, 2000):
        write_run_folder(df, results_dir, "point_features", now)
    for _ in range(2):
        merged = merge_run_folders(spark, results_dir)
    assert merged.left_out == {"point": 2, "polygon": 0}
    assert_same(read_result_csv(spark, [merged.path]), rows, 1)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            ),
        )
    assert store.read("numbers").count() == 3
    assert store.replace("numbers", store.read("numbers").filter("id > 0")).count() == 2
    assert [Path(folder).name for folder in store.superseded("numbers")] == [
        "version=1",
        "version=2",
    ]
    with pytest.raises(FileNotFoundError):
        store.read("letters")


def test_replaces_only_specified_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = "day int, note string"
    store.replace_partitions(
        "notes",
        create_small_df(spark, [(1, "old"), (2, "old"), (3, "old")], schema),
        "day",
    )
    store.replace_partitions(
        "notes",
        create_small_df(spark, [(2, "new"), (4, "new")], schema),
        "day",
        emptied=[3],
    )
    assert sorted(collect_rows(store.read("notes"))) == [
        (1, "old"),
        (2, "new"),
        (4, "new"),
    ]
    assert collect_rows(store.read("notes", [4, 5])) == [(4, "new")]


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERT_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    schema = "id int, step int, noise double"
    rng = random.Random(0)
    expected = {key: [(key, 0, rng.random())] for key in range(5000)}
    store.replace("table", create_small_df(spark, chain(*expected.values()), schema))
    for step in range(1, 8):
        deleted_keys = rng.sample(range(12), 3)
        updates = {key: [(key, step, 0.0)] * 2 for key in rng.sample(range(12), 3)}
        updates_df = create_small_df(spark, chain(*updates.values()), schema)
        store.upsert(
            "table",
            updates_df,
            ["id"],
            create_small_df(spark, zip(deleted_keys), "id int"),
            {"step": step},
        )
        expected |= dict.fromkeys(deleted_keys, []) | updates
        assert sorted(collect_rows(store.read("table"))) == sorted(
            chain(*expected.values())
        )
    assert store.notes("table") == {"step": 7} and store.path(
        "table/version=1"
    ) not in store.superseded("table")


def test_merges_large_result_file_across_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    rows = [
        (n, "point", "highway", ["", ' a, "b" ', "#é"][n % 3], 100, float(n))
        for n in range(600)
    ]
    write_run_folder(
        create_small_df(session, rows, RESULT_SCHEMA), str(tmp_path), "point_features"
    )
    assert_same(
        read_result_csv(session, [merge_run_folders(session, str(tmp_path)).path]),
        rows,
        1,
    )


def test_scratch_scope_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        temp_dfs = []
        result_df = materialize_with_cleanup(
            lambda: temp_dfs.append(materialize(spark.range(3))) or temp_dfs[0]
        )
        result_file, temp_file = (
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (result_df, temp_dfs[0])
        )
        assert (
            result_file.is_relative_to(checkpoint_dir)
            and result_df.count() == 3
            and not temp_file.exists()
        )
    assert not result_file.exists()


def test_input_schema_mismatch_raises(spark, tmp_path):
    spark.range(1).selectExpr("string(id) AS sensor_id").write.parquet(
        str(tmp_path / "pm25_readings.parquet")
    )
    with pytest.raises(
        ValueError, match="sensor_id is string, not bigint; observed_at is absent"
    ):
        read_checked_table(spark, str(tmp_path), "pm25_readings")


def test_location_upsert_is_idempotent(spark, data_dir, tmp_path):
    first_run, second_run = (
        collect_rows(location_upsert(spark, data_dir, str(tmp_path))) for _ in range(2)
    )
    assert_same(second_run, [(*row[:3], "unchanged") for row in first_run], 1)


def test_apply_edits_is_independent_of_batch_order(spark, data_dir):
    layers_df = with_initial_edit_columns(read_layers(spark, data_dir))
    edits_df = read_table(spark, data_dir, "map_edits")
    batched_df = apply_edits(
        materialize(apply_edits(layers_df, edits_df.filter("edit_id % 2 = 1"))),
        edits_df.filter("edit_id % 2 = 0"),
    )
    columns = ["geom_type", "ogc_fid", *layers_df.drop("geom_type", "ogc_fid").columns]
    assert_same(
        batched_df.select(columns), apply_edits(layers_df, edits_df).select(columns), 2
    )


def test_cli_run_context_merge_and_sql_commands(spark, data_dir, tmp_path, capsys):
    store_dir, results_dir, sensors_csv = (
        str(tmp_path / name) for name in ("store", "results", "sensors.csv")
    )
    Path(sensors_csv).write_text("sensor_id,lon,lat\n1,10,50\n")
    cli.main(["run", "point_features_build", data_dir, "--out-dir", store_dir])
    cli.main(
        [
            "run",
            "planar_buffers",
            data_dir,
            "--out-dir",
            store_dir,
            "--option",
            "radii=[77]",
        ]
    )
    cli.main(
        [
            "context",
            sensors_csv,
            "point_features",
            results_dir,
            "--store",
            store_dir,
            "--radii",
            "50",
        ]
    )
    cli.main(["merge", results_dir])
    assert (
        Path(results_dir, "geographic_features.csv")
        .read_text()
        .startswith("sensor_id,geom_type,")
    )
    capsys.readouterr()
    cli.main(["sql", store_dir, "SELECT DISTINCT buffer_size FROM buffers"])
    assert " 77|" in capsys.readouterr().out


def test_every_job_is_listed_with_a_description(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert all(
        list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        for job in JOBS.values()
    )
