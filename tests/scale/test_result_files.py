import pytest

from ambit.plans.context import CONTEXT_SCHEMA
from ambit.sources.result_csv import (
    merge_run_folders,
    read_result_csv,
    write_run_folder,
)
from ambit.sources.tables import create_small_df
from tests.support.compare import assert_same
from tests.support.costs import measured


@pytest.mark.parametrize("text", [' a, "b" ', 'a\n\n"b"\r\n'])
def test_result_csv_io_is_split_across_partitions(spark, tmp_path, text):
    session = spark.newSession()
    for config_key in (
        "files.maxPartitionBytes",
        "adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.{config_key}", 2000)
    rows = [
        (n, "point", "highway", ["", text, "stop"][n % 3], 100, float(n))
        for n in range(600)
    ]
    with measured(session) as io_metrics:
        write_run_folder(
            create_small_df(session, rows, CONTEXT_SCHEMA),
            str(tmp_path),
            "point_features",
        )
    merged = read_result_csv(session, [merge_run_folders(session, str(tmp_path)).path])
    assert_same(merged, rows, 1)
    rows_per_partition = (
        merged.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(dict(rows_per_partition).values()) < len(rows) / 2
    assert io_metrics.rows == 0
