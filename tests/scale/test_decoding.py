import pytest

from ambit.functions.geometry import select_valid_shapes
from ambit.sources.tables import create_small_df
from tests.support import shapes
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured


@pytest.mark.parametrize(("n_files", "n_shuffled"), [(1, 100), (4, 0)])
def test_decoding_repartitions_only_when_scan_parallelism_is_low(
    spark, tmp_path, n_files, n_shuffled
):
    rows = [
        ("point", n, shapes.to_wkb("point", [[[(float(n), 50.0)]]])) for n in range(100)
    ]
    raw_df = create_small_df(
        spark, rows, "geom_type string, ogc_fid bigint, wkb_geometry binary"
    )
    path = f"{tmp_path}/points"
    raw_df.repartition(n_files).write.parquet(path)
    with measured(spark) as io_metrics:
        actual = collect_rows(
            select_valid_shapes(spark.read.parquet(path), "ogc_fid").select(
                "ogc_fid", "xmin"
            )
        )
    assert_same(actual, [(n, n) for n in range(100)], 1)
    assert io_metrics.rows == n_shuffled
