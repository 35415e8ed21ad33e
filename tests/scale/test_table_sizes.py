from pathlib import Path
from urllib.parse import urlparse

from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from tests.support.compare import assert_same


def table_file_bytes(table):
    return sum(Path(urlparse(file).path).stat().st_size for file in table.inputFiles())


def test_stored_and_scratch_tables_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(50_000).selectExpr(
        "id AS ogc_fid", "round(10 + rand(1) / 100, 7) AS lon"
    )
    df.write.parquet(baseline_path := f"{tmp_path}/plain")
    for table in (Store(spark).replace("pairs", df), materialize(df)):
        assert_same(table, df, 1)
        assert table_file_bytes(table) < 0.8 * table_file_bytes(
            spark.read.parquet(baseline_path)
        )
