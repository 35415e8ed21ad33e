import pytest

from ambit.operators.buffers import build_buffers
from ambit.operators.raster import compute_coverage_fraction
from tests.support.compare import collect_rows
from tests.support.costs import measured
from tests.support.tables import create_shapes_df


def test_buffer_bands_are_not_shuffled(spark):
    sites = spark.range(200).selectExpr("10D AS lon", "50 + id / 1e4D AS lat")
    western_half = create_shapes_df(
        spark, [("polygon", [[[(9, 49), (10, 49), (10, 51), (9, 51), (9, 49)]]])] * 2
    )
    with measured(spark) as io_metrics:
        fractions = [
            row[-1]
            for row in collect_rows(
                compute_coverage_fraction(build_buffers(sites, [500]), western_half)
            )
        ]
    assert fractions == pytest.approx([0.5] * 200, abs=0.02)
    assert io_metrics.rows < 20 * len(fractions)
