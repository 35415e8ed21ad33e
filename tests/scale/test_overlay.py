import pytest

from ambit.functions.metrics import GEODESIC, PLANAR, buffer_area
from ambit.operators.buffers import build_buffers
from ambit.operators.overlay import overlay_totals
from tests.support.compare import collect_rows
from tests.support.costs import measured
from tests.support.tables import create_shapes_df


@pytest.mark.parametrize("metric", [PLANAR, GEODESIC], ids=lambda metric: metric.name)
def test_buffer_shape_pairs_are_not_shuffled(spark, metric):
    n_sites, n_shapes = 600, 50
    sites = spark.range(n_sites).selectExpr("10D AS lon", "50 + id / 1e5D AS lat")
    west_bounds = [9.9 - n / 1000 for n in range(n_shapes)]
    rings = [
        [(west, 49.9), (10, 49.9), (10, 50.1), (west, 50.1), (west, 49.9)]
        for west in west_bounds
    ]
    western_halves = create_shapes_df(spark, [("polygon", [[ring]]) for ring in rings])
    with measured(spark) as io_metrics:
        totals = collect_rows(
            overlay_totals(build_buffers(sites, [100], metric), western_halves, [])
        )
    assert [row[-2] for row in totals] == [n_shapes] * n_sites
    assert [row[-1] for row in totals] == pytest.approx(
        [n_shapes * buffer_area(100) / 2] * n_sites, rel=1e-5
    )
    assert io_metrics.rows < n_sites * n_shapes / 5
