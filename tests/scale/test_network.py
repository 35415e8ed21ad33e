import math

from ambit.functions.mercator import RADIUS_METRES
from ambit.operators.network import extract_arcs, compute_network_totals
from ambit.sources.scratch import materialize
from ambit.sources.tables import create_small_df
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import create_shapes_df


def test_reachable_nodes_are_not_shuffled_or_materialized(spark):
    nodes = [(math.degrees((3 * n - 700) / RADIUS_METRES), 50.0) for n in range(500)]
    arcs = materialize(extract_arcs(create_shapes_df(spark, [("line", [[nodes]])])))
    origins = create_small_df(
        spark,
        [(n, *node) for n, node in enumerate(nodes)],
        "start bigint, lon double, lat double",
    )
    with measured(spark) as io_metrics:
        actual = collect_rows(compute_network_totals(origins, arcs, [100, 1000]))
    expected = [
        (
            n,
            size,
            1 + min(n, size // 3) + min(499 - n, size // 3),
            min(3 * n, size) + min(3 * (499 - n), size),
        )
        for n in range(500)
        for size in (100, 1000)
    ]
    assert_same(actual, expected, 2, 1e-6)
    assert io_metrics.rows + io_metrics.rows_written < 20 * len(nodes)
