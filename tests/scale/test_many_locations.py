import numpy as np

from ambit.plans.context import measure_context
from ambit.sources.tables import create_small_df
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import create_shapes_df


def make_stops(spark, count, feature_type):
    positions = np.random.default_rng(8).uniform(0, 1e-4, (count, 2)) + (10, 50)
    points = create_shapes_df(
        spark, [("point", [[[tuple(position)]]]) for position in positions]
    )
    return points.selectExpr(
        "*", "'highway' AS geo_feature", f"{feature_type} AS feature_type"
    )


def test_shapes_are_not_replicated_per_sensor_in_dense_cluster(spark):
    n_sites, n_shapes = 500, 3000
    sensors = spark.range(n_sites).selectExpr(
        "id AS sensor_id", "10D AS lon", "50 + id / 1e7D AS lat"
    )
    features = make_stops(spark, n_shapes, "'stop'")
    with measured(spark) as io_metrics:
        actual = collect_rows(
            measure_context(sensors, features, [100], kind="point").select(
                "sensor_id", "value"
            )
        )
    assert_same(actual, [(n, n_shapes) for n in range(n_sites)], 1)
    assert io_metrics.rows < 3 * n_shapes


def test_context_is_not_shuffled_when_locations_exceed_broadcast_threshold(
    spark, limits
):
    n_types = 100
    location_rows = [(n, None, 10.0, 50 + n / 1e7) for n in range(400)]
    location_rows += [(None, n, 10.0, 50 + n / 1e7) for n in range(395, 500)]
    locations = create_small_df(
        spark, location_rows, "sensor_id bigint, grid_id bigint, lon double, lat double"
    )
    features = make_stops(spark, n_types, "string(ogc_fid)")
    with limits(broadcastBytes=10_000), measured(spark) as io_metrics:
        context = measure_context(locations, features, [100], kind="point")
        actual = collect_rows(
            context.select("sensor_id", "grid_id", "feature_type", "value")
        )
    assert_same(
        actual,
        [(*row[:2], str(n), 1) for row in location_rows for n in range(n_types)],
        3,
    )
    assert io_metrics.rows + io_metrics.rows_written < len(actual) / 5
