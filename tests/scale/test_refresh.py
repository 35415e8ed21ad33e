import numpy as np

from ambit.plans.context import measure_context
from ambit.plans.refresh import measure_context_for_subset
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import create_shapes_df


def test_filtering_features_near_sensor_subset_does_not_shuffle_all_features(
    spark, limits
):
    coords = np.random.default_rng(6).uniform(0, 0.002, (300, 200, 2)).cumsum(1) + (
        10,
        50,
    )
    lines = create_shapes_df(
        spark, [("line", [[list(map(tuple, vertices))]]) for vertices in coords]
    )
    features = lines.selectExpr(
        "*", "'highway' AS geo_feature", "'path' AS feature_type"
    )
    sensors = spark.range(1).selectExpr("id AS sensor_id", "10D AS lon", "50D AS lat")
    with limits(broadcastBytes=4000), measured(spark) as io_metrics:
        actual = collect_rows(measure_context_for_subset(sensors, features))
    assert actual
    assert_same(actual, measure_context(sensors, features), 5)
    assert io_metrics.bytes < coords.nbytes / 2
