from datetime import UTC, datetime

import numpy as np
import pytest

from ambit.plans.edits import apply_edits, with_initial_edit_columns
from ambit.sources.tables import read_layers, read_table
from tests.support import shapes
from tests.support.compare import assert_same, collect_rows
from tests.support.costs import measured
from tests.support.tables import write_tables


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_edits_above_broadcast_threshold_do_not_shuffle_unedited_rows(
    spark, tmp_path, limits, key_type
):
    coords = np.random.default_rng(9).uniform(10, 11, (400, 200, 2))
    roads = {
        n: shapes.to_wkb("line", [[list(map(tuple, vertices))]])
        for n, vertices in enumerate(coords)
    }
    upserts = dict.fromkeys(
        range(380, 420), shapes.to_wkb("line", [[[(10.0, 10.0), (11.0, 11.0)]]])
    )
    edit = {
        "edited_at": datetime(2024, 3, 4, tzinfo=UTC),
        "edit_kind": "modify",
        "geom_type": "line",
    }
    data_dir = write_tables(
        tmp_path,
        map_lines=[{"ogc_fid": n, "wkb_geometry": road} for n, road in roads.items()],
        map_edits=[
            edit | {"edit_id": n, "ogc_fid": n, "wkb_hex": road.hex()}
            for n, road in upserts.items()
        ],
    )
    layers = with_initial_edit_columns(read_layers(spark, data_dir))
    layers = layers.withColumn("ogc_fid", layers.ogc_fid.cast(key_type))
    with limits(broadcastBytes=2000), measured(spark) as io_metrics:
        actual = collect_rows(
            apply_edits(layers, read_table(spark, data_dir, "map_edits")).select(
                "ogc_fid", "wkb_geometry"
            )
        )
    assert_same(actual, list((roads | upserts).items()), 1)
    assert io_metrics.bytes < coords.nbytes / 4
