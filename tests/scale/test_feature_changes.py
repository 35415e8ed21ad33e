from datetime import UTC, datetime

import numpy as np

from ambit.plans.refresh import feature_changes
from ambit.sources.tables import read_layers, read_table
from tests.support import shapes
from tests.support.compare import collect_rows
from tests.support.costs import measured
from tests.support.tables import write_tables


def test_edits_above_broadcast_threshold_do_not_shuffle_unedited_geometry(
    spark, tmp_path, limits
):
    coords = np.random.default_rng(5).uniform(10, 11, (200, 500, 2))
    roads = [
        shapes.to_wkb("line", [[list(map(tuple, vertices))]]) for vertices in coords
    ]
    lines = [
        {"ogc_fid": n, "highway": "path", "wkb_geometry": road}
        for n, road in enumerate(roads)
    ]
    edit = {
        "edit_id": 1,
        "edited_at": datetime(2024, 3, 4, tzinfo=UTC),
        "edit_kind": "modify",
        "geom_type": "line",
    }
    edit |= {"ogc_fid": 7, "highway": "path", "wkb_hex": roads[0].hex()}
    data_dir = write_tables(tmp_path, map_lines=lines, map_edits=[edit])
    edits = read_table(spark, data_dir, "map_edits")
    with limits(broadcastBytes=4000), measured(spark) as io_metrics:
        _, features = feature_changes(
            read_layers(spark, data_dir), edits.limit(0), edits
        )
    assert collect_rows(features.select("ogc_fid", "xmin")) == [
        (7, coords[0, :, 0].min())
    ]
    assert io_metrics.bytes < coords.nbytes / 4
