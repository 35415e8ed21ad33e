from datetime import UTC, datetime
from unittest.mock import Mock

from ambit.plans import refresh
from tests.support import shapes
from tests.support.compare import assert_same
from tests.support.tables import write_tables


def test_features_shared_by_both_runs_are_measured_once(spark, tmp_path, monkeypatch):
    stops = [
        {
            "ogc_fid": n,
            "highway": "stop",
            "wkb_geometry": shapes.to_wkb("point", [[[(10 + n / 1e5, 50)]]]),
        }
        for n in range(40)
    ]
    edited_at = datetime(2024, 3, 4, tzinfo=UTC)
    edit = {
        "edit_id": 1,
        "edited_at": edited_at,
        "edit_kind": "delete",
        "geom_type": "point",
        "ogc_fid": 0,
    }
    sensor = {"sensor_id": 1, "lon": 10.0, "lat": 50.0}
    data_dir = write_tables(
        tmp_path, sensor_locations=[sensor], map_points=stops, map_edits=[edit]
    )
    monkeypatch.setattr(
        refresh, "measure_context", measure_spy := Mock(wraps=refresh.measure_context)
    )
    expected = [
        (1, "point", "highway", "stop", size, "changed", 40, 39)
        for size in (100, 500, 1000)
    ]
    assert_same(refresh.context_run_diff(spark, data_dir), expected, 5)
    assert sum(call.args[1].count() for call in measure_spy.call_args_list) == len(
        stops
    )
