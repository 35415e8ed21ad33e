from unittest.mock import Mock

from ambit.plans import tiles
from tests.support import shapes
from tests.support.compare import assert_same
from tests.support.tables import write_tables


def test_regional_job_stores_only_decoded_geometry(spark, tmp_path, monkeypatch):
    stop_wkb = shapes.to_wkb("point", [[[(10.0, 50.0)]]])
    points = [
        {"ogc_fid": n, "highway": "stop", "wkb_geometry": stop_wkb} for n in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        sensor_locations=[{"sensor_id": 1, "lon": 10.0, "lat": 50.0}],
        map_points=points,
    )
    monkeypatch.setattr(
        tiles, "measure_context", measure_spy := Mock(wraps=tiles.measure_context)
    )
    context = tiles.regional_context_job(spark, data_dir)
    assert_same(
        context.select("buffer_size", "value"), [(100, 40), (500, 40), (1000, 40)], 1
    )
    _, features, _ = measure_spy.call_args.args
    assert "wkb_geometry" not in spark.read.parquet(*features.inputFiles()).columns
