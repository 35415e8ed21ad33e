"""Jobs that build and store buffers and compute their overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import mercator, plane
from ambit.functions.metrics import GEODESIC, PLANAR, BUFFER_SIDES, Metric, buffer_area
from ambit.functions.overlap import with_overlap_fraction
from ambit.functions.sql import double
from ambit.operators.box_join import Grid, box_join
from ambit.operators.buffers import RADII, build_buffers
from ambit.operators.joins import repartition_across_cores
from ambit.operators.runs import extract_vertices
from ambit.plans.locations import location_sets_union
from ambit.sources.store import Store, with_gid
from ambit.sources.tables import IN_RANGE, read_sensors


def store_buffers(
    locations: DataFrame, radii: Sequence[int], metric: Metric, store: Store
) -> DataFrame:
    """Overwrite the `buffers` table. Each row has a `gid`, the location, `buffer_size` and `polygon`."""
    return store.replace(
        "buffers", with_gid(build_buffers(locations, radii, metric).with_polygons())
    )


def _buffer_vertices(buffers: DataFrame, *columns: str) -> DataFrame:
    vertices = extract_vertices(
        buffers.selectExpr(
            f"struct({', '.join(columns)}) AS buffer", "polygon AS parts"
        ),
        "buffer",
    )
    return vertices.filter(f"vertex_no < {BUFFER_SIDES}").selectExpr(
        "buffer.*", "vertex_no", "lon AS vertex_lon", "lat AS vertex_lat"
    )


def planar_buffers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radii: Sequence[int] = RADII,
) -> DataFrame:
    """Store buffers around every sensor, with radii in Web Mercator metres, and return their vertices."""
    buffers = store_buffers(
        read_sensors(spark, data_dir), radii, PLANAR, Store(spark, out_dir)
    )
    return _buffer_vertices(buffers, "sensor_id", "buffer_size")


def geodesic_buffers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radii: Sequence[int] = RADII,
) -> DataFrame:
    """Store buffers for both location sets, with radii in ground metres, and return their vertices."""
    store = Store(spark, out_dir)
    locations = location_sets_union(spark, data_dir, store.root).filter(IN_RANGE)
    return _buffer_vertices(
        store_buffers(locations, radii, GEODESIC, store),
        "sensor_id",
        "lon",
        "lat",
        "buffer_size",
    )


def buffer_overlaps(spark: SparkSession, data_dir: str, radius: int = 500) -> DataFrame:
    """Return sensor pairs whose buffers overlap by at least one square metre and therefore share map context."""
    sensors = read_sensors(spark, data_dir)
    sensors_a, sensors_b = (
        sensors.selectExpr(
            f"sensor_id AS sensor_{side}",
            f"{mercator.x('lon')} AS {side}x",
            f"{mercator.y('lat')} AS {side}y",
        )
        for side in "ab"
    )
    search_box = [f"b{axis} {sign} {2 * radius}" for sign in "-+" for axis in "xy"]
    pairs = box_join(
        repartition_across_cores(sensors_a, "sensor_a"),
        ("ax", "ay"),
        sensors_b,
        search_box,
        Grid(2 * radius, mercator.EXTENT),
    )
    offsets = pairs.selectExpr(
        "sensor_a",
        "sensor_b",
        f"(bx - ax) / {radius} AS dx",
        f"(by - ay) / {radius} AS dy",
    )
    nearby_pairs = offsets.filter(
        f"sensor_a < sensor_b AND {plane.length('dx', 'dy')} < 2"
    )
    return with_overlap_fraction(
        nearby_pairs, at_least=1 / buffer_area(radius)
    ).selectExpr(
        "sensor_a",
        "sensor_b",
        f"share * {double(buffer_area(radius))} AS overlap_area",
        "share AS overlap_share",
    )
