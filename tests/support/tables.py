"""Helpers that build small tables for unit tests of operators and rules."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ambit.functions import geometry
from ambit.sources.scratch import materialize
from ambit.sources.tables import SCHEMAS, create_small_df
from tests.support import shapes


def create_shapes_df(spark, geometries):
    """Create a DataFrame of decoded shapes from (kind, parts) pairs, using the list index as `ogc_fid`."""
    rows = [
        (kind, fid, shapes.to_wkb(kind, parts))
        for fid, (kind, parts) in enumerate(geometries)
    ]
    raw_df = create_small_df(
        spark, rows, "geom_type string, ogc_fid bigint, wkb_geometry binary"
    )
    return materialize(geometry.select_valid_shapes(raw_df, "ogc_fid"))


def write_tables(data_dir, **tables):
    """Write the given tables (lists of dicts) to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
