"""Hourly sums over nearby sensors, weighted by inverse great-circle distance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ambit.functions import sphere
from ambit.functions.sql import aggregate, derive_columns, double
from ambit.kernels.interpolation import sum_column_names, sums_by_block
from ambit.operators.joins import repartition_by_key
from ambit.operators.neighbours import CENTRE, pairs_within
from ambit.operators.positions import POSITION
from ambit.operators.series import HOURS_PER_WEEK, weekly_series
from ambit.operators.site_blocks import BLOCK_COLUMN, with_site_blocks
from ambit.sources.scratch import materialize
from ambit.sources.tables import union_all

TARGETS_PER_BLOCK = 2048
_RADII_PER_TILE = 4


def compute_idw_sums(
    targets: DataFrame, hourly_means: DataFrame, radius: float, powers: Sequence[int]
) -> DataFrame:
    """Compute arrays of hourly IDW sums per target (`lon`, `lat`) for its `week`, or all weeks if that column is absent.

    `n_sensors` counts the means within `radius`. `n_here` and `total_here` are the count and sum of those at
    the target's exact position; all others contribute to `weight_<power>` and `total_<power>`. A week with no
    nearby data may have no row.

    Each position's series is shuffled once per nearby block of targets. Position pairs exist only as
    small matrices within a task, so neither the shuffle nor a task's memory holds a row per pair.
    """
    join_keys = ["week"] if "week" in targets.columns else []
    tile_width = math.degrees(_RADII_PER_TILE * max(radius, 1) / sphere.MEAN_RADIUS)
    blocks = with_site_blocks(
        targets, POSITION, tile_width, TARGETS_PER_BLOCK, join_keys
    )
    series = weekly_series(
        hourly_means, POSITION, counts="int(count(*))", totals="sum(pm25)"
    )
    series = materialize(series.withColumnRenamed("slot", "slots"))
    search_radius = f"{double(radius)} + span"
    nearby_series = pairs_within(
        series,
        _bounding_circles(blocks, join_keys),
        search_radius,
        _RADII_PER_TILE * max(radius, 1),
        join_keys,
    )
    sources = nearby_series.selectExpr(
        BLOCK_COLUMN,
        *POSITION,
        "week",
        "slots",
        "counts",
        "totals",
        "true AS is_source",
    )
    combined = union_all([derive_columns(blocks, is_source="false"), sources])

    target_schema = targets.drop("week").schema.toNullable()
    sum_fields = (
        StructField(name, ArrayType(DoubleType())) for name in sum_column_names(powers)
    )
    compute_sums = partial(
        sums_by_block,
        kept=target_schema.names,
        radius=radius,
        powers=powers,
        n_slots=HOURS_PER_WEEK,
    )
    sorted_df = repartition_by_key(
        combined, nearby_series.count() * HOURS_PER_WEEK, BLOCK_COLUMN
    ).sortWithinPartitions(BLOCK_COLUMN, "is_source", "week")
    return sorted_df.mapInArrow(
        compute_sums, StructType([*target_schema, series.schema["week"], *sum_fields])
    )


def _bounding_circles(blocks: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the centre and radius (`span`) of a circle enclosing all targets in each block."""
    bounds = {
        f"{agg}_{axis}": f"{agg}({axis})"
        for agg, axis in product(("min", "max"), POSITION)
    }
    midpoints = {
        centre: f"(min_{axis} + max_{axis}) / 2"
        for centre, axis in zip(CENTRE, POSITION)
    }
    corners = product(("min_lon", "max_lon"), ("min_lat", "max_lat"))
    radius_expr = f"greatest({', '.join(sphere.distance(*CENTRE, *corner) for corner in corners)}) + 0.001D AS span"
    boxes = derive_columns(
        aggregate(blocks, [BLOCK_COLUMN, *on], **bounds), **midpoints
    )
    return materialize(boxes.selectExpr(BLOCK_COLUMN, *on, *CENTRE, radius_expr))
