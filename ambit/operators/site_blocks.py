"""Group neighbouring sites into small blocks, so nearby data is shuffled once per block instead of once per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions.sql import derive_columns, double
from ambit.sources.scratch import materialize

BLOCK_COLUMN = "site_block"
GROUP_COLUMN = "site_group"


def with_site_blocks(
    sites: DataFrame,
    axes: Sequence[str],
    tile_width: float,
    block_size: int,
    partition_cols: Sequence[str] = (),
    group_size: int | None = None,
) -> DataFrame:
    """Add a `site_block` ID to each site and materialize the result.

    A block holds at most `block_size` sites with the same tile and `partition_cols` values. Dense tiles
    are split by sort-tile-recursive (STR) packing, so their blocks are compact and do not overlap.
    If `group_size` is set, each block is subdivided the same way to produce `site_group`.
    """
    tile_key = ", ".join(
        [*partition_cols, *(f"floor({axis} / {double(tile_width)})" for axis in axes)]
    )
    blocks = _subdivide_area(
        derive_columns(sites, site_tile=f"xxhash64({tile_key})"),
        axes,
        "site_tile",
        block_size,
        BLOCK_COLUMN,
    )
    if group_size:
        blocks = _subdivide_area(
            blocks, axes, f"site_tile, {BLOCK_COLUMN}", group_size, GROUP_COLUMN
        )
    return materialize(blocks.drop("site_tile"))


def _subdivide_area(
    sites: DataFrame, axes: Sequence[str], area_key: str, max_size: int, output_col: str
) -> DataFrame:
    x_col, y_col = axes
    sites_per_strip = (
        f"{max_size} * ceil(sqrt(count(*) OVER (PARTITION BY {area_key}) / {max_size}))"
    )
    index_in_area = (
        f"row_number() OVER (PARTITION BY {area_key} ORDER BY {x_col}, {y_col}) - 1"
    )
    index_in_strip = f"row_number() OVER (PARTITION BY {area_key}, site_strip ORDER BY {y_col}, {x_col}) - 1"
    strips = derive_columns(
        sites, site_strip=f"({index_in_area}) div ({sites_per_strip})"
    )
    id_expr = f"xxhash64({area_key}, site_strip, ({index_in_strip}) div {max_size}) AS {output_col}"
    return strips.selectExpr("* EXCEPT (site_strip)", id_expr)
