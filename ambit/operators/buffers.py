"""Buffers around locations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ambit.functions import plane
from ambit.functions.geometry import make_ring
from ambit.functions.mercator import RADIUS_METRES
from ambit.functions.metrics import PLANAR, SIDE_ANGLE, Metric
from ambit.functions.sql import (
    aggregate,
    derive_columns,
    double,
    filter_without_pushdown,
    z_order,
)
from ambit.operators.box_join import Grid, BoxGridIndex
from ambit.operators.clipping import MAX_RADIUS, TOLERANCE_METRES
from ambit.operators.positions import POSITION, distinct_positions
from ambit.operators.site_blocks import BLOCK_COLUMN, GROUP_COLUMN, with_site_blocks
from ambit.sources.scratch import materialize

RADII = (100, 500, 1000)

# A shape is shuffled once for each block near it, and there compared only with the sites of the groups near it.
SITES_PER_BLOCK = 512
SITES_PER_GROUP = 24
# Few enough for a task to group all the edges that they cut in memory.
BUFFERS_PER_TASK = 2000

_METRES_PER_DEGREE = math.radians(RADIUS_METRES)
_RADII_PER_TILE = 16
_MIN_TILE_METRES = 4000
_STEPS_PER_TILE = 4096
_BOUNDS_COLUMNS = ("reach_west", "reach_south", "reach_east", "reach_north")
_BOUNDS_AGGREGATES = {
    name: f"{pick}({name})"
    for name, pick in zip(_BOUNDS_COLUMNS, ("min", "min", "max", "max"))
}


@dataclass(frozen=True)
class Buffers:
    """Buffers of ascending `radii` around `sites`, which have `lon`, `lat` and any columns that tell them apart."""

    sites: DataFrame
    radii: Sequence[int]
    metric: Metric

    @cached_property
    def rows(self) -> DataFrame:
        """One row per site and `buffer_size`."""
        return derive_columns(
            self.sites, buffer_size=f"explode(array({', '.join(map(str, self.radii))}))"
        )

    def with_polygons(self) -> DataFrame:
        """The rows with the buffer as a geometry, `polygon`."""
        framed = derive_columns(
            self.rows, datum=self.metric.datum, lon_radius=self.metric.lon_radius
        )
        return framed.selectExpr(
            *self.rows.columns,
            f"array(array({make_ring(*self.metric.outline())})) AS polygon",
        )

    def join(
        self,
        others: DataFrame,
        box: Sequence[str],
        condition: str = "true",
        by_place: bool = False,
    ) -> DataFrame:
        """Pairs of a framed buffer and a row of `others` whose bounding boxes overlap, and that meet `condition`.

        The join runs once per site, at the largest radius; only then do the radii that reach the box get a row.
        Rows of `others` are shuffled to the blocks of sites that they come near, so the pairs are
        partitioned by `site_block`: any grouping whose key includes it needs no further shuffle.
        With `by_place`, neighbours among `others` follow each other. They meet nearly the same buffers,
        so their pairs compress well without being sorted themselves.
        """
        box = [*box, *box][:4]
        n_buffers = self._n_sites * len(self.radii)
        n_tasks = max(
            others.sparkSession.sparkContext.defaultParallelism,
            n_buffers // BUFFERS_PER_TASK,
        )
        near = self.gridded.join(others, box).repartition(n_tasks, BLOCK_COLUMN)
        if by_place:
            near = near.sortWithinPartitions(
                BLOCK_COLUMN,
                expr(z_order(*box[:2], self._tile_width / _STEPS_PER_TILE)),
            )
            # Catalyst would drop a sort right below a join, so it is pinned here.
            near = filter_without_pushdown(
                near, "true", *others.columns, beside=[BLOCK_COLUMN]
            )
        sites = self._framed(self._blocked.repartition(n_tasks, BLOCK_COLUMN))
        members = f"collect_list(struct({', '.join(sites.drop(BLOCK_COLUMN, GROUP_COLUMN).columns)}))"
        groups = aggregate(
            sites,
            [BLOCK_COLUMN, GROUP_COLUMN],
            **_BOUNDS_AGGREGATES,
            group_sites=members,
        ).drop(GROUP_COLUMN)
        in_reach = plane.boxes_intersect(_BOUNDS_COLUMNS, box)
        pairs = (
            near.join(groups.hint("shuffle_hash"), BLOCK_COLUMN)
            .filter(in_reach)
            .drop(*_BOUNDS_COLUMNS)
        )
        pairs = (
            pairs.selectExpr("* EXCEPT (group_sites)", "inline(group_sites)")
            .filter(in_reach)
            .drop(*_BOUNDS_COLUMNS)
        )
        pairs = pairs.selectExpr("* EXCEPT (frames)", "inline(frames)")
        return pairs.filter(
            f"{plane.boxes_intersect(_padded_bbox(), box)} AND ({condition})"
        )

    def prepared(self) -> Buffers:
        """Form the blocks now, so that they outlive the `scratch_scope` in which they are first joined."""
        _ = self.gridded
        return self

    @cached_property
    def gridded(self) -> BoxGridIndex:
        """The boxes around the blocks of sites, entered in a grid. The first use runs small jobs that form them."""
        boxes = materialize(
            aggregate(self._framed(self._blocked), [BLOCK_COLUMN], **_BOUNDS_AGGREGATES)
        )
        names = [f"block_{name}" for name in _BOUNDS_COLUMNS]
        return BoxGridIndex(
            boxes.toDF(BLOCK_COLUMN, *names), names, Grid(self._tile_width)
        )

    @property
    def _tile_width(self) -> float:
        return (
            max(_RADII_PER_TILE * self.radii[-1], _MIN_TILE_METRES) / _METRES_PER_DEGREE
        )

    @cached_property
    def _blocked(self) -> DataFrame:
        return with_site_blocks(
            self.sites,
            POSITION,
            self._tile_width,
            SITES_PER_BLOCK,
            group_size=SITES_PER_GROUP,
        )

    @cached_property
    def _n_sites(self) -> int:
        return self._blocked.count()

    def _framed(self, sites: DataFrame) -> DataFrame:
        """Add `frames`, one for each radius, and the box that the widest buffer reaches.

        A buffer's frame holds the numbers that the vertex and clipping formulas use: `per_lon` and
        `per_lat` turn degrees into radii, and `slack` is the rounding that a side test forgives.
        """
        across = self.metric.lon_radius
        up = f"(({self.metric.lat_at('buffer_size')} - {self.metric.lat_at('(-buffer_size)')}) / 2)"
        frame = f"""struct(buffer_size AS buffer_size, {across} AS lon_radius, {up} AS lat_radius,
                           1 / {across} AS per_lon, 1 / {up} AS per_lat,
                           {double(TOLERANCE_METRES * SIDE_ANGLE)} * {across} * {up} / buffer_size AS slack)"""
        frames = f"transform(array({', '.join(map(str, self.radii))}), buffer_size -> {frame})"
        framed = derive_columns(
            derive_columns(sites, datum=self.metric.datum), frames=frames
        )
        return derive_columns(
            framed,
            **dict(
                zip(_BOUNDS_COLUMNS, _padded_bbox(f"frames[{len(self.radii) - 1}]."))
            ),
        )


def _padded_bbox(frame: str = "") -> list[str]:
    return [
        f"{axis} {sign} 1.01D * {frame}{axis}_radius"
        for sign in "-+"
        for axis in ("lon", "lat")
    ]


def build_buffers(
    locations: DataFrame, radii: Sequence[int] = RADII, metric: Metric = PLANAR
) -> Buffers:
    """One buffer per row of `locations` and radius in metres."""
    if not radii or any(
        radius != int(radius) or not 0 < radius <= MAX_RADIUS for radius in radii
    ):
        raise ValueError(
            f"radii must be whole metres from 1 to {MAX_RADIUS}, not {radii!r}"
        )
    return Buffers(locations, sorted({int(radius) for radius in radii}), metric)


def build_position_buffers(
    locations: DataFrame, radii: Sequence[int] = RADII, metric: Metric = PLANAR
) -> Buffers:
    """Buffers around the distinct positions, so that locations sharing one are measured only once."""
    return build_buffers(distinct_positions(locations), radii, metric)
