"""Bounding-box overlap join, on which all other spatial joins are built.

Boxes are assigned to grid cells, which turns the overlap test into an equi-join. The grid has
several levels on each axis. A box is indexed at the finest levels where it spans few cells and replicated
to coarser levels to match larger boxes, so replication is bounded even for a continent-sized box.
A box that is much wider than it is tall uses wide, flat cells and is compared only with rows at its latitude.
Pairs are deduplicated by keeping each only in the cell that contains the south-west corner of its overlap.

A box is four SQL expressions (xmin, ymin, xmax, ymax), or two for a point; none may be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, product

from pyspark.sql import DataFrame

from ambit.functions import plane
from ambit.functions.sql import aggregate, clamp, derive_columns, double, double_array
from ambit.operators.joins import balanced_join, row_bytes_sql

_MAX_CELLS_ACROSS = 2**27
_CELL_COLUMN_BYTES = 48

# The (x, y) grid levels of a box or cell. The y level never exceeds the x level.
type Levels = tuple[int, int]


@dataclass(frozen=True)
class Grid:
    """Multi-level grid whose cells grow from `cell_size` by `ratio` per level. Coordinates are clamped to +-`extent`.

    Wide cells at y level 0 have their height divided by `flattening`, which helps when both sides have flat boxes.
    """

    cell_size: float
    extent: float = 360.0
    ratio: int = 16
    flattening: int = 1

    @cached_property
    def cell_sizes(self) -> list[float]:
        min_size = max(self.cell_size, 2 * self.extent / _MAX_CELLS_ACROSS)
        n_levels = max(1, math.ceil(math.log(2 * self.extent / min_size, self.ratio)))
        return [min_size * self.ratio**level for level in range(n_levels)]

    @property
    def levels(self) -> list[Levels]:
        return [
            (x_level, y_level)
            for x_level in range(len(self.cell_sizes))
            for y_level in range(x_level + 1)
        ]

    def cell(self, levels: Levels) -> tuple[float, float]:
        x_level, y_level = levels
        return self.cell_sizes[x_level], self.cell_sizes[y_level] / (
            self.flattening if x_level > y_level == 0 else 1
        )


@dataclass(frozen=True)
class _JoinSlot:
    """Levels at which a pair is joined: per axis, the coarser of the two. `guest` is true if the right box's is finer."""

    levels: Levels
    guest: tuple[bool, bool]

    def takes_right(self, box_levels: Levels) -> bool:
        return all(
            box_level < level if promoted else box_level == level
            for box_level, level, promoted in zip(box_levels, self.levels, self.guest)
        )

    def takes_left(self, box_levels: Levels) -> bool:
        return all(
            box_level == level if promoted else box_level <= level
            for box_level, level, promoted in zip(box_levels, self.levels, self.guest)
        )


class BoxGridIndex:
    """Grid index over the smaller side of a box join. Its statistics are computed once and reused across joins.

    If it is small enough to broadcast, the other side of the join is not shuffled.
    """

    def __init__(
        self,
        df: DataFrame,
        box: Sequence[str],
        grid: Grid,
        meets_only_points: bool = False,
    ):
        self._columns, self._grid = df.columns, grid
        promotion_flags = product(
            [False] if meets_only_points else [False, True], repeat=2
        )
        self._slots = [
            _JoinSlot(levels, promoted)
            for promoted in promotion_flags
            for levels in grid.levels
        ]
        ranges = self._cell_ranges(
            df,
            box,
            "right",
            lambda slot_id, box_levels: self._slots[slot_id].takes_right(box_levels),
        )
        n_cells = "(last_column - first_column + 1) * (last_row - first_row + 1)"
        self._in_use = aggregate(
            ranges,
            ["slot"],
            n_bytes=f"sum({n_cells} * ({row_bytes_sql(df)} + {_CELL_COLUMN_BYTES}))",
            west="min(right_west)",
            south="min(right_south)",
            east="max(right_east)",
            north="max(right_north)",
        ).collect()
        self._cells = _cells(ranges, df.columns, "right")

    def in_region(self, box: Sequence[str]) -> str:
        """Return a predicate for overlap with the index's total bounds, a cheap prefilter for Parquet pushdown."""
        bound_aggs = {"west": min, "south": min, "east": max, "north": max}
        total_bounds = [
            double(agg((row[side] for row in self._in_use), default=0))
            for side, agg in bound_aggs.items()
        ]
        return plane.boxes_intersect(box, total_bounds)

    def candidates(
        self, left: DataFrame, box: Sequence[str], on: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per candidate pair and shared cell. The row count determines the cost of the join."""
        active_slots = {row.slot for row in self._in_use}
        ranges = self._cell_ranges(
            left,
            box,
            "left",
            lambda slot_id, box_levels: slot_id in active_slots
            and self._slots[slot_id].takes_left(box_levels),
        )
        cells = _cells(ranges, left.columns, "left")
        n_bytes = sum(row.n_bytes for row in self._in_use)
        return balanced_join(
            cells, self._cells, ["grid_cell", *on], right_bytes=n_bytes
        )

    def join(
        self, left: DataFrame, box: Sequence[str], on: Sequence[str] = ()
    ) -> DataFrame:
        """Join rows whose boxes overlap or touch and whose `on` keys match, returning all columns of both sides."""
        overlap = plane.boxes_intersect(_box_columns("left"), _box_columns("right"))
        pairs = self.candidates(left, box, on).filter(
            f"(left_border | right_border) = 3 AND {overlap}"
        )
        return pairs.selectExpr(
            *left.columns, *(name for name in self._columns if name not in on)
        )

    def _cell_ranges(
        self,
        df: DataFrame,
        box: Sequence[str],
        side: str,
        slot_filter: Callable[[int, Levels], bool],
    ) -> DataFrame:
        """Return one row per box and matching `slot`, with the range of cells the box covers in that slot."""
        grid, names = self._grid, _box_columns(side)
        west, south, east, north = names
        limits = double(-grid.extent), double(grid.extent)

        def level_sql(length: str) -> str:
            return " + ".join(
                [
                    "0",
                    *(
                        f"int({length} > {double(size)})"
                        for size in grid.cell_sizes[1:]
                    ),
                ]
            )

        def slot_ids_sql(box_levels: Levels) -> str:
            slot_ids = (
                str(slot_id)
                for slot_id in range(len(self._slots))
                if slot_filter(slot_id, box_levels)
            )
            return f"CAST(array({', '.join(slot_ids)}) AS array<int>)"

        exprs = {name: clamp(value, *limits) for name, value in zip(names, cycle(box))}
        slots = slot_ids_sql((0, 0))
        if len(box) == 4:
            exprs["y_level"] = level_sql(f"{north} - {south}")
            exprs["x_level"] = level_sql(
                f"greatest({east} - {west}, {north} - {south})"
            )
            slots = f"array({', '.join(map(slot_ids_sql, grid.levels))})[shiftright(x_level * (x_level + 1), 1) + y_level]"
        inverse_sizes = [
            double_array(1 / grid.cell(slot.levels)[axis] for slot in self._slots)
            for axis in (0, 1)
        ]
        bounds = zip(
            ("first_column", "first_row", "last_column", "last_row"),
            names,
            cycle(("per_column", "per_row")),
        )
        return derive_columns(
            derive_columns(df, **exprs).selectExpr("*", f"explode({slots}) AS slot"),
            per_column=f"{inverse_sizes[0]}[slot]",
            per_row=f"{inverse_sizes[1]}[slot]",
            **{bound: f"floor({name} * {scale})" for bound, name, scale in bounds},
        )


def box_join(
    left: DataFrame,
    left_box: Sequence[str],
    right: DataFrame,
    right_box: Sequence[str],
    grid: Grid,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join two DataFrames on bounding-box overlap; `right` should be the smaller one."""
    return BoxGridIndex(
        right, right_box, grid, meets_only_points=len(left_box) == 2
    ).join(left, left_box, on)


def _box_columns(side: str) -> list[str]:
    return [f"{side}_{name}" for name in ("west", "south", "east", "north")]


def _cells(ranges: DataFrame, columns: list[str], side: str) -> DataFrame:
    """Explode ranges into one row per box and cell. The `border` bitmask flags the box's first column and first row."""
    return (
        ranges.selectExpr(
            "*",
            "posexplode(sequence(first_column, last_column, 1L)) AS (across, grid_column)",
        )
        .selectExpr(
            "*", "posexplode(sequence(first_row, last_row, 1L)) AS (up, grid_row)"
        )
        .selectExpr(
            *columns,
            *_box_columns(side),
            "xxhash64(slot, grid_column, grid_row) AS grid_cell",
            f"if(across = 0, 1, 0) | if(up = 0, 2, 0) AS {side}_border",
        )
    )
