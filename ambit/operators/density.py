"""Density-based clustering and spatial thinning of sensors.

Both use grid cells small enough that all sensors in a cell are within the radius of each other. A dense
area then reduces to a few cells, which avoids an all-pairs comparison of its sensors.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ambit.functions import sphere
from ambit.functions.sql import aggregate, cells_around, derive_columns, double
from ambit.kernels.spacing import surely_kept
from ambit.operators.components import with_component_aggregates
from ambit.operators.joins import balanced_join
from ambit.operators.neighbours import (
    AS_CENTRE,
    DISTANCE_TO_CENTRE,
    FROM_CENTRE,
    summarize_cells,
    pairs_within,
)
from ambit.operators.positions import POSITION, left_join_to_locations
from ambit.sources.scratch import materialize, release
from ambit.sources.tables import SCHEMAS, union_all

_RADII_PER_TILE = 64
_MAX_CANDIDATES_PER_CELL = 16


def cluster_by_density(
    sensors: DataFrame, radius: float, min_sensors: int
) -> DataFrame:
    """Run DBSCAN (Ester et al. 1996) to get each sensor's `sensor_role` and `cluster_id` (its cluster's lowest core id)."""
    positions = aggregate(
        sensors, POSITION, n_sensors="count(*)", first_id="min(sensor_id)"
    )
    positions = derive_columns(positions, cell=sphere.proximity_cell(*POSITION, radius))
    cells = aggregate(
        positions,
        ["cell"],
        node="min(first_id)",
        dense=f"sum(n_sensors) >= {min_sensors}",
    )
    points = materialize(balanced_join(positions, cells, ["cell"]).drop("cell"))

    # Every point in a dense cell is a core point. Other cells hold few points, so their neighbour search is cheap.
    sparse_points = points.filter("NOT dense").selectExpr(*AS_CENTRE)
    neighbours = pairs_within(
        points.select(*POSITION, "n_sensors"), sparse_points, radius
    )
    with_counts = points.join(
        aggregate(neighbours, FROM_CENTRE, n_near="sum(n_sensors)"),
        list(POSITION),
        "left",
    )
    core_points = materialize(
        with_counts.filter(f"dense OR n_near >= {min_sensors}").select(
            *POSITION, "first_id", "node"
        )
    )

    clustered = with_component_aggregates(
        core_points,
        "node",
        _link_core_cells(core_points, radius),
        cluster_id="min(first_id)",
    )
    clustered = clustered.select(*POSITION, "cluster_id")
    border_candidates = neighbours.join(clustered, list(POSITION)).selectExpr(
        *FROM_CENTRE, "cluster_id", "false AS core"
    )
    roles = aggregate(
        derive_columns(clustered, core="true").unionByName(border_candidates),
        POSITION,
        role="if(bool_or(core), 'core', 'border')",
        cluster_id="min(cluster_id)",
    )
    return left_join_to_locations(roles, sensors).selectExpr(
        "sensor_id", "coalesce(role, 'noise') AS sensor_role", "cluster_id"
    )


def _link_core_cells(core_points: DataFrame, radius: float) -> DataFrame:
    """Return edges between cells that have core sensors within `radius` of each other.

    Most edges are confirmed or ruled out by the distances to one representative per cell. Only the
    candidate points of unresolved cell pairs are compared pairwise.
    """
    edge_key, radius_sql = ("a", "b"), double(radius)
    candidates = pairs_within(
        core_points,
        summarize_cells(core_points, "node AS other"),
        f"{radius_sql} + span",
        2 * radius,
    )
    candidates = materialize(
        derive_columns(
            candidates.filter("node != other"),
            a="least(node, other)",
            b="greatest(node, other)",
        )
    )
    confirmed = (
        candidates.filter(f"distance <= {radius_sql}").select(*edge_key).distinct()
    )
    unresolved = materialize(
        balanced_join(
            candidates.select(*edge_key, "node", *POSITION),
            confirmed,
            edge_key,
            "left_anti",
        )
    )
    point_pairs = balanced_join(
        unresolved.filter("node = a"),
        unresolved.filter("node = b").selectExpr(*edge_key, *AS_CENTRE),
        edge_key,
    )
    return confirmed.unionByName(
        point_pairs.filter(f"{DISTANCE_TO_CENTRE} <= {radius_sql}")
        .select(*edge_key)
        .distinct()
    )


def thin_by_distance(sensors: DataFrame, radius: float) -> DataFrame:
    """Thin sensors greedily in `sensor_id` order, dropping each one within `radius` of an already selected sensor.

    Each iteration selects the sensors that can be resolved within a tile, then removes all sensors near
    them. A chain of dependent sensors is resolved one whole tile per iteration.
    """
    remaining = sensors.select("*")
    selected = [sensors.limit(0)]
    while not remaining.isEmpty():
        selected.append(materialize(_select_survivors_per_tile(remaining, radius)))
        resolved = pairs_within(remaining, selected[-1].selectExpr(*AS_CENTRE), radius)
        to_release = remaining
        remaining = materialize(remaining.join(resolved, "sensor_id", "left_anti"))
        release(to_release)
    return union_all(selected)


def _select_survivors_per_tile(remaining: DataFrame, radius: float) -> DataFrame:
    """Return the sensors guaranteed to be kept, based on the lowest few ids of each cell in and around their tile.

    The per-cell limit bounds the rows in a tile. Ids beyond the limit are deferred to a later iteration.
    """
    tile_width = _RADII_PER_TILE * radius
    axes = sphere.cartesian(*POSITION)
    cell = sphere.proximity_cell(*POSITION, radius)
    ranked = derive_columns(
        remaining, place=f"row_number() OVER (PARTITION BY {cell} ORDER BY sensor_id)"
    )
    candidates = derive_columns(
        ranked.filter(f"place <= {_MAX_CANDIDATES_PER_CELL}"),
        **axes,
        hides_more=f"place = {_MAX_CANDIDATES_PER_CELL}",
    )
    for axis in axes:
        candidates = candidates.selectExpr(
            "*",
            f"explode({cells_around(axis, 2.01 * radius, tile_width)}) AS tile_{axis}",
        )
    in_own_tile = " AND ".join(
        f"tile_{axis} = floor({axis} / {double(tile_width)})" for axis in axes
    )
    tiles = derive_columns(candidates, at_home=in_own_tile).groupBy(
        *(f"tile_{axis}" for axis in axes)
    )
    thin_tile = partial(surely_kept, radius=radius, sphere_radius=sphere.MEAN_RADIUS)
    return tiles.applyInArrow(
        lambda table: thin_tile(table), SCHEMAS["sensor_locations"]
    )
