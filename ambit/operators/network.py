"""Road network graph operations. Nodes are exact vertex positions; arcs link consecutive vertices in both directions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ambit.functions import mercator
from ambit.functions.sql import aggregate, cells_around, derive_columns, double
from ambit.kernels.graph import SOURCE_BATCH_SIZE, shortest_paths, travelled_totals
from ambit.operators.joins import (
    balanced_join,
    repartition_by_key,
    default_partition_count,
)
from ambit.operators.ordering import with_range_blocks
from ambit.operators.runs import extract_edges
from ambit.settings import get_setting
from ambit.sources.scratch import materialize, release

_STARTS_PER_GROUP = 1024
_LIMITS_PER_TILE = 6
_TOTALS_SCHEMA = "start bigint, buffer_size int, n_nodes bigint, road_length double"
_TILE_COLUMNS = ("tile_x", "tile_y")
_EXPLODE_START_GROUPS = "explode(sequence(0L, n_teams - 1))"
_ARC_COLUMNS = ("lon", "lat", "next_lon", "next_lat")


def extract_arcs(roads: DataFrame) -> DataFrame:
    """Return the distinct arcs (`lon`, `lat`) -> (`next_lon`, `next_lat`), each with its Web Mercator `length`."""
    edges = extract_edges(roads.select("geom_type", "parts")).filter(
        "x1 != x2 OR y1 != y2"
    )
    arcs = edges.selectExpr(
        f"stack(2, x1, y1, x2, y2, x2, y2, x1, y1) AS ({', '.join(_ARC_COLUMNS)})"
    ).distinct()
    return derive_columns(arcs, length=mercator.edge_length(*_ARC_COLUMNS))


def compute_network_totals(
    starts: DataFrame, arcs: DataFrame, radii: Sequence[int]
) -> DataFrame:
    """Compute the `n_nodes` and `road_length` reachable from each `start` within network distance `buffer_size`.

    Each edge is traversed from both endpoints using the distance remaining there, capped at its length.

    `starts` has a unique `start` and its node's `lon` and `lat`. Paths stay within the radius of their
    start, so each task takes a batch of starts from one tile plus the arcs in and around that tile, and
    returns only the totals. Tiles with too many arcs for one task are range-partitioned into strips, which
    exchange distances iteratively until convergence.
    """
    radii = sorted(set(radii))
    group_keys = (*_TILE_COLUMNS, "team")
    tiles, tiled_starts, tiled_arcs = _assign_to_tiles(starts, arcs, radii[-1])
    n_arcs, has_oversized_tiles = tiles.selectExpr(
        "sum(if(crowded, 0, n_arcs * n_teams))", "bool_or(crowded)"
    ).first()
    sources = tiled_starts.filter("NOT crowded").selectExpr(
        *group_keys, "bigint(start) AS start", "lon", "lat", "distance"
    )
    replicated_arcs = derive_columns(
        tiled_arcs.filter("NOT crowded"), team=_EXPLODE_START_GROUPS
    ).select(*group_keys, *_ARC_COLUMNS, "length")
    left, right = (
        repartition_by_key(df.toDF(*df.columns), n_arcs or 0, *group_keys).groupBy(
            *group_keys
        )
        for df in (sources, replicated_arcs)
    )
    search = partial(travelled_totals, radii=radii)
    totals = left.cogroup(right).applyInArrow(
        lambda source_table, arc_table: search(source_table, arc_table), _TOTALS_SCHEMA
    )
    if not has_oversized_tiles:
        return totals
    strips = materialize(
        with_range_blocks(tiled_arcs.filter("crowded"), *_TILE_COLUMNS, *_ARC_COLUMNS)
    )
    reachable = _extend_paths_across_strips(
        tiled_starts.filter("crowded").select(sources.columns), strips, radii[-1]
    )
    return totals.unionByName(
        _aggregate_reachable(reachable.drop(*group_keys), arcs, radii)
    )


def _aggregate_reachable(
    reachable: DataFrame, arcs: DataFrame, radii: Sequence[int]
) -> DataFrame:
    """Compute node counts and road lengths from each start's `distance` to its reachable nodes."""
    endpoints = "struct(lon AS x, lat AS y), struct(next_lon AS x, next_lat AS y)"
    edges = aggregate(
        balanced_join(reachable, arcs, ["lon", "lat"]),
        [
            "start",
            f"least({endpoints}) AS one_end",
            f"greatest({endpoints}) AS other_end",
        ],
        length="min(length)",
        near="min(distance)",
        far="if(count(*) = 2, max(distance), double('inf'))",
    )
    keys = ["start", "buffer_size"]
    explode_radii = f"explode(array({', '.join(map(str, radii))}))"
    traversed_length = "least(length, greatest(buffer_size - near, 0D) + greatest(buffer_size - far, 0D))"
    road_lengths = aggregate(
        derive_columns(edges, buffer_size=explode_radii),
        keys,
        road_length=f"sum({traversed_length})",
    )
    node_counts = aggregate(
        derive_columns(reachable, buffer_size=explode_radii),
        keys,
        n_nodes="count_if(distance <= buffer_size)",
    )
    return node_counts.join(road_lengths, keys)


def _assign_to_tiles(
    starts: DataFrame, arcs: DataFrame, limit: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the tiles containing a start, the starts with their tile and batch (`team`), and the arcs within `limit` of each tile."""
    tile_size = _LIMITS_PER_TILE * limit
    x = mercator.x("lon")
    y = mercator.y("lat")
    tiled_starts = derive_columns(
        starts,
        tile_x=f"floor({x} / {double(tile_size)})",
        tile_y=f"floor({y} / {double(tile_size)})",
    )
    tiled_arcs = derive_columns(
        arcs, tile_x=f"explode({cells_around(x, 1.001 * limit, tile_size)})"
    )
    tiled_arcs = derive_columns(
        tiled_arcs, tile_y=f"explode({cells_around(y, 1.001 * limit, tile_size)})"
    )
    tile_counts = aggregate(tiled_starts, _TILE_COLUMNS, n_starts="count(*)").join(
        aggregate(tiled_arcs, _TILE_COLUMNS, n_arcs="count(*)"), list(_TILE_COLUMNS)
    )
    is_oversized = f"n_arcs > {get_setting(arcs.sparkSession, 'rowsInMemory')}"
    n_batches = (
        f"ceil(n_starts / if(crowded, {SOURCE_BATCH_SIZE}, {_STARTS_PER_GROUP}))"
    )
    tiles = materialize(
        derive_columns(tile_counts, crowded=is_oversized, n_teams=n_batches)
    )
    batched_starts = derive_columns(
        balanced_join(tiled_starts, tiles, _TILE_COLUMNS),
        team="pmod(xxhash64(start), n_teams)",
        distance="0D",
    )
    return tiles, batched_starts, balanced_join(tiled_arcs, tiles, _TILE_COLUMNS)


def _extend_shortest_paths(
    distances: DataFrame, arcs: DataFrame, limit: float
) -> DataFrame:
    group_keys = (*_TILE_COLUMNS, "team", "block")
    sources = distances.select(*group_keys, "start", "lon", "lat", "distance")
    arcs = derive_columns(arcs, team=_EXPLODE_START_GROUPS).select(
        *group_keys, *_ARC_COLUMNS, "length"
    )
    # Both sides share lineage, so assign new column ids to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns)
        .repartition(default_partition_count(df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        for df in (sources, arcs)
    )
    search = partial(shortest_paths, limit=limit)
    return (
        left.cogroup(right)
        .applyInArrow(
            lambda source_table, arc_table: search(source_table, arc_table),
            sources.schema,
        )
        .drop("block")
    )


def _extend_paths_across_strips(
    distances: DataFrame, strips: DataFrame, limit: float
) -> DataFrame:
    blocks = materialize(strips.select(*_TILE_COLUMNS, "block").distinct())
    node_keys = distances.drop("distance").columns
    distances = materialize(derive_columns(distances, improved="true"))
    while not (frontier := distances.filter("improved")).isEmpty():
        candidates = derive_columns(
            _extend_shortest_paths(
                balanced_join(frontier, blocks, _TILE_COLUMNS), strips, limit
            ),
            before="double('inf')",
        )
        combined = distances.selectExpr(
            *node_keys, "distance", "distance AS before"
        ).unionByName(candidates)
        shortest = aggregate(
            combined,
            node_keys,
            distance="min(distance)",
            improved="min(distance) < min(before)",
        )
        previous_distances = distances
        distances = materialize(shortest)
        release(previous_distances)
    return distances.drop("improved")
