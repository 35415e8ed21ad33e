"""Sensor network layout: nearest neighbours, density, spatial thinning and placement of new sensors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from ambit.functions import sphere
from ambit.functions.sql import aggregate, derive_columns, double
from ambit.operators.density import cluster_by_density, thin_by_distance
from ambit.operators.neighbours import (
    AS_CENTRE,
    CENTRE,
    nearest_neighbours,
    pairs_within,
)
from ambit.operators.ordering import first_per_key
from ambit.operators.positions import POSITION, expand_to_locations, distinct_positions
from ambit.operators.voronoi import compute_cell_areas
from ambit.plans.features import select_shapes
from ambit.sources.location_csv import write_location_csv
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import read_grid, read_sensors, create_small_df

NEAR_METRES = 500


def nearest_sensors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each sensor's `k` nearest neighbours by great-circle distance, with no distance limit."""
    return nearest_neighbours(read_sensors(spark, data_dir), k)


def sensor_service_areas(
    spark: SparkSession, data_dir: str, radius: int = 1000
) -> DataFrame:
    """Compute the area of each sensor's Voronoi cell clipped to its buffer, for use as a declustering weight."""
    sensors = read_sensors(spark, data_dir)
    colocated_counts = aggregate(sensors, POSITION, n_sharing="count(*)")
    cells = compute_cell_areas(distinct_positions(sensors), radius).join(
        colocated_counts, list(POSITION)
    )
    return expand_to_locations(cells, sensors).selectExpr(
        "sensor_id", "n_sharing", "area / n_sharing AS service_area"
    )


def sensor_density_clusters(
    spark: SparkSession, data_dir: str, radius: int = NEAR_METRES, min_sensors: int = 4
) -> DataFrame:
    """Cluster sensors by density and classify each as a core, border or isolated sensor."""
    return cluster_by_density(read_sensors(spark, data_dir), radius, min_sensors)


def sensor_thinning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius: int = NEAR_METRES,
) -> DataFrame:
    """Select an evenly spaced subset of sensors, preferring lower ids, and write it to `kept_sensors` as location CSV."""
    sensors = read_sensors(spark, data_dir)
    retained = thin_by_distance(sensors, radius)
    write_location_csv(retained, Store(spark, out_dir).next_version("kept_sensors"))
    nearby_pairs = pairs_within(
        distinct_positions(sensors),
        retained.selectExpr("sensor_id", *AS_CENTRE),
        radius,
    )
    return expand_to_locations(
        aggregate(nearby_pairs, POSITION, represented_by="min(sensor_id)"), sensors
    ).selectExpr("sensor_id", "represented_by = sensor_id AS kept", "represented_by")


def sensor_placement(
    spark: SparkSession, data_dir: str, n_picks: int = 10, radius: int = NEAR_METRES
) -> DataFrame:
    """Greedily select grid points for new sensors, each maximizing the number of newly covered buildings.

    Coverage pairs of grid points and buildings are computed once. Each iteration then runs a single
    aggregation and collects only the top rows to the driver.
    """
    buildings = select_shapes(spark, data_dir, "polygon", "building IS NOT NULL")
    sites = aggregate(
        buildings,
        ["(xmin + xmax) / 2 AS lon", "(ymin + ymax) / 2 AS lat"],
        n_buildings="count(*)",
    )
    uncovered = _filter_uncovered_sites(
        sites, distinct_positions(read_sensors(spark, data_dir)), radius
    )
    candidates = aggregate(
        read_grid(spark, data_dir), AS_CENTRE, grid_id="min(grid_id)"
    )
    coverage = materialize(pairs_within(uncovered, candidates, radius).drop("distance"))

    placements = []
    n_uncovered = uncovered.selectExpr("sum(n_buildings)").first()[0]
    while len(placements) < n_picks and (
        selected_points := _top_non_overlapping_sites(
            coverage, n_picks - len(placements), radius
        )
    ):
        for point in selected_points:
            n_uncovered -= point.n_gained
            placements.append(
                (len(placements) + 1, point.grid_id, point.n_gained, n_uncovered)
            )
        centres = (
            map(double, (point.centre_lon, point.centre_lat))
            for point in selected_points
        )
        coverage = coverage.filter(
            " AND ".join(
                f"{sphere.distance(*centre, *POSITION)} > {radius}"
                for centre in centres
            )
        )
    return create_small_df(
        spark, placements, "pick_no int, grid_id bigint, n_gained bigint, n_left bigint"
    )


def _top_non_overlapping_sites(reach: DataFrame, limit: int, radius: int) -> list[Row]:
    """Return the top grid points by coverage gain, stopping at the first that could overlap a higher-ranked one."""
    gains = aggregate(reach, ["grid_id", *CENTRE], n_gained="sum(n_buildings)")
    candidates = derive_columns(
        gains, in_space=f"array({', '.join(sphere.cartesian(*CENTRE).values())})"
    )
    selected_points = []
    for candidate in candidates.orderBy(desc("n_gained"), "grid_id").take(limit):
        if any(
            math.dist(candidate.in_space, point.in_space) <= 2.001 * radius
            for point in selected_points
        ):
            break
        selected_points.append(candidate)
    return selected_points


def _filter_uncovered_sites(
    sites: DataFrame, positions: DataFrame, radius: int
) -> DataFrame:
    """Return the sites with no position within `radius`.

    A first pass with one position per small grid cell cheaply eliminates sites in dense areas.
    """
    representatives = first_per_key(
        derive_columns(positions, cell=sphere.proximity_cell(*POSITION, radius)),
        ["cell"],
        "struct(lon, lat)",
    )
    for centres in (representatives, positions):
        covered = distinct_positions(
            pairs_within(sites, centres.selectExpr(*AS_CENTRE), radius)
        )
        sites = materialize(sites.join(covered, list(POSITION), "left_anti"))
    return sites
