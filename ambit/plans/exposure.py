"""Estimate PM2.5 at unmonitored locations: daily exposure at homes, and kriging interpolation on the grid."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ambit.functions import geometry, sphere, time
from ambit.functions.sql import aggregate, double
from ambit.kernels.kriging import krige, semivariance
from ambit.operators.joins import balanced_join, cross_join
from ambit.operators.nearest import SITE, as_sites, nearest_sensors_to
from ambit.operators.neighbours import closest_sensors
from ambit.operators.positions import expand_to_locations, distinct_positions
from ambit.plans.air_quality import MIN_HOURS_PER_DAY, compute_variogram
from ambit.plans.features import select_shapes
from ambit.plans.readings import readings_load, sensor_levels
from ambit.session import run_concurrently
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import read_grid, read_sensors

RESIDENTIAL_BUILDING_TYPES = ("house", "residential", "apartments", "detached")
EXPOSURE_TABLE = "home_exposure"

# Parameter grid for the variogram model search, in order of preference.
RANGES_M = range(100, 3001, 100)
SPATIAL_SHARES = [tenths / 10 for tenths in range(1, 10)]


def read_home_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `ogc_fid` and Web Mercator centroid (`x`, `y`) of each residential building."""
    buildings = select_shapes(
        spark,
        data_dir,
        "polygon",
        f"building IN {RESIDENTIAL_BUILDING_TYPES}",
        "ogc_fid",
    )
    return materialize(geometry.with_centroid(buildings).select("ogc_fid", *SITE))


def store_exposure(
    store: Store,
    sensors: DataFrame,
    homes: DataFrame,
    days: Iterable[date | str] | None = None,
) -> DataFrame:
    """Recompute `home_exposure` from the stored `readings` for `days` (default: all) and return the full table.

    Each home is assigned the daily mean of the nearest sensor with at least `MIN_HOURS_PER_DAY` hours of data.
    """
    days = None if days is None else list(days)
    sensor_day_key = ["sensor_id", "observed_day"]
    hourly = aggregate(
        store.read("readings", days),
        [*sensor_day_key, time.epoch_hour("observed_at")],
        pm25="avg(pm25)",
    )
    daily = aggregate(
        hourly, sensor_day_key, pm25="avg(pm25)", n_hours="count(*)"
    ).filter(f"n_hours >= {MIN_HOURS_PER_DAY}")
    reporting_sensors = materialize(
        daily.drop("n_hours").join(as_sites(sensors), "sensor_id")
    )

    site_days = cross_join(
        homes.select(*SITE).distinct(),
        reporting_sensors.select("observed_day").distinct(),
    )
    matched_homes = balanced_join(
        nearest_sensors_to(site_days, reporting_sensors, ["observed_day"]),
        homes,
        SITE,
        costly_left=True,
    )
    exposure = matched_homes.select(
        "ogc_fid", "observed_day", "sensor_id", "distance", "pm25"
    )
    if days is None:
        return store.replace(
            EXPOSURE_TABLE, exposure.hint("rebalance", "observed_day"), "observed_day"
        )
    store.replace_partitions(EXPOSURE_TABLE, exposure, "observed_day", days)
    return store.read(EXPOSURE_TABLE)


def home_daily_exposure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Iterable[date | str] | None = None,
) -> DataFrame:
    """Assign each home the daily PM2.5 of the nearest sensor with sufficient coverage on that day.

    Readings are loaded into the store first, unless `days` is given and the `readings` table already exists.
    """
    store = Store(spark, out_dir)
    if days is None or not store.has("readings"):
        readings_load(spark, data_dir, store.root)
    return store_exposure(
        store, read_sensors(spark, data_dir), read_home_centroids(spark, data_dir), days
    )


def fit_variogram(levels: DataFrame) -> tuple[float, int, float]:
    """Return the variance of the levels, and the range and spatial share of the best-fitting variogram model."""
    variance = levels.selectExpr("coalesce(var_pop(level), 0D)").first()[0]
    bins = compute_variogram(levels).toArrow().sort_by("bin_start")
    n_pairs, distance, observed = (
        bins[name].to_numpy() for name in ("n_pairs", "mean_distance", "semivariance")
    )
    models = list(product(RANGES_M, SPATIAL_SHARES))
    errors = np.array(
        [
            n_pairs @ (variance * semivariance(distance, *model) - observed) ** 2
            for model in models
        ]
    )
    return variance, *models[np.argmax(errors <= errors.min() * (1 + 1e-12) + 1e-24)]


def pm25_kriging_grid(
    spark: SparkSession, data_dir: str, n_neighbours: int = 16
) -> DataFrame:
    """Estimate long-term PM2.5 at each grid point by ordinary kriging, with the kriging variance as its uncertainty."""
    levels = sensor_levels(spark, data_dir)
    grid = read_grid(spark, data_dir)
    (variance, range_m, spatial_share), neighbours = run_concurrently(
        spark,
        lambda: fit_variogram(levels),
        lambda: closest_sensors(distinct_positions(grid), levels, n_neighbours),
    )
    earth_radius = sphere.MEAN_RADIUS
    kriging_udf = arrow_udf(
        lambda neighbour_lists: krige(
            neighbour_lists, range_m, spatial_share, earth_radius
        ),
        "estimate double, variance_share double",
    )
    return expand_to_locations(
        neighbours.select("lon", "lat", kriging_udf("closest").alias("kriged")), grid
    ).selectExpr(
        "grid_id",
        "kriged.estimate AS pm25",
        f"{double(variance)} * kriged.variance_share AS kriging_variance",
        f"{range_m} AS range_m",
        f"{double(spatial_share)} AS spatial_share",
    )
