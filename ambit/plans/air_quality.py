"""Spatial PM2.5 analysis: neighbour comparisons, district aggregates, interpolation and map context correlation.

Distances are great-circle metres. Co-located sensors are aggregated before pairing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import time
from ambit.functions.sql import aggregate, clamp, derive_columns, double
from ambit.operators.interpolation import compute_idw_sums
from ambit.operators.joins import balanced_join, repartition_across_cores
from ambit.operators.medians import leave_one_out_median, middle_values_by_slot
from ambit.operators.neighbours import AS_CENTRE, pairs_within, sum_within_radius
from ambit.operators.ordering import first_per_key
from ambit.operators.polygons import points_in_polygons
from ambit.operators.positions import POSITION, expand_to_locations, distinct_positions
from ambit.operators.series import HOUR_OF_SLOT, weekly_series
from ambit.plans.context import CONTEXT_FEATURE_KEY, measure_context
from ambit.plans.features import read_districts, map_features
from ambit.plans.readings import hourly_means, located_hourly_means, sensor_levels
from ambit.plans.vectors import MIN_DEVIATION, column_moments
from ambit.session import run_concurrently
from ambit.settings import get_setting
from ambit.sources.scratch import materialize
from ambit.sources.tables import read_grid, read_sensors, union_all

NEIGHBOUR_METRES = 1000
MIN_NEIGHBOURS = 3
MIN_HOURS_PER_DAY = 18
# The z-score beyond which a neighbourhood is significant at the 5% level.
Z_CRITICAL = 1.96

# Neighbourhood fingerprint: three 32-bit position hashes, each summed over the neighbourhood's positions.
_NEIGHBOURHOOD_KEY = ("mark_0", "mark_1", "mark_2")


def sensors_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (`sensor_id`, `district_fid`) for every district that covers a sensor, including on its boundary."""
    sensors = read_sensors(spark, data_dir)
    position_districts = points_in_polygons(
        distinct_positions(sensors), read_districts(spark, data_dir)
    )
    return materialize(
        expand_to_locations(position_districts, sensors).select(
            "sensor_id", "district_fid"
        )
    )


def district_daily_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily PM2.5 per district.

    Sensors with enough hours of data on a day are weighted equally, regardless of reporting frequency.
    """
    sensor_day_key = ["sensor_id", f"{time.epoch_hour_to_date('hour')} AS observed_day"]
    daily = aggregate(
        hourly_means(spark, data_dir),
        sensor_day_key,
        pm25="avg(pm25)",
        n_hours="count(*)",
    )
    return aggregate(
        daily.filter(f"n_hours >= {MIN_HOURS_PER_DAY}").join(
            sensors_in_districts(spark, data_dir), "sensor_id"
        ),
        ["district_fid", "observed_day"],
        n_sensors="count(*)",
        mean_pm25="avg(pm25)",
        max_pm25="max(pm25)",
    )


def neighbour_agreement(
    spark: SparkSession, data_dir: str, radius: int = NEIGHBOUR_METRES
) -> DataFrame:
    """Compare each sensor with the hourly median of its neighbours to detect indoor or miscalibrated devices.

    Clustered sensors share a neighbourhood that includes themselves, so its middle values are computed
    once. Each sensor's leave-one-out median can be derived from those values alone.
    """
    sensors = read_sensors(spark, data_dir)
    means, neighbourhoods = run_concurrently(
        spark,
        partial(located_hourly_means, spark, data_dir),
        partial(_build_neighbourhoods, sensors, radius),
    )
    means = derive_columns(means, day="floor(hour / 24)", slot="int(pmod(hour, 24))")
    middle_values = _hourly_middle_values(means, sensors, neighbourhoods, radius)
    joined = balanced_join(
        balanced_join(means, neighbourhoods, POSITION),
        middle_values,
        [*_NEIGHBOURHOOD_KEY, "day", "slot"],
    )
    avg_neighbour_median = f"avg({leave_one_out_median('pm25')})"
    averages = aggregate(
        joined,
        ["sensor_id"],
        n_hours="count(*)",
        own_mean="avg(pm25)",
        neighbour_mean=avg_neighbour_median,
    )
    return derive_columns(averages, ratio="try_divide(own_mean, neighbour_mean)")


def _build_neighbourhoods(sensors: DataFrame, radius: int) -> DataFrame:
    """Return positions that have enough nearby sensors, with the count `n_near` and the neighbourhood fingerprint."""
    hash_exprs = {
        name: f"shiftright(xxhash64({seed}, lon, lat), 32)"
        for seed, name in enumerate(_NEIGHBOURHOOD_KEY)
    }
    sites = derive_columns(
        aggregate(sensors, POSITION, n_near="count(*)"), **hash_exprs
    )
    return materialize(
        sum_within_radius(sites, radius, ["n_near", *hash_exprs]).filter(
            f"n_near > {MIN_NEIGHBOURS}"
        )
    )


def _hourly_middle_values(
    means: DataFrame, sensors: DataFrame, neighbourhoods: DataFrame, radius: int
) -> DataFrame:
    """Compute the middle values per neighbourhood and hour. Means are shuffled as one array per sensor and day."""
    slot_exprs = ", ".join(f"max(if(slot = {slot}, pm25, NULL))" for slot in range(24))
    daily_series = aggregate(means, ["sensor_id", "day"], series=f"array({slot_exprs})")
    fits_in_memory = (
        f"n_near <= {get_setting(means.sparkSession, 'rowsInMemory') // 24} AS small"
    )
    centres = first_per_key(
        neighbourhoods, _NEIGHBOURHOOD_KEY, "struct(lon, lat)"
    ).selectExpr(*_NEIGHBOURHOOD_KEY, *AS_CENTRE, fits_in_memory)
    members = pairs_within(
        repartition_across_cores(sensors, "sensor_id"), centres, radius
    ).select(*_NEIGHBOURHOOD_KEY, "small", "sensor_id")
    series = balanced_join(members, materialize(daily_series), ["sensor_id"])
    middle_values = union_all(
        middle_values_by_slot(
            series.filter(f"small = {is_small}"), [*_NEIGHBOURHOOD_KEY, "day"], is_small
        )
        for is_small in (
            [True] if centres.filter("NOT small").isEmpty() else [True, False]
        )
    )
    return materialize(middle_values.filter(f"n_values > {MIN_NEIGHBOURS}"))


def pm25_idw_grid(
    spark: SparkSession, data_dir: str, radius: int = NEIGHBOUR_METRES
) -> DataFrame:
    """Interpolate hourly PM2.5 onto the prediction grid using inverse distance weighting (IDW) with power 2.

    This is the baseline and uses no map context.
    """
    grid = read_grid(spark, data_dir)
    sums = compute_idw_sums(
        distinct_positions(grid), located_hourly_means(spark, data_dir), radius, [2]
    )
    hourly = (
        expand_to_locations(sums, grid)
        .selectExpr("*", "posexplode(n_sensors) AS (slot, n)")
        .filter("n > 0")
    )
    return hourly.selectExpr(
        "grid_id",
        f"{time.hour_start(HOUR_OF_SLOT)} AS hour_start",
        "bigint(n) AS n_sensors",
        "(total_2[slot] + total_here[slot]) / (weight_2[slot] + n_here[slot]) AS pm25",
    )


def idw_leave_one_out(
    spark: SparkSession,
    data_dir: str,
    radius: int = NEIGHBOUR_METRES,
    powers: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute daily IDW interpolation errors for each power using leave-one-out cross-validation over sensors."""
    means = located_hourly_means(spark, data_dir)
    observed = weekly_series(
        means, ["sensor_id", *POSITION], pm25="max(pm25)", n_copies="int(count(*))"
    )
    sums = compute_idw_sums(observed.drop("sensor_id"), means, radius, powers)
    hourly = sums.selectExpr(
        "* EXCEPT (slot, pm25, n_copies)", "inline(arrays_zip(slot, pm25, n_copies))"
    )

    def build_error_sql(power: int) -> str:
        """Return SQL for one (power, error) row of `stack`. Other sensors at the same position have weight 1."""
        weighted_sum = f"total_{power}[slot] + (total_here[slot] - pm25)"
        return f"{power}, try_divide({weighted_sum}, weight_{power}[slot] + (n_here[slot] - 1)) - pm25"

    stack_expr = f"stack({len(powers)}, {', '.join(map(build_error_sql, powers))}) AS (idw_power, error)"
    errors = hourly.selectExpr(f"{HOUR_OF_SLOT} AS hour", "n_copies", stack_expr)
    return aggregate(
        errors.filter("error IS NOT NULL"),
        ["idw_power", f"{time.epoch_hour_to_date('hour')} AS observed_day"],
        n_predictions="sum(n_copies)",
        mae="sum(n_copies * abs(error)) / sum(n_copies)",
        rmse="sqrt(sum(n_copies * error * error) / sum(n_copies))",
    )


def pm25_variogram(
    spark: SparkSession, data_dir: str, max_distance: int = 3000, bin_width: int = 250
) -> DataFrame:
    """Compute the empirical variogram of sensor levels, used to choose buffer and interpolation radii."""
    return compute_variogram(sensor_levels(spark, data_dir), max_distance, bin_width)


def compute_variogram(
    levels: DataFrame, max_distance: int = 3000, bin_width: int = 250
) -> DataFrame:
    """Compute the sensor pair count, mean distance and semivariance of `level` per distance bin.

    Sums over all sensor pairs are derived from the count, mean and variance at each position.
    """
    sites = aggregate(
        levels, POSITION, n="count(*)", mean="avg(level)", var="var_pop(level)"
    )
    centres = sites.selectExpr(*(f"{name} AS centre_{name}" for name in sites.columns))
    pairs = pairs_within(
        repartition_across_cores(sites, *POSITION), centres, max_distance
    )
    pairs = derive_columns(
        pairs.filter(
            f"distance < {max_distance} AND (lon < centre_lon OR lon = centre_lon AND lat <= centre_lat)"
        ),
        same="lon = centre_lon AND lat = centre_lat",
        n_pairs="if(same, n * (n - 1) div 2, n * centre_n)",
        squares="n * centre_n * (var + centre_var + pow(mean - centre_mean, 2)) / if(same, 2, 1)",
    )
    return aggregate(
        pairs.filter("n_pairs > 0"),
        [f"int(floor(distance / {bin_width}) * {bin_width}) AS bin_start"],
        n_pairs="sum(n_pairs)",
        mean_distance="sum(n_pairs * distance) / sum(n_pairs)",
        semivariance="sum(squares) / sum(n_pairs) / 2",
    )


def pm25_hotspots(
    spark: SparkSession, data_dir: str, radius: int = NEIGHBOUR_METRES
) -> DataFrame:
    """Detect PM2.5 hot and cold spots using the Getis-Ord statistic of each sensor's neighbourhood."""
    levels = sensor_levels(spark, data_dir)
    n, mean, stddev = _level_moments(levels)
    sites = aggregate(
        levels, POSITION, n_near="count(*)", excess=f"sum(level - {mean})"
    )
    statistic = f"excess / {stddev} * sqrt({n - 1} / (double(n_near) * ({n} - n_near)))"
    threshold = double(Z_CRITICAL)
    scores = derive_columns(
        sum_within_radius(sites, radius, ["n_near", "excess"]),
        z_score=f"if(n_near < {n} AND {stddev} >= 1e-6D, {statistic}, NULL)",
        spot=f"CASE WHEN z_score > {threshold} THEN 'hot' WHEN z_score < -{threshold} THEN 'cold' ELSE 'none' END",
    )
    return expand_to_locations(scores, levels).select(
        "sensor_id", "n_near", "z_score", "spot"
    )


def context_pm25_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each context column and sensor levels.

    Sensors with no row for a column are treated as implicit zeros, so the table stays sparse.
    """
    levels, features = run_concurrently(
        spark,
        partial(sensor_levels, spark, data_dir),
        partial(map_features, spark, data_dir),
    )
    n, mean, stddev = _level_moments(levels)
    column_stats = column_moments(
        measure_context(levels, features),
        n,
        covariance=f"sum(value * (level - {mean})) / {n}",
    )
    has_variance = f"least(deviation, {stddev}) >= {double(MIN_DEVIATION)}"
    correlation = clamp(f"covariance / (deviation * {stddev})", -1, 1)
    return column_stats.selectExpr(
        *CONTEXT_FEATURE_KEY,
        "n_present",
        f"if({has_variance}, {correlation}, NULL) AS correlation",
    )


def _level_moments(levels: DataFrame) -> tuple[int, str, str]:
    """Return the row count, plus the mean and population standard deviation of `level` as SQL literals."""
    n, mean, stddev = levels.selectExpr(
        "count(*)", "avg(level)", "stddev_pop(level)"
    ).first()
    return n, double(mean or 0), double(stddev or 0)
