"""PM2.5 readings: ingestion, hourly resampling and fault detection.

A single faulty sensor can heavily skew the data, so no step collects all of a sensor's readings in one
task. Windows partitioned by sensor run only on pre-aggregated rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import time
from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.joins import (
    balanced_join,
    repartition_with_salt,
    default_partition_count,
)
from ambit.operators.ordering import with_range_blocks
from ambit.session import run_concurrently
from ambit.sources.scratch import materialize
from ambit.sources.store import Store, distinct_partition_values
from ambit.sources.tables import read_checked_table, read_sensors, read_table

READING_COLUMNS = ("sensor_id", "observed_at", "pm25")
# Plausible range in micrograms per cubic metre. Null and NaN values fail this check.
IS_VALID_READING = "pm25 BETWEEN 0 AND 1000"

MAX_GAP_FILL_HOURS = 3
IS_SPIKE = "n_readings = 1 AND pm25 > 35 AND pm25 > 4 * before AND pm25 > 4 * after"
IS_STUCK = f"n_readings >= 6 AND {time.micros_between('started_at', 'ended_at')} >= {4 * time.MICROS_PER_HOUR}"

_TIME_BUCKET_HOURS = 1000


def get_valid_readings(readings: DataFrame, *derived_columns: str) -> DataFrame:
    """Return deduplicated in-range readings, keeping any `derived_columns` computed from them."""
    return (
        readings.filter(IS_VALID_READING)
        .select(*READING_COLUMNS, *derived_columns)
        .distinct()
    )


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `n_readings` and mean `pm25` per `sensor_id` and `hour` (hours since the Unix epoch).

    Readings are shuffled once, with the partition count based on the row count. Only skewed sensors are salted,
    by hour. The rest stay in one partition each, so later per-sensor aggregations shuffle one row per sensor
    rather than one per sensor and task.
    """
    readings = read_table(spark, data_dir, "pm25_readings")
    hour = time.epoch_hour("observed_at")
    salted = repartition_with_salt(readings, readings.count(), "sensor_id", hour)
    valid = derive_columns(get_valid_readings(salted, "piece"), hour=hour)
    return aggregate(
        valid, ["sensor_id", "piece", "hour"], n_readings="count(*)", pm25="avg(pm25)"
    ).drop("piece")


def located_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly means joined with `lon` and `lat` for sensors with valid coordinates."""
    means = hourly_means(spark, data_dir).drop("n_readings")
    return materialize(
        balanced_join(
            means, read_sensors(spark, data_dir), ["sensor_id"], costly_left=True
        )
    )


def sensor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that have valid coordinates and readings, with the average of their hourly means as `level`."""
    levels = aggregate(hourly_means(spark, data_dir), ["sensor_id"], level="avg(pm25)")
    return materialize(read_sensors(spark, data_dir).join(levels, "sensor_id"))


def readings_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid readings to `readings` and invalid ones to `rejected_readings`, partitioned by day.

    Only the partitions for days present in the input are overwritten.
    """
    store = Store(spark, out_dir)
    readings = derive_columns(
        read_checked_table(spark, data_dir, "pm25_readings"),
        observed_day=time.timestamp_to_date("observed_at"),
    )
    valid = aggregate(
        readings.filter(IS_VALID_READING),
        [*READING_COLUMNS, "observed_day"],
        first_received_at="min(received_at)",
        humidity="max(humidity)",
        n_copies="count(*)",
    )
    rejected = derive_columns(
        readings.filter(f"pm25 IS NULL OR NOT ({IS_VALID_READING})"),
        reason="CASE WHEN pm25 IS NULL THEN 'missing' WHEN isnan(pm25) THEN 'not_a_number' ELSE 'out_of_range' END",
    )
    overwrite_days = partial(
        store.replace_partitions,
        column="observed_day",
        emptied=distinct_partition_values(readings, "observed_day"),
    )
    return run_concurrently(
        spark,
        partial(overwrite_days, "readings", valid),
        partial(overwrite_days, "rejected_readings", rejected),
    )[0]


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series from each sensor's first reading to its last.

    Each hour is labelled as measured, interpolated (short gaps only) or missing.
    """
    sensor_window = "OVER (PARTITION BY sensor_id ORDER BY hour)"
    spans = derive_columns(
        hourly_means(spark, data_dir),
        span=f"coalesce(lead(hour) {sensor_window} - hour, 1)",
        next_pm25=f"lead(pm25) {sensor_window}",
    )
    is_short_gap = f"span <= {MAX_GAP_FILL_HOURS + 1}"
    # An outlier timestamp can create a gap of millions of hours, so bucket and repartition long gaps before filling.
    bucket_offsets = f"explode(sequence(0L, span - 1, {_TIME_BUCKET_HOURS}))"
    buckets = derive_columns(
        spans.filter(f"span > {_TIME_BUCKET_HOURS}"), first=bucket_offsets
    )
    repartitioned = buckets.repartition(
        default_partition_count(spark), "sensor_id", "hour", "first"
    )
    buckets = derive_columns(
        spans.filter(f"span <= {_TIME_BUCKET_HOURS}"), first="0L"
    ).unionByName(repartitioned)
    return derive_columns(
        buckets,
        step=f"explode(sequence(first, least(first + {_TIME_BUCKET_HOURS}, span) - 1))",
    ).selectExpr(
        "sensor_id",
        f"{time.hour_start('(hour + step)')} AS hour_start",
        "if(step = 0, n_readings, 0) AS n_readings",
        f"CASE WHEN step = 0 THEN pm25 WHEN {is_short_gap} THEN pm25 + (next_pm25 - pm25) * step / span END AS pm25",
        f"CASE WHEN step = 0 THEN 'measured' WHEN {is_short_gap} THEN 'interpolated' ELSE 'missing' END AS origin",
    )


def reading_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes and values stuck for hours in each sensor's readings.

    Consecutive equal values are first merged into runs within evenly sized range blocks of the table. Only
    runs at block boundaries are then merged across blocks.
    """
    blocks = with_range_blocks(
        get_valid_readings(read_table(spark, data_dir, "pm25_readings")),
        *READING_COLUMNS,
    )
    null_neighbours = {"before": "double(NULL)", "after": "double(NULL)"}
    initial_runs = derive_columns(
        blocks,
        started_at="observed_at",
        ended_at="observed_at",
        n_readings="1L",
        **null_neighbours,
    )
    is_boundary_run = "before IS NULL OR after IS NULL"
    runs = _merge_runs(initial_runs, "block", "sensor_id").drop("block")
    runs = materialize(runs.filter(f"{is_boundary_run} OR {IS_SPIKE} OR {IS_STUCK}"))
    complete_runs = runs.filter(f"NOT ({is_boundary_run})").unionByName(
        _merge_runs(runs.filter(is_boundary_run), "sensor_id")
    )
    return complete_runs.filter(f"{IS_SPIKE} OR {IS_STUCK}").selectExpr(
        "sensor_id",
        "if(n_readings = 1, 'spike', 'stuck') AS fault",
        "started_at",
        "ended_at",
        "pm25",
        "n_readings",
    )


def _merge_runs(runs: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge consecutive runs with the same value. `before` and `after` hold the adjacent values, or null if unknown."""
    window = (
        f"OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY started_at, pm25)"
    )
    with_neighbours = derive_columns(
        runs,
        earlier=f"coalesce(before, lag(pm25) {window})",
        later=f"coalesce(after, lead(pm25) {window})",
    )
    merged = aggregate(
        derive_columns(with_neighbours, run_no=f"count_if(earlier != pm25) {window}"),
        [*partition_columns, "run_no", "pm25"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_readings="sum(n_readings)",
        before="max(nullif(earlier, pm25))",
        after="max(nullif(later, pm25))",
    )
    return merged.drop("run_no")


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and 98th percentile using mergeable sketches with at most 0.1% rank error."""
    percentiles = aggregate(
        get_valid_readings(read_table(spark, data_dir, "pm25_readings")),
        ["sensor_id"],
        n_readings="count(*)",
        quantiles="approx_percentile(pm25, array(0.5, 0.98), 1000)",
    )
    return percentiles.selectExpr(
        "sensor_id", "n_readings", "quantiles[0] AS p50", "quantiles[1] AS p98"
    )
