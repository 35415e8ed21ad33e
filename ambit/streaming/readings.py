"""Streaming jobs for PM2.5 readings.

Every job first pre-aggregates a batch by sensor and hour. These partial aggregates can be merged in any
order, and they prevent skew from sensors that report excessively often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambit.functions import time
from ambit.functions.sql import aggregate, derive_columns
from ambit.plans.air_quality import sensors_in_districts
from ambit.plans.readings import IS_VALID_READING
from ambit.sources.scratch import materialize
from ambit.sources.store import Store
from ambit.sources.tables import create_small_df, stream_table, union_all
from ambit.streaming.runner import (
    deduplicate_across_batches,
    run_micro_batches,
    lookup_by_keys,
    write_changes,
)

IS_TOO_LATE = (
    f"{time.micros_between('observed_at', 'received_at')} > {24 * time.MICROS_PER_HOUR}"
)
WINDOW_HOURS = 3
IS_HIGH_READING = f"{IS_VALID_READING} AND pm25 > 35"
MIN_EPISODE_READINGS = 3
# A longer gap ends an episode or activity session. Must be at least one hour, so that no session
# boundary falls inside an hourly aggregate.
MAX_GAP_MICROS = 2 * time.MICROS_PER_HOUR

HOURLY_SCHEMA = "sensor_id bigint, hour_start timestamp, n_readings bigint, mean_pm25 double, max_pm25 double"
WINDOWS_SCHEMA = "district_fid bigint, window_start timestamp, n_sensors bigint, n_readings bigint, mean_pm25 double"
SESSIONS_SCHEMA = "sensor_id bigint, started_at timestamp, ended_at timestamp, n_readings bigint, peak_pm25 double"
OUTAGES_SCHEMA = "sensor_id bigint, last_seen_at timestamp, back_at timestamp"

# Tables that grow over time are sorted by timestamp, so that a batch scans only the hours it covers.
_READING_KEY = ("observed_at", "sensor_id", "pm25")
_SESSION_KEY = ("sensor_id", "started_at")
_MEAN_AGGREGATES = {
    "n_readings": "sum(n_readings)",
    "mean_pm25": "sum(n_readings * mean_pm25) / sum(n_readings)",
}
_HOURLY_AGGREGATES = {**_MEAN_AGGREGATES, "max_pm25": "max(max_pm25)"}
_SESSION_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "n_readings": "sum(n_readings)",
    "peak_pm25": "max(peak_pm25)",
}


def stream_hourly_pm25(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `hourly_pm25` from deduplicated readings. Rows more than a day late are written to `late_readings`."""
    store = Store(spark, out_dir)
    run_micro_batches(
        stream_table(spark, data_dir, "pm25_readings"),
        store,
        "hourly_pm25",
        _update_hourly_stats,
        interval,
    )
    return store.read("hourly_pm25", schema=HOURLY_SCHEMA)


def _update_hourly_stats(batch: DataFrame, store: Store) -> None:
    store.append("late_readings", batch.filter(IS_TOO_LATE))
    incoming = _aggregate_new_readings_hourly(
        batch.filter(f"{IS_VALID_READING} AND NOT {IS_TOO_LATE}"), store, "hourly"
    )
    key = ("hour_start", "sensor_id")
    combined = lookup_by_keys(
        store, "hourly_pm25", incoming.select(*key), HOURLY_SCHEMA
    ).unionByName(incoming)
    store.upsert(
        "hourly_pm25",
        aggregate(combined, ["sensor_id", "hour_start"], **_HOURLY_AGGREGATES),
        key,
    )


def stream_district_pm25(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `district_windows`: means over three-hour windows that slide hourly, with sensors weighted equally."""
    store = Store(spark, out_dir)
    if not store.has("district_members"):
        store.replace(
            "district_members",
            sensors_in_districts(spark, data_dir).orderBy("sensor_id"),
        )
    run_micro_batches(
        stream_table(spark, data_dir, "pm25_readings"),
        store,
        "district_windows",
        _update_windows,
        interval,
    )
    return store.read("district_windows", schema=WINDOWS_SCHEMA)


def _update_windows(batch: DataFrame, store: Store) -> None:
    """Update the sensor windows, then retract their old means from the district windows and add the new ones."""
    window_start = (
        f"window(hour_start, '{WINDOW_HOURS} hours', '1 hour').start AS window_start"
    )
    incoming = _aggregate_new_readings_hourly(
        batch.filter(IS_VALID_READING), store, "district"
    ).selectExpr(window_start, "sensor_id", *_MEAN_AGGREGATES)
    sensor_key = ("window_start", "sensor_id")
    district_key = ("window_start", "district_fid")
    existing = lookup_by_keys(
        store, "sensor_windows", incoming.select(*sensor_key), incoming.schema
    )
    updated = store.upsert(
        "sensor_windows",
        aggregate(existing.unionByName(incoming), sensor_key, **_MEAN_AGGREGATES),
        sensor_key,
    )

    deltas = union_all(
        df.selectExpr(
            *sensor_key,
            f"{sign}L AS n_sensors",
            f"{sign} * n_readings AS n_readings",
            "mean_pm25",
        )
        for df, sign in ((updated, 1), (existing, -1))
    )
    deltas = materialize(
        deltas.join(
            lookup_by_keys(store, "district_members", updated.select("sensor_id")),
            "sensor_id",
        )
    )
    district_stats = aggregate(
        union_all(
            [
                lookup_by_keys(
                    store,
                    "district_windows",
                    deltas.select(*district_key),
                    WINDOWS_SCHEMA,
                ),
                deltas,
            ]
        ),
        ["district_fid", "window_start"],
        n_sensors="sum(n_sensors)",
        n_readings="sum(n_readings)",
        mean_pm25="sum(n_sensors * mean_pm25) / sum(n_sensors)",
    )
    store.upsert("district_windows", district_stats, district_key)


def stream_pollution_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `episodes`: per-sensor sessions of three or more high readings with gaps of at most two hours."""
    store = Store(spark, out_dir)
    run_micro_batches(
        stream_table(spark, data_dir, "pm25_readings"),
        store,
        "episodes",
        _update_episodes,
        interval,
    )
    return store.read("episodes", schema=SESSIONS_SCHEMA)


def _update_episodes(batch: DataFrame, store: Store) -> None:
    old_and_new_sessions = _merge_into_sessions(
        _deduplicate_readings(batch.filter(IS_HIGH_READING), store, "high"),
        store,
        "high_spells",
    )
    episodes = (
        sessions.filter(f"n_readings >= {MIN_EPISODE_READINGS}")
        for sessions in old_and_new_sessions
    )
    write_changes(store, "episodes", *episodes, _SESSION_KEY)


def stream_sensor_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain `outages`: reporting gaps of more than two hours. `back_at` is null while an outage is ongoing."""
    store = Store(spark, out_dir)
    run_micro_batches(
        stream_table(spark, data_dir, "pm25_readings"),
        store,
        "outages",
        _update_outages,
        interval,
    )
    return store.read("outages", schema=OUTAGES_SCHEMA)


def _update_outages(batch: DataFrame, store: Store) -> None:
    """Update outages for the sensors in the batch, and open outages for sensors that time out as event time advances."""
    if (
        batch_max_micros := batch.selectExpr("max(unix_micros(observed_at))").first()[0]
    ) is None:
        return
    (previous_clock,) = store.read("clock", schema="micros bigint").first() or (
        batch_max_micros,
    )
    store.replace(
        "clock",
        create_small_df(
            store.spark,
            [(clock := max(previous_clock, batch_max_micros),)],
            "micros bigint",
        ),
    )
    was_offline, is_offline = (
        f"last_seen_at < timestamp_micros({now - MAX_GAP_MICROS})"
        for now in (previous_clock, clock)
    )

    _, sessions = _merge_into_sessions(batch, store, "active_spells")
    back_at = (
        "lead(started_at) OVER (PARTITION BY sensor_id ORDER BY started_at) AS back_at"
    )
    gaps = materialize(
        sessions.selectExpr("sensor_id", "ended_at AS last_seen_at", back_at)
    )
    batch_sensor_ids = store.upsert(
        "last_seen", gaps.filter("back_at IS NULL"), ["sensor_id"]
    ).select("sensor_id")
    newly_offline = store.read("last_seen").filter(
        f"{is_offline} AND NOT {was_offline}"
    )
    outages = gaps.filter(f"back_at IS NOT NULL OR {is_offline}").unionByName(
        newly_offline
    )
    existing = lookup_by_keys(store, "outages", batch_sensor_ids, OUTAGES_SCHEMA)
    write_changes(store, "outages", existing, outages, ["sensor_id", "last_seen_at"])


def _deduplicate_readings(
    readings: DataFrame, store: Store, table_prefix: str
) -> DataFrame:
    return deduplicate_across_batches(
        readings.select(*_READING_KEY), store, f"{table_prefix}_readings", _READING_KEY
    )


def _aggregate_new_readings_hourly(
    readings: DataFrame, store: Store, table_prefix: str
) -> DataFrame:
    """Deduplicate readings across batches and aggregate the new ones by sensor and hour."""
    reading_stats = derive_columns(
        _deduplicate_readings(readings, store, table_prefix),
        n_readings="1L",
        mean_pm25="pm25",
        max_pm25="pm25",
    )
    hour_start = f"{time.hour_start(time.epoch_hour('observed_at'))} AS hour_start"
    return materialize(
        aggregate(reading_stats, ["sensor_id", hour_start], **_HOURLY_AGGREGATES)
    )


def _merge_into_sessions(
    readings: DataFrame, store: Store, name: str
) -> tuple[DataFrame, DataFrame]:
    """Merge readings into a table of gap-based sessions. A late reading may extend a session or merge two.

    Returns the sessions of the affected sensors before and after the merge.
    """
    reading_stats = derive_columns(
        readings,
        started_at="observed_at",
        ended_at="observed_at",
        n_readings="1L",
        peak_pm25="pm25",
    )
    hourly_stats = aggregate(
        reading_stats,
        ["sensor_id", f"{time.epoch_hour('observed_at')} AS hour"],
        **_SESSION_AGGREGATES,
    )
    incoming = materialize(hourly_stats.drop("hour"))
    existing = lookup_by_keys(
        store, name, incoming.select("sensor_id"), SESSIONS_SCHEMA
    )

    window_spec = "PARTITION BY sensor_id ORDER BY started_at, ended_at"
    max_previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = (
        f"{time.micros_between(max_previous_end, 'started_at')} > {MAX_GAP_MICROS}"
    )
    sessionized = derive_columns(
        derive_columns(existing.unionByName(incoming), begins=is_new_session),
        spell_no=f"count_if(begins) OVER ({window_spec})",
    )
    sessions = materialize(
        aggregate(sessionized, ["sensor_id", "spell_no"], **_SESSION_AGGREGATES).drop(
            "spell_no"
        )
    )
    write_changes(store, name, existing, sessions, _SESSION_KEY)
    return existing, sessions
