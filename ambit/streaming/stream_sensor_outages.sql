-- DuckDB: silences of more than two hours. Times are UTC.
SELECT sensor_id, instant AS last_seen_at, lead(instant) OVER (PARTITION BY sensor_id ORDER BY instant) AS back_at
FROM (SELECT DISTINCT sensor_id, observed_at AT TIME ZONE 'UTC' AS instant FROM pm25_readings)
QUALIFY coalesce(back_at, max(instant) OVER ()) > instant + INTERVAL 2 HOUR
