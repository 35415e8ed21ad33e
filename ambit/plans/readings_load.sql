-- DuckDB: the good readings without resent copies. Times are UTC.
SELECT sensor_id, observed_at AT TIME ZONE 'UTC' AS observed_at, pm25,
    (observed_at AT TIME ZONE 'UTC')::DATE AS observed_day,
    min(received_at AT TIME ZONE 'UTC') AS first_received_at, max(humidity) AS humidity, count(*) AS n_copies
FROM pm25_readings
WHERE pm25 BETWEEN 0 AND 1000
GROUP BY ALL
