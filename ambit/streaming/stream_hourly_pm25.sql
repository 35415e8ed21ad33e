-- DuckDB: hourly values of the readings that were at most a day late. Times are UTC.
SELECT sensor_id, date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour_start,
    count(*) AS n_readings, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM (
    SELECT DISTINCT sensor_id, observed_at, pm25 FROM pm25_readings
    WHERE pm25 BETWEEN 0 AND 1000 AND received_at <= observed_at + INTERVAL 24 HOUR
)
GROUP BY ALL
