-- DuckDB: every sensor's regular hourly series. Times are UTC.
WITH means AS (
    SELECT sensor_id, date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n, avg(pm25) AS mean
    FROM (SELECT DISTINCT sensor_id, observed_at, pm25 FROM pm25_readings WHERE pm25 BETWEEN 0 AND 1000)
    GROUP BY ALL
), calendar AS (
    SELECT sensor_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY sensor_id
), bracketed AS (
    SELECT c.*, earlier.n, earlier.mean AS low, later.mean AS high,
        date_diff('hour', earlier.hour_start, c.hour_start) AS step,
        date_diff('hour', earlier.hour_start, later.hour_start) AS span
    FROM calendar c
    ASOF JOIN means earlier ON earlier.sensor_id = c.sensor_id AND earlier.hour_start <= c.hour_start
    ASOF JOIN means later ON later.sensor_id = c.sensor_id AND later.hour_start >= c.hour_start
)
SELECT sensor_id, hour_start, if(span = 0, n, 0) AS n_readings,
    CASE WHEN span = 0 THEN low WHEN span <= 4 THEN low + (high - low) * step / span END AS pm25,
    CASE WHEN span = 0 THEN 'measured' WHEN span <= 4 THEN 'interpolated' ELSE 'missing' END AS origin
FROM bracketed
