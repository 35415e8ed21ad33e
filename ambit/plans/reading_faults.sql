-- DuckDB: spikes and stuck values. Times are UTC.
WITH ordered AS (
    SELECT sensor_id, observed_at AT TIME ZONE 'UTC' AS instant, pm25,
        lag(pm25) OVER series AS previous, lead(pm25) OVER series AS subsequent,
        row_number() OVER series - row_number() OVER (PARTITION BY sensor_id, pm25 ORDER BY observed_at) AS run
    FROM (SELECT DISTINCT sensor_id, observed_at, pm25 FROM pm25_readings WHERE pm25 BETWEEN 0 AND 1000)
    WINDOW series AS (PARTITION BY sensor_id ORDER BY observed_at, pm25)
)
SELECT sensor_id, 'stuck' AS fault, min(instant) AS started_at, max(instant) AS ended_at, pm25, count(*) AS n_readings
FROM ordered
GROUP BY sensor_id, pm25, run
HAVING count(*) >= 6 AND max(instant) >= min(instant) + INTERVAL 4 HOUR
UNION ALL
SELECT sensor_id, 'spike', instant, instant, pm25, 1
FROM ordered
WHERE pm25 > 35 AND pm25 > 4 * previous AND pm25 > 4 * subsequent
