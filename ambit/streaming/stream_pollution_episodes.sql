-- DuckDB: runs of high readings at most two hours apart. Times are UTC.
WITH high AS (
    SELECT DISTINCT sensor_id, observed_at AT TIME ZONE 'UTC' AS instant, pm25
    FROM pm25_readings WHERE pm25 > 35 AND pm25 <= 1000
), marked AS (
    SELECT *, instant > lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) + INTERVAL 2 HOUR AS begins FROM high
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY sensor_id ORDER BY instant) AS episode FROM marked
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS n_readings, max(pm25) AS peak_pm25
FROM numbered
GROUP BY sensor_id, episode
HAVING count(*) >= 3
