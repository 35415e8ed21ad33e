-- DuckDB, by brute force: inverse-distance means on the grid.
WITH sensors AS (
    SELECT * FROM sensor_locations WHERE abs(lon) <= 180 AND abs(lat) <= 85
), pairs AS (
    SELECT grid_id, sensor_id,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM (SELECT * FROM grid_points WHERE abs(lon) <= 180 AND abs(lat) <= 85) a, sensors b
), means AS (
    SELECT sensor_id, date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour_start, avg(pm25) AS pm25
    FROM (SELECT DISTINCT sensor_id, observed_at, pm25 FROM pm25_readings WHERE pm25 BETWEEN 0 AND 1000)
    GROUP BY ALL
)
SELECT grid_id, hour_start, count(*) AS n_sensors, weighted_avg(means.pm25, pow(greatest(distance, 1), -2)) AS pm25
FROM pairs JOIN means USING (sensor_id)
WHERE distance <= 1000
GROUP BY ALL
