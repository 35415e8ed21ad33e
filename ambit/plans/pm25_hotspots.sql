-- DuckDB, by brute force: the Getis-Ord statistic of every neighbourhood.
WITH sensors AS (
    SELECT * FROM sensor_locations WHERE abs(lon) <= 180 AND abs(lat) <= 85
), pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM sensors a, sensors b
), means AS (
    SELECT sensor_id, date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour_start, avg(pm25) AS pm25
    FROM (SELECT DISTINCT sensor_id, observed_at, pm25 FROM pm25_readings WHERE pm25 BETWEEN 0 AND 1000)
    GROUP BY ALL
), levels AS (
    SELECT sensor_id, avg(pm25) AS level FROM means JOIN sensors USING (sensor_id) GROUP BY ALL
), sums AS (
    SELECT pairs.sensor_id, count(*) AS n_near, sum(other.level) AS total
    FROM pairs JOIN levels own USING (sensor_id) JOIN levels other ON other.sensor_id = neighbour_id
    WHERE distance <= 1000
    GROUP BY ALL
)
SELECT sensor_id, n_near,
    CASE WHEN n_near < n AND s >= 1e-6 THEN (total - n_near * m) / s / sqrt(n_near * (n - n_near) / (n - 1)) END AS z_score,
    CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM sums, (SELECT count(*) AS n, avg(level) AS m, stddev_pop(level) AS s FROM levels)
