-- DuckDB, by brute force: the semivariance of levels by distance.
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
)
SELECT (250 * floor(distance / 250))::INT AS bin_start, count(*) AS n_pairs, avg(distance) AS mean_distance,
    avg(pow(own.level - other.level, 2)) / 2 AS semivariance
FROM pairs JOIN levels own USING (sensor_id) JOIN levels other ON other.sensor_id = neighbour_id
WHERE pairs.sensor_id < neighbour_id AND distance < 3000
GROUP BY ALL
