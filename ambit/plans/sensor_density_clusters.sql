-- DuckDB, by brute force: core, border and noise sensors.
WITH RECURSIVE sensors AS (
    SELECT * FROM sensor_locations WHERE abs(lon) <= 180 AND abs(lat) <= 85
), pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM sensors a, sensors b
), near AS (
    SELECT sensor_id, neighbour_id FROM pairs WHERE distance <= 500
), cores AS (
    SELECT sensor_id FROM near GROUP BY ALL HAVING count(*) >= 4
), reached(sensor_id, origin) AS (
    SELECT sensor_id, sensor_id FROM cores
    UNION
    SELECT neighbour_id, origin FROM reached JOIN cores USING (sensor_id) JOIN near USING (sensor_id)
)
SELECT sensor_id,
    CASE WHEN bool_or(origin = sensor_id) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS sensor_role,
    min(origin) AS cluster_id
FROM sensors LEFT JOIN reached USING (sensor_id)
GROUP BY sensor_id
