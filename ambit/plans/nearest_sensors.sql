-- DuckDB, by brute force: the five nearest other sensors.
WITH sensors AS (
    SELECT * FROM sensor_locations WHERE abs(lon) <= 180 AND abs(lat) <= 85
), pairs AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM sensors a, sensors b
)
SELECT sensor_id, (row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs
WHERE neighbour_id <> sensor_id
QUALIFY neighbour_rank <= 5
