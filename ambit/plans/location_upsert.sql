-- DuckDB: the first location set after merging in the second.
WITH incoming AS (SELECT * FROM extra_locations WHERE abs(lon) <= 180 AND abs(lat) <= 85)
SELECT i.sensor_id, i.lon, i.lat,
    CASE WHEN s.sensor_id IS NULL THEN 'inserted' WHEN s.lon = i.lon AND s.lat = i.lat THEN 'unchanged'
        ELSE 'moved' END AS outcome
FROM incoming i LEFT JOIN sensor_locations s ON s.sensor_id = i.sensor_id
UNION ALL
SELECT sensor_id, lon, lat, 'unchanged' FROM sensor_locations WHERE sensor_id NOT IN (SELECT sensor_id FROM incoming)
