-- DuckDB: the vertices of the ground-metre buffers.
WITH locations AS (
    SELECT *, 1 - pow(1 - 1 / 298.257223563, 2) AS e2, sqrt(1 - e2 * pow(sin(radians(lat)), 2)) AS w
    FROM (SELECT * FROM sensor_locations UNION SELECT * FROM extra_locations)
    WHERE abs(lon) <= 180 AND abs(lat) <= 85
)
SELECT sensor_id, lon, lat, buffer_size, k::INT AS vertex_no,
    lon + degrees(buffer_size * cos(k * pi() / 16) * w / 6378137 / cos(radians(lat))) AS vertex_lon,
    lat + degrees(buffer_size * sin(k * pi() / 16) * pow(w, 3) / 6378137 / (1 - e2)) AS vertex_lat
FROM locations, unnest([100, 500, 1000]) AS sizes(buffer_size), range(32) AS vertices(k)
