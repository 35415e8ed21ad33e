-- DuckDB: the vertices of the Web Mercator buffers.
SELECT sensor_id, buffer_size, k::INT AS vertex_no,
    lon + degrees(buffer_size * cos(k * pi() / 16) / 6378137) AS vertex_lon,
    degrees(atan(sinh(asinh(tan(radians(lat))) + buffer_size * sin(k * pi() / 16) / 6378137))) AS vertex_lat
FROM sensor_locations, unnest([100, 500, 1000]) AS sizes(buffer_size), range(32) AS vertices(k)
WHERE abs(lon) <= 180 AND abs(lat) <= 85
