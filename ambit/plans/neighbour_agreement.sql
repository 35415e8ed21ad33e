-- DuckDB, by brute force: each sensor against the hourly median of its neighbours.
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
), compared AS (
    SELECT own.sensor_id, own.hour_start, own.pm25, median(other.pm25) AS benchmark
    FROM means own
    JOIN pairs ON pairs.sensor_id = own.sensor_id AND neighbour_id <> own.sensor_id AND distance <= 1000
    JOIN means other ON other.sensor_id = neighbour_id AND other.hour_start = own.hour_start
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT sensor_id, count(*) AS n_hours, avg(pm25) AS own_mean, avg(benchmark) AS neighbour_mean,
    avg(pm25) / nullif(avg(benchmark), 0) AS ratio
FROM compared GROUP BY ALL
