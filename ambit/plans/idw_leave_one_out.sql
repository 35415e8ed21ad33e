-- DuckDB, by brute force: the errors of predicting each sensor from the others.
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
), errors AS (
    SELECT idw_power, own.hour_start,
        weighted_avg(other.pm25, pow(greatest(distance, 1), -idw_power)) - own.pm25 AS error
    FROM means own
    JOIN pairs ON pairs.sensor_id = own.sensor_id AND neighbour_id <> own.sensor_id AND distance <= 1000
    JOIN means other ON other.sensor_id = neighbour_id AND other.hour_start = own.hour_start,
        unnest([1, 2, 3]) AS powers(idw_power)
    GROUP BY idw_power, own.sensor_id, own.hour_start, own.pm25
)
SELECT idw_power, hour_start::DATE AS observed_day, count(*) AS n_predictions,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL
