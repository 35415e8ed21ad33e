-- DuckDB: both location sets without repeated rows.
SELECT sensor_id, lon, lat FROM sensor_locations
UNION
SELECT sensor_id, lon, lat FROM extra_locations
