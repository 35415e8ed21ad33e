-- DuckDB: the lines per file and verdict.
WITH texts AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content FROM location_lines WHERE line_no <> 1
), fields AS (
    SELECT *, [regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1') FOR field IN string_split(content, ',')] AS f
    FROM texts
), numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS sensor_id,
        [CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN coalesce(try_cast(field AS DOUBLE), 'inf') END FOR field IN f] AS decimals,
        decimals[2] AS lon,
        decimals[3] AS lat
    FROM fields
), checked AS (
    SELECT *, CASE
        WHEN coalesce(trim(content, ' '), '') = '' THEN 'blank'
        WHEN len(f) <> 3 THEN 'field_count'
        WHEN list_contains(f, '') THEN 'missing_value'
        WHEN sensor_id IS NULL OR lon IS NULL OR lat IS NULL THEN 'bad_number'
        WHEN abs(lon) > 180 OR abs(lat) > 85 THEN 'out_of_range' END AS defect
    FROM numbers
), classified AS (
    SELECT *, coalesce(defect, CASE
        WHEN row_number() OVER (PARTITION BY defect, sensor_id, lon, lat ORDER BY line_id) > 1 THEN 'repeated_row'
        WHEN row_number() OVER (PARTITION BY defect, sensor_id ORDER BY line_id) > 1 THEN 'key_conflict'
        ELSE 'ok' END) AS verdict
    FROM checked
)
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no FROM classified GROUP BY ALL
