-- DuckDB: the rows per layer, tag and value.
WITH layers AS (
    SELECT 'point' AS geom_type, * FROM map_points
    UNION ALL BY NAME SELECT 'line' AS geom_type, * FROM map_lines
    UNION ALL BY NAME SELECT 'polygon' AS geom_type, * FROM map_polygons
)
SELECT geom_type, replace(tag, '_tag', '') AS geo_feature, feature_type, count(*) AS n_rows,
    count(*) > 30 AND feature_type <> 'yes' AS kept
FROM layers UNPIVOT (feature_type FOR tag IN (
    highway, waterway, aerialway, man_made, aeroway, amenity, building, landuse, natural_tag, tourism))
GROUP BY geom_type, tag, feature_type
