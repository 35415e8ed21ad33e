-- DuckDB: the layers after each row's latest edit.
WITH layers AS (
    SELECT 'point' AS geom_type, * FROM map_points
    UNION ALL BY NAME SELECT 'line' AS geom_type, * FROM map_lines
    UNION ALL BY NAME SELECT 'polygon' AS geom_type, * FROM map_polygons
), winners AS (
    SELECT * FROM map_edits
    WHERE geom_type IN ('point', 'line', 'polygon')
    QUALIFY row_number() OVER (PARTITION BY geom_type, ogc_fid ORDER BY edited_at DESC, edit_id DESC) = 1
), merged AS (
    SELECT geom_type, ogc_fid, edit_id,
        CASE WHEN geom_type <> 'polygon' THEN highway END AS highway,
        CASE WHEN geom_type = 'line' THEN waterway END AS waterway,
        CASE WHEN geom_type = 'line' THEN aerialway END AS aerialway,
        CASE WHEN geom_type = 'line' THEN man_made END AS man_made,
        CASE WHEN geom_type = 'polygon' THEN aeroway END AS aeroway,
        CASE WHEN geom_type = 'polygon' THEN amenity END AS amenity,
        CASE WHEN geom_type = 'polygon' THEN building END AS building,
        CASE WHEN geom_type = 'polygon' THEN landuse END AS landuse,
        CASE WHEN geom_type = 'polygon' THEN natural_tag END AS natural_tag,
        CASE WHEN geom_type = 'polygon' THEN tourism END AS tourism,
        upper(wkb_hex) AS wkb_hex
    FROM winners WHERE edit_kind <> 'delete'
    UNION ALL
    SELECT geom_type, ogc_fid, NULL,
        highway, waterway, aerialway, man_made, aeroway, amenity, building, landuse, natural_tag, tourism,
        hex(wkb_geometry)
    FROM layers ANTI JOIN winners USING (geom_type, ogc_fid)
)
SELECT * FROM merged
