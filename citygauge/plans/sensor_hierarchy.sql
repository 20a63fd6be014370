-- The country > city > type > sensor tree as indented rows with depth and path, names as stored.
WITH cc AS (
    SELECT c.city_id, c.city_name, co.country_name FROM city c JOIN country co ON c.country_id = co.country_id
), st AS (
    SELECT cc.country_name, cc.city_name, t.type_code, s.sensor_code, s.is_active
    FROM sensor s JOIN cc ON s.city_id = cc.city_id JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
)
SELECT country_name AS tree_node, 0 AS depth, country_name AS path FROM country
UNION ALL
SELECT '  ' || city_name, 1, country_name || ' > ' || city_name FROM cc
UNION ALL
SELECT DISTINCT '    ' || type_code, 2, country_name || ' > ' || city_name || ' > ' || type_code FROM st
UNION ALL
SELECT '      ' || sensor_code, 3, country_name || ' > ' || city_name || ' > ' || type_code || ' > ' || sensor_code
FROM st WHERE is_active
ORDER BY path, depth
