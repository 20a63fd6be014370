-- Registry documents flattened into typed columns.
SELECT sensor_code, sensor_type, description, city.code AS city_code, city.name AS city_name,
       city.country AS country, location.coordinates[1] AS lng, location.coordinates[2] AS lat,
       thresholds.warning AS warning, thresholds.critical AS critical, is_active, installed_at, tags
FROM sensor_registry
