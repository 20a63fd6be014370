-- Active registered sensors within 10 km of city 1's centre (haversine, radius 6,378,100 m), nearest first.
WITH centre AS (
    SELECT CAST(longitude AS DOUBLE) AS lng, CAST(latitude AS DOUBLE) AS lat FROM city WHERE city_id = 1
), d AS (
    SELECT r.sensor_code, r.sensor_type, r.description, r.city.name AS city_name,
           2 * 6378100.0 * asin(sqrt(least(1.0,
               pow(sin((radians(r.location.coordinates[2]) - radians(c.lat)) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(r.location.coordinates[2]))
                 * pow(sin((radians(r.location.coordinates[1]) - radians(c.lng)) / 2), 2)))) AS metres
    FROM sensor_registry r, centre c
    WHERE r.is_active AND r.location.coordinates[1] IS NOT NULL AND r.location.coordinates[2] IS NOT NULL
)
SELECT sensor_code, sensor_type, description, city_name, metres / 1000 AS distance_km
FROM d WHERE metres <= 10000
ORDER BY distance_km, sensor_code
