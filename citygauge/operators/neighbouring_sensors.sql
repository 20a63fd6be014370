-- Pairs of active registered sensors within 1,000 m, from all pairs.
WITH p AS (
    SELECT DISTINCT sensor_code AS code, location.coordinates[1] AS lng, location.coordinates[2] AS lat
    FROM sensor_registry
    WHERE is_active AND sensor_code IS NOT NULL AND location.coordinates[1] BETWEEN -180 AND 180
      AND location.coordinates[2] BETWEEN -90 AND 90
), pairs AS (
    SELECT a.code AS sensor_a, b.code AS sensor_b,
           2 * 6378.1 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
    FROM p a JOIN p b ON a.code < b.code
)
SELECT sensor_a, sensor_b, min(km) AS distance_km FROM pairs WHERE km <= 1 GROUP BY ALL
