-- Seven-day rollup before 2024-05-01 by city name and type, with city subtotals and a grand total.
-- Means and rates are rounded half up to 2 places with integer arithmetic.
WITH rows AS (
    SELECT rtrim(c.city_name) AS city, t.type_code AS type, r.sensor_id,
           CAST(r.reading_value * 10000 AS HUGEINT) AS v4, r.is_anomaly
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    WHERE r.reading_at >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
), rolled AS (
    SELECT city, type, grouping(city) AS g_city, grouping(type) AS g_type,
           count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count, sum(v4) AS s4,
           count(*) FILTER (WHERE is_anomaly) AS total_anomalies
    FROM rows GROUP BY ROLLUP (city, type)
    HAVING count(*) > 0
)
SELECT CASE WHEN g_city = 1 THEN 'ALL CITIES' ELSE city END AS city_name,
       CASE WHEN g_type = 1 THEN 'ALL TYPES' ELSE type END AS sensor_type,
       sensor_count, reading_count,
       CAST(CAST(sign(s4) * ((2 * abs(s4) + reading_count * 100) // (2 * reading_count * 100)) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS avg_reading,
       total_anomalies,
       CAST(CAST((20000 * total_anomalies + reading_count) // (2 * reading_count) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(38, 2)) AS anomaly_rate_pct,
       CASE WHEN g_city = 1 THEN 'GRAND_TOTAL' WHEN g_type = 1 THEN 'CITY_SUBTOTAL' ELSE 'DETAIL' END AS row_type
FROM rolled
ORDER BY g_city, city, g_type, type
