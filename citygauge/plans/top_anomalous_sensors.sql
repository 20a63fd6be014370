-- Sensors with the highest anomaly rate per city name over the 7 days before 2024-05-01, dense ranks 1 to 3.
-- The rate is rounded half up to 2 places with integer arithmetic before ranking.
WITH grouped AS (
    SELECT rtrim(c.city_name) AS city_name, upper(rtrim(s.sensor_code)) AS sensor_code, t.type_code AS sensor_type,
           count(*) AS total_readings, count(*) FILTER (WHERE r.is_anomaly) AS anomaly_count
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    WHERE r.reading_at >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *, CAST(CAST((20000 * anomaly_count + total_readings) // (2 * total_readings) AS DECIMAL(18, 0)) * 0.01
                   AS DECIMAL(5, 2)) AS anomaly_rate_pct
    FROM grouped
), ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY city_name ORDER BY anomaly_rate_pct DESC) AS INTEGER) AS city_rank
    FROM rated
)
SELECT city_name, sensor_code, sensor_type, total_readings, anomaly_count, anomaly_rate_pct, city_rank
FROM ranked WHERE city_rank <= 3
ORDER BY city_name, city_rank, sensor_code
