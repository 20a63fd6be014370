-- The 100 most recent sensor-hours with mean (half up, 4 places), peak, packets and anomalies.
WITH g AS (
    SELECT sensor_id, date_trunc('hour', reading_at AT TIME ZONE 'UTC') AS hour_utc,
           sum(CAST(reading_value * 10000 AS HUGEINT)) AS s4, count(*) AS total_packets,
           max(reading_value) AS peak_value, count(*) FILTER (WHERE is_anomaly) AS anomalies
    FROM sensor_reading GROUP BY 1, 2
)
SELECT g.sensor_id, s.sensor_code, t.type_code AS metric_type, c.city_name, co.country_name,
       g.hour_utc AT TIME ZONE 'UTC' AS reading_hour,
       CAST(CAST(sign(s4) * ((2 * abs(s4) + total_packets) // (2 * total_packets)) AS DECIMAL(38, 0)) * 0.0001
            AS DECIMAL(18, 4)) AS avg_value,
       g.peak_value, g.total_packets, g.anomalies, t.unit
FROM g
JOIN sensor s ON g.sensor_id = s.sensor_id
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
JOIN city c ON s.city_id = c.city_id
JOIN country co ON c.country_id = co.country_id
ORDER BY g.hour_utc DESC, s.sensor_code, g.sensor_id
LIMIT 100
