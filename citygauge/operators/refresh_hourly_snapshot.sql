-- Snapshot rows per city and type for the hour 2024-04-30 23:00 UTC; means half up to 4 places.
WITH g AS (
    SELECT s.city_id, s.sensor_type_id, sum(CAST(r.reading_value * 10000 AS HUGEINT)) AS s4, count(*) AS n,
           min(r.reading_value) AS min_value, max(r.reading_value) AS max_value,
           count(*) FILTER (WHERE r.is_anomaly) AS alert_count
    FROM sensor_reading r JOIN sensor s ON r.sensor_id = s.sensor_id
    WHERE r.reading_at >= TIMESTAMPTZ '2024-04-30 23:00:00+00' AND r.reading_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
    GROUP BY 1, 2
)
SELECT city_id, sensor_type_id, TIMESTAMPTZ '2024-04-30 23:00:00+00' AS snapshot_hour,
       CAST(CAST(sign(s4) * ((2 * abs(s4) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) AS avg_value,
       min_value, max_value, n AS reading_count, alert_count
FROM g
