-- City 1's hourly snapshots with snapshot_hour in the 24 hours before 2024-05-01, each type's change
-- against its previous kept hour, newest first.
WITH snaps AS (
    SELECT s.sensor_type_id, date_trunc('hour', r.reading_at AT TIME ZONE 'UTC') AS hour_utc,
           sum(CAST(r.reading_value * 10000 AS HUGEINT)) AS s4, count(*) AS reading_count,
           min(r.reading_value) AS min_value, max(r.reading_value) AS max_value,
           count(*) FILTER (WHERE r.is_anomaly) AS alert_count
    FROM sensor_reading r JOIN sensor s ON r.sensor_id = s.sensor_id
    WHERE s.city_id = 1
    GROUP BY 1, 2
), kept AS (
    SELECT *, sign(s4) * ((2 * abs(s4) + reading_count) // (2 * reading_count)) AS avg_units
    FROM snaps WHERE hour_utc >= TIMESTAMP '2024-04-30 00:00:00'
)
SELECT k.hour_utc AT TIME ZONE 'UTC' AS snapshot_hour, t.type_code, t.unit,
       CAST(CAST(avg_units AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) AS avg_value,
       k.min_value, k.max_value, k.reading_count, k.alert_count,
       CAST(CAST(avg_units - lag(avg_units) OVER (PARTITION BY k.sensor_type_id ORDER BY k.hour_utc)
                 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) AS hoh_change
FROM kept k JOIN sensor_type t ON k.sensor_type_id = t.sensor_type_id
ORDER BY snapshot_hour DESC, t.type_code
