-- The status of every sensor at the end of each UTC day up to 2024-04-30, looked up day by day and counted by city.
WITH days AS (
    SELECT unnest(generate_series((SELECT min(reading_at) AT TIME ZONE 'UTC' FROM sensor_reading)::DATE,
                                  DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS d
), ends AS (
    SELECT d, (d + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS t FROM days
), latest AS (
    SELECT e.d, r.sensor_id, max(r.reading_at) AS at, arg_max(r.is_anomaly, (r.reading_at, r.reading_id)) AS anomaly
    FROM ends e JOIN sensor_reading r ON r.reading_at < e.t GROUP BY ALL
), open_alerts AS (
    SELECT e.d, a.sensor_id, count(*) AS n
    FROM ends e JOIN alert a ON a.alert_raised_at < e.t AND (NOT a.is_resolved OR a.alert_resolved_at >= e.t)
    GROUP BY ALL
), statuses AS (
    SELECT c.city_id, e.d, c.city_name,
           CASE WHEN l.at IS NULL THEN 'OFFLINE'
                WHEN l.at < e.t - INTERVAL 15 MINUTE THEN 'STALE'
                WHEN l.anomaly THEN 'ANOMALY'
                WHEN coalesce(o.n, 0) > 0 THEN 'ALERT'
                ELSE 'HEALTHY' END AS status
    FROM ends e
    CROSS JOIN sensor s
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    LEFT JOIN latest l ON l.d = e.d AND l.sensor_id = s.sensor_id
    LEFT JOIN open_alerts o ON o.d = e.d AND o.sensor_id = s.sensor_id
)
SELECT city_id, d AS status_date, city_name, count(*) AS sensor_count,
       count(*) FILTER (status = 'OFFLINE') AS offline_count, count(*) FILTER (status = 'STALE') AS stale_count,
       count(*) FILTER (status = 'ANOMALY') AS anomaly_count, count(*) FILTER (status = 'ALERT') AS alert_count,
       count(*) FILTER (status = 'HEALTHY') AS healthy_count
FROM statuses GROUP BY ALL
