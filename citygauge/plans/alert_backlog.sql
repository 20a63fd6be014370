-- Alerts open at the end of each UTC day up to 2024-04-30, looked up day by day.
WITH days AS (
    SELECT unnest(generate_series((SELECT min(alert_raised_at) AT TIME ZONE 'UTC' FROM alert)::DATE,
                                  DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS d
), ends AS (
    SELECT d, (d + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS t FROM days
)
SELECT c.city_id, t.severity, e.d AS backlog_date, c.city_name, count(*) AS open_alerts
FROM ends e
JOIN alert a ON a.alert_raised_at < e.t AND (NOT a.is_resolved OR a.alert_resolved_at >= e.t)
JOIN alert_type t ON a.alert_type_id = t.alert_type_id
JOIN sensor s ON a.sensor_id = s.sensor_id
JOIN city c ON s.city_id = c.city_id
GROUP BY ALL
