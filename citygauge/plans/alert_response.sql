-- Per alert with an existing sensor, city and type: minutes to resolve, SLA class, running count per sensor,
-- and the mean minutes of its type over alerts with a resolve time.
WITH a AS (
    SELECT al.*, s.sensor_code, c.city_name, t.type_name AS alert_type, t.severity,
           date_diff('minute', al.alert_raised_at, al.alert_resolved_at) AS minutes
    FROM alert al
    JOIN sensor s ON al.sensor_id = s.sensor_id
    JOIN city c ON s.city_id = c.city_id
    JOIN alert_type t ON al.alert_type_id = t.alert_type_id
)
SELECT alert_id, sensor_code, city_name, alert_type, severity, trigger_value, threshold_value, alert_raised_at,
       alert_resolved_at, is_resolved,
       CASE WHEN is_resolved THEN minutes END AS resolution_minutes,
       CASE WHEN NOT is_resolved THEN 'OPEN'
            WHEN minutes <= 30 THEN 'SLA_MET'
            WHEN minutes <= 120 THEN 'SLA_BREACHED_MINOR'
            ELSE 'SLA_BREACHED_MAJOR' END AS sla_status,
       count(*) OVER (PARTITION BY sensor_id ORDER BY alert_raised_at, alert_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_alert_count,
       avg(minutes) OVER (PARTITION BY alert_type_id) AS avg_resolution_minutes_by_type
FROM a
