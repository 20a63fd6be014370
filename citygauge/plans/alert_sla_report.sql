-- Alert SLA report over the 30 days before 2024-05-01 per city name, alert type and severity.
-- Minutes count minute boundaries crossed; means and percentages are rounded half up with integer arithmetic.
WITH a AS (
    SELECT rtrim(c.city_name) AS city_name, ty.type_name AS alert_type, ty.severity, al.is_resolved,
           upper(rtrim(s.sensor_code)) AS code,
           date_diff('minute', al.alert_raised_at, al.alert_resolved_at) AS minutes
    FROM alert al
    JOIN alert_type ty ON al.alert_type_id = ty.alert_type_id
    JOIN sensor s ON al.sensor_id = s.sensor_id
    JOIN city c ON s.city_id = c.city_id
    WHERE al.alert_raised_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), g AS (
    SELECT city_name, alert_type, severity,
           count(*) AS total_alerts,
           count(*) FILTER (WHERE is_resolved) AS resolved_alerts,
           count(*) FILTER (WHERE NOT is_resolved) AS open_alerts,
           count(*) FILTER (WHERE is_resolved AND minutes <= 30) AS resolved_under_30,
           count(*) FILTER (WHERE is_resolved AND minutes BETWEEN 31 AND 120) AS resolved_31_to_120,
           count(*) FILTER (WHERE is_resolved AND minutes > 120) AS resolved_over_120,
           CAST(sum(minutes) FILTER (WHERE is_resolved) AS HUGEINT) AS m_sum,
           count(minutes) FILTER (WHERE is_resolved) AS m_n,
           count(*) FILTER (WHERE is_resolved AND severity >= 3 AND minutes <= 30) AS met,
           count(*) FILTER (WHERE is_resolved AND severity >= 3) AS base,
           string_agg(DISTINCT code, ', ' ORDER BY code) AS involved_sensors
    FROM a GROUP BY 1, 2, 3
)
SELECT city_name, alert_type, severity, total_alerts, resolved_alerts, open_alerts, resolved_under_30,
       resolved_31_to_120, resolved_over_120,
       CASE WHEN m_n > 0 THEN CAST(sign(m_sum) * ((2 * abs(m_sum) * 10 + m_n) // (2 * m_n)) AS DOUBLE) / 10 END
           AS avg_resolution_minutes,
       CASE WHEN base > 0 THEN CAST((2000 * met + base) // (2 * base) AS DOUBLE) / 10 END AS sla_compliance_pct,
       involved_sensors
FROM g
ORDER BY severity DESC, total_alerts DESC, city_name, alert_type
