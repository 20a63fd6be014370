"""The city dashboard, written against the views that SQL users query by name."""

from __future__ import annotations

CITY_OVERVIEW = """
WITH status AS (
    SELECT city_id, count(*) AS sensors, count_if(sensor_status = 'HEALTHY') AS healthy_sensors
    FROM sensor_status GROUP BY city_id
), responses AS (
    SELECT s.city_id, count_if(r.sla_status = 'OPEN') AS open_alerts,
           count_if(r.sla_status IN ('SLA_BREACHED_MINOR', 'SLA_BREACHED_MAJOR')) AS breached_alerts
    FROM alert_response r JOIN {alerts} a ON a.alert_id = r.alert_id JOIN {sensors} s ON s.sensor_id = a.sensor_id
    GROUP BY s.city_id
), air AS (
    SELECT city_id, max_by(hourly_avg, hour_bucket) AS air_quality_avg,
           max_by(rolling_24_avg, hour_bucket) AS air_quality_rolling_24_avg
    FROM hourly_trend WHERE type_code = 'AIR_QUALITY' GROUP BY city_id
)
SELECT c.city_id, c.city_name, c.country_name, c.health_score, c.health_rank,
       coalesce(sensors, 0) AS sensors, coalesce(healthy_sensors, 0) AS healthy_sensors,
       coalesce(responses.open_alerts, 0) AS open_alerts, coalesce(breached_alerts, 0) AS breached_alerts,
       air.air_quality_avg, air.air_quality_rolling_24_avg
FROM city_health_scorecard c
LEFT JOIN status ON status.city_id = c.city_id
LEFT JOIN responses ON responses.city_id = c.city_id
LEFT JOIN air ON air.city_id = c.city_id
"""
