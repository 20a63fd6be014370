-- Sensor status at 2024-05-01 as camelCase JSON records; null members are dropped (JSON merge patch),
-- times are ISO-8601 UTC with microseconds.
WITH status AS (
    WITH latest AS (
        SELECT sensor_id, arg_max(reading_value, (reading_at, reading_id)) AS latest_value,
               max(reading_at) AS last_reading_at,
               arg_max(is_anomaly, (reading_at, reading_id)) AS latest_is_anomaly
        FROM sensor_reading GROUP BY sensor_id
    ), open_alerts AS (
        SELECT sensor_id, count(*) AS n FROM alert WHERE NOT is_resolved GROUP BY sensor_id
    )
    SELECT s.sensor_id, s.sensor_code, c.city_id, c.city_name, t.type_code AS sensor_type, t.unit,
           l.latest_value, l.last_reading_at, l.latest_is_anomaly, coalesce(o.n, 0) AS active_alerts,
           CASE WHEN l.last_reading_at IS NULL THEN 'OFFLINE'
                WHEN l.last_reading_at < TIMESTAMPTZ '2024-04-30 23:45:00+00' THEN 'STALE'
                WHEN l.latest_is_anomaly THEN 'ANOMALY'
                WHEN coalesce(o.n, 0) > 0 THEN 'ALERT'
                ELSE 'HEALTHY' END AS sensor_status,
           s.is_active
    FROM sensor s
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    LEFT JOIN latest l ON s.sensor_id = l.sensor_id
    LEFT JOIN open_alerts o ON s.sensor_id = o.sensor_id
)
SELECT sensor_id,
       CAST(json_merge_patch('{}', json_object(
           'sensorId', sensor_id, 'sensorCode', sensor_code, 'cityId', city_id, 'cityName', city_name,
           'sensorType', sensor_type, 'unit', unit, 'latestValue', latest_value,
           'lastReadingAt', strftime(last_reading_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
           'latestIsAnomaly', latest_is_anomaly, 'activeAlerts', active_alerts, 'sensorStatus', sensor_status,
           'isActive', is_active)) AS VARCHAR) AS record
FROM status
