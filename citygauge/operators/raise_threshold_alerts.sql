-- One alert per reading above the lowest critical level registered for its sensor's code.
WITH level AS (
    SELECT s.sensor_id, min(TRY_CAST(round(TRY_CAST(r.thresholds.critical::VARCHAR AS DECIMAL(38,18)), 4) AS DECIMAL(18,4))) AS threshold
    FROM sensor s JOIN sensor_registry r ON upper(rtrim(s.sensor_code)) = upper(rtrim(r.sensor_code))
    GROUP BY s.sensor_id
)
SELECT -1 - r.reading_id AS alert_id, r.reading_id, r.sensor_id,
       (SELECT min(alert_type_id) FROM alert_type WHERE upper(rtrim(type_name)) = 'THRESHOLD_BREACH') AS alert_type_id,
       r.reading_value AS trigger_value, threshold AS threshold_value, r.reading_at AS alert_raised_at, false AS is_resolved
FROM sensor_reading r JOIN level USING (sensor_id)
WHERE r.reading_value > threshold
