-- Anomalous events joined to every registry document with the same code, with the critical-threshold test.
SELECT e."timestamp", e.value, r.description, r.city, r.thresholds,
       CASE WHEN e.value IS NULL THEN false
            WHEN r.thresholds.critical IS NULL THEN true
            ELSE e.value > r.thresholds.critical END AS exceeded_critical
FROM sensor_event e JOIN sensor_registry r ON r.sensor_code = e.metadata.sensor_code
WHERE e.is_anomaly
ORDER BY e."timestamp" DESC
