-- First page (50 rows) of all readings with a sensor, type and city, newest first.
SELECT r.reading_id, s.sensor_code, c.city_name, t.type_code AS sensor_type, t.unit, r.reading_value,
       r.reading_at, r.is_anomaly, r.raw_payload
FROM sensor_reading r
JOIN sensor s ON r.sensor_id = s.sensor_id
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
JOIN city c ON s.city_id = c.city_id
ORDER BY r.reading_at DESC, r.reading_id DESC
LIMIT 50
