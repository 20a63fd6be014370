-- Number of readings matching the reading search with no filters: all readings with a sensor, type and city.
SELECT count(*) AS total_count
FROM sensor_reading r
JOIN sensor s ON r.sensor_id = s.sensor_id
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
JOIN city c ON s.city_id = c.city_id
