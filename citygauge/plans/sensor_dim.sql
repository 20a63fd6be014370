-- The denormalised sensor dimension: sensor, type, city and country joined (inner), inactive sensors kept.
SELECT s.sensor_id, s.sensor_code, s.is_active, s.sensor_type_id, t.type_code, t.unit, c.city_id, c.city_name,
       co.country_id, co.country_code, co.country_name
FROM sensor s
JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
JOIN city c ON s.city_id = c.city_id
JOIN country co ON c.country_id = co.country_id
