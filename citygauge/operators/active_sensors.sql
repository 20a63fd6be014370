-- Active registry documents, all fields as stored, by city name (null first) then sensor code.
SELECT * FROM sensor_registry WHERE is_active
ORDER BY city.name NULLS FIRST, sensor_code NULLS FIRST
