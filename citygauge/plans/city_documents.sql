-- One document per city: its active sensors with an existing type, by id, each with its latest reading
-- (greatest time, ties to the greatest id); null when the city has no such sensor.
WITH latest AS (
    SELECT sensor_id,
           arg_max({'reading_value': reading_value, 'reading_at': reading_at, 'is_anomaly': is_anomaly},
                   (reading_at, reading_id)) AS latest_reading
    FROM sensor_reading GROUP BY sensor_id
), members AS (
    SELECT s.city_id, s.sensor_id, s.sensor_code, t.type_code AS sensor_type, l.latest_reading
    FROM sensor s
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    LEFT JOIN latest l ON s.sensor_id = l.sensor_id
    WHERE s.is_active
), docs AS (
    SELECT city_id, list({'sensor_id': sensor_id, 'sensor_code': sensor_code, 'sensor_type': sensor_type,
                          'latest_reading': latest_reading} ORDER BY sensor_id) AS sensors
    FROM members GROUP BY city_id
)
SELECT c.city_id, c.city_name, d.sensors FROM city c LEFT JOIN docs d ON c.city_id = d.city_id
