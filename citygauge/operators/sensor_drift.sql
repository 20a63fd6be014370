-- Daily means against those of same-type sensors within 1,000 m, from all pairs of sensors.
WITH d AS (
    SELECT sensor_id, (reading_at AT TIME ZONE 'UTC')::DATE AS day, avg(reading_value::DOUBLE) AS mean
    FROM sensor_reading GROUP BY ALL
), p AS (
    SELECT sensor_id, sensor_type_id, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng
    FROM sensor WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
    SELECT a.sensor_id, b.sensor_id AS other
    FROM p a JOIN p b ON a.sensor_type_id = b.sensor_type_id AND a.sensor_id <> b.sensor_id
    WHERE 2 * 6378100 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) <= 1000
), diff AS (
    SELECT d.sensor_id, d.day, any_value(d.mean) - avg(o.mean) AS diff
    FROM d JOIN near USING (sensor_id) JOIN d o ON o.sensor_id = near.other AND o.day = d.day
    GROUP BY d.sensor_id, d.day
)
SELECT sensor_id, count(*) AS compared_days, avg(diff) AS mean_difference,
       regr_slope(diff, day - DATE '2024-01-01') AS drift_per_day
FROM diff GROUP BY sensor_id HAVING count(*) >= 2
