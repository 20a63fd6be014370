-- Readings repeating an earlier ingest: same sensor, time, value and payload (null payloads alike);
-- every copy but the lowest id, with the first id and the number of copies.
WITH g AS (
    SELECT reading_id, sensor_id, reading_at,
           min(reading_id) OVER k AS first_reading_id, count(*) OVER k AS copies
    FROM sensor_reading
    WINDOW k AS (PARTITION BY sensor_id, reading_at, reading_value, raw_payload)
)
SELECT reading_id, sensor_id, reading_at, first_reading_id, copies FROM g
WHERE copies > 1 AND reading_id <> first_reading_id
