-- Event documents kept by the 30-day retention at 2024-05-01: timestamp at or after 2024-04-01 00:00 UTC.
SELECT * FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
