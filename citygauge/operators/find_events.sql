-- AIR_QUALITY events with a value at or below 100 since 2024-04-24, newest first.
SELECT "timestamp", metadata.sensor_code AS sensor_code, value, is_anomaly
FROM sensor_event
WHERE metadata.type = 'AIR_QUALITY' AND value IS NOT NULL AND value <= 100
  AND "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
ORDER BY "timestamp" DESC
