-- Ticks every 15 minutes from 2024-04-30 00:00 to 2024-05-01 00:00 UTC for every active sensor.
SELECT s.sensor_id, g.tick_at
FROM sensor s,
     generate_series(TIMESTAMPTZ '2024-04-30 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00',
                     INTERVAL 15 MINUTE) AS g(tick_at)
WHERE s.is_active
