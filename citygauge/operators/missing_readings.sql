-- 15-minute slots of 2024-04-30 00:00 .. 2024-05-01 00:15 UTC in which an active sensor sent no reading.
SELECT s.sensor_id, g.tick_at AS slot_start
FROM sensor s,
     generate_series(TIMESTAMPTZ '2024-04-30 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00',
                     INTERVAL 15 MINUTE) AS g(tick_at)
WHERE s.is_active
  AND NOT EXISTS (SELECT 1 FROM sensor_reading r
                  WHERE r.sensor_id = s.sensor_id AND r.reading_at >= g.tick_at
                    AND r.reading_at < g.tick_at + INTERVAL 15 MINUTE)
