-- Per active sensor and UTC date, over 15-minute slots from 2024-04-24 00:00 to 2024-05-01 00:00 (slots that start
-- before the end): expected slots, slots holding a reading and the uptime percent (half up, 2 places).
WITH grid AS (
    SELECT s.sensor_id, g.tick_at
    FROM sensor s,
         generate_series(TIMESTAMPTZ '2024-04-24 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00',
                         INTERVAL 15 MINUTE) AS g(tick_at)
    WHERE s.is_active AND g.tick_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
), marked AS (
    SELECT g.sensor_id, CAST(g.tick_at AT TIME ZONE 'UTC' AS DATE) AS slot_date,
           EXISTS (SELECT 1 FROM sensor_reading r WHERE r.sensor_id = g.sensor_id AND r.reading_at >= g.tick_at
                   AND r.reading_at < g.tick_at + INTERVAL 15 MINUTE) AS seen
    FROM grid g
), daily AS (
    SELECT sensor_id, slot_date, count(*) AS expected_slots, count(*) FILTER (WHERE seen) AS observed_slots
    FROM marked GROUP BY 1, 2
)
SELECT sensor_id, slot_date, expected_slots, observed_slots,
       CAST(CAST((20000 * observed_slots + expected_slots) // (2 * expected_slots) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(5, 2)) AS uptime_pct
FROM daily
