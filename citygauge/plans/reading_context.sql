-- Readings of the 24 hours before 2024-05-01 in context, per sensor ordered by time then id: neighbours,
-- 3-row and cumulative means (half up, 6 places, integer arithmetic), 48-row sample deviation, trend, z-score.
WITH r AS (
    SELECT r.reading_id, r.sensor_id, s.sensor_code, c.city_name, t.type_code AS sensor_type, r.reading_at,
           r.reading_value, r.is_anomaly, CAST(r.reading_value * 10000 AS HUGEINT) AS v4
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    WHERE r.reading_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
), w AS (
    SELECT *,
           lag(reading_value, 1) OVER o AS prev_reading,
           lag(reading_value, 2) OVER o AS prev2_reading,
           lead(reading_value, 1) OVER o AS next_reading,
           sum(v4) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(*) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
           sum(v4) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sc,
           count(*) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nc,
           stddev_samp(CAST(reading_value AS DOUBLE)) OVER (o ROWS BETWEEN 47 PRECEDING AND CURRENT ROW)
               AS rolling48_std
    FROM r
    WINDOW o AS (PARTITION BY sensor_id ORDER BY reading_at, reading_id)
), m AS (
    SELECT *, sign(s3) * ((2 * abs(s3) * 100 + n3) // (2 * n3)) AS r3,
           sign(sc) * ((2 * abs(sc) * 100 + nc) // (2 * nc)) AS rc
    FROM w
)
SELECT reading_id, sensor_code, city_name, sensor_type, reading_at, reading_value, is_anomaly,
       prev_reading, prev2_reading, next_reading,
       CAST(CAST(r3 AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS rolling3_avg,
       CAST(CAST(rc AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS cumulative_avg,
       rolling48_std,
       CAST(CAST(v4 * 100 - rc AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS deviation_from_baseline,
       CASE WHEN reading_value > prev_reading THEN 'RISING' WHEN reading_value < prev_reading THEN 'FALLING'
            ELSE 'STABLE' END AS trend_direction,
       CASE WHEN rolling48_std IS NULL OR rolling48_std = 0 THEN 0.0
            ELSE round(CAST(v4 * 100 - r3 AS DOUBLE) / 1e6 / rolling48_std, 3) END AS z_score
FROM m
