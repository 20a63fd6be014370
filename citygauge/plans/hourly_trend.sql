-- Hourly city-type series with rolling means over 24 and 168 rows, deltas against 1 and 24 rows back,
-- and the percentile rank of the hourly mean within its UTC date. Means are half up to 6 places.
WITH h AS (
    SELECT c.city_id, c.city_name, t.sensor_type_id, t.type_code, t.unit,
           date_trunc('hour', r.reading_at AT TIME ZONE 'UTC') AS hour_utc,
           sum(CAST(r.reading_value * 10000 AS HUGEINT)) AS s4, count(*) AS reading_count,
           min(r.reading_value) AS hourly_min, max(r.reading_value) AS hourly_max,
           count(*) FILTER (WHERE r.is_anomaly) AS anomaly_count
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    GROUP BY 1, 2, 3, 4, 5, 6
), m AS (
    SELECT *, sign(s4) * ((2 * abs(s4) * 100 + reading_count) // (2 * reading_count)) AS avg_units
    FROM h
), w AS (
    SELECT *,
           sum(avg_units) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc
                                ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS s24,
           count(*) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc
                          ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS n24,
           sum(avg_units) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc
                                ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS s168,
           count(*) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc
                          ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS n168,
           lag(avg_units, 1) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc) AS prev1,
           lag(avg_units, 24) OVER (PARTITION BY city_id, sensor_type_id ORDER BY hour_utc) AS prev24,
           percent_rank() OVER (PARTITION BY city_id, sensor_type_id, CAST(hour_utc AS DATE)
                                ORDER BY avg_units) AS daily_percentile_rank
    FROM m
)
SELECT city_id, city_name, sensor_type_id, type_code, unit, hour_utc AT TIME ZONE 'UTC' AS hour_bucket,
       CAST(CAST(avg_units AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS hourly_avg,
       hourly_min, hourly_max, reading_count, anomaly_count,
       CAST(CAST(sign(s24) * ((2 * abs(s24) + n24) // (2 * n24)) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6))
           AS rolling_24_avg,
       CAST(CAST(sign(s168) * ((2 * abs(s168) + n168) // (2 * n168)) AS DECIMAL(38, 0)) * 0.000001
           AS DECIMAL(38, 6)) AS rolling_168_avg,
       CAST(CAST(avg_units - prev1 AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS hoh_delta,
       CAST(CAST(avg_units - prev24 AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS dod_delta,
       daily_percentile_rank
FROM w
