-- City health over the 24 hours before 2024-05-01: per-type means (half up, 6 places) and anomalies,
-- alerts raised in the window, the score and its dense rank.
WITH r AS (
    SELECT s.city_id, t.type_code, CAST(r.reading_value * 10000 AS HUGEINT) AS v4, r.is_anomaly
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type t ON s.sensor_type_id = t.sensor_type_id
    WHERE r.reading_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
), per_type AS (
    SELECT city_id, type_code, sum(v4) AS s4, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS anomalies
    FROM r WHERE type_code IN ('AIR_QUALITY', 'TRAFFIC', 'NOISE') GROUP BY 1, 2
), means AS (
    SELECT city_id, type_code, anomalies,
           CAST(CAST(sign(s4) * ((2 * abs(s4) * 100 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.000001
                AS DECIMAL(38, 6)) AS avg6
    FROM per_type
), al AS (
    SELECT s.city_id, count(*) AS total, count(*) FILTER (WHERE NOT a.is_resolved) AS open_n
    FROM alert a JOIN sensor s ON a.sensor_id = s.sensor_id
    WHERE a.alert_raised_at >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
    GROUP BY 1
), scored AS (
    SELECT c.city_id, c.city_name, co.country_name,
           aq.avg6 AS air_quality_avg, aq.anomalies AS air_quality_anomalies,
           tr.avg6 AS traffic_avg, tr.anomalies AS traffic_anomalies,
           no.avg6 AS noise_avg, no.anomalies AS noise_anomalies,
           coalesce(al.total, 0) AS total_alerts_24h, coalesce(al.open_n, 0) AS open_alerts,
           CAST(greatest(0, 100 - 5 * coalesce(aq.anomalies, 0) - 3 * coalesce(tr.anomalies, 0)
                         - 2 * coalesce(no.anomalies, 0) - 10 * coalesce(al.open_n, 0)) AS INTEGER) AS health_score
    FROM city c
    JOIN country co ON c.country_id = co.country_id
    LEFT JOIN means aq ON aq.city_id = c.city_id AND aq.type_code = 'AIR_QUALITY'
    LEFT JOIN means tr ON tr.city_id = c.city_id AND tr.type_code = 'TRAFFIC'
    LEFT JOIN means no ON no.city_id = c.city_id AND no.type_code = 'NOISE'
    LEFT JOIN al ON al.city_id = c.city_id
)
SELECT *, CAST(dense_rank() OVER (ORDER BY health_score DESC) AS INTEGER) AS health_rank FROM scored
