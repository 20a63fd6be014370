-- Each reading against its sensor's readings in [t - 24 h, t): mean and sample deviation rounded half up
-- to 4 places (exact sums of scaled integers), flagged when std > 0 and |value - mean| > 3 * std.
WITH w AS (
    SELECT reading_id, sensor_id, reading_at, reading_value, CAST(reading_value * 10000 AS HUGEINT) AS v4,
           count(*) OVER win AS n,
           sum(CAST(reading_value * 10000 AS HUGEINT)) OVER win AS s4,
           sum(CAST(reading_value * 10000 AS HUGEINT) * CAST(reading_value * 10000 AS HUGEINT)) OVER win AS q8
    FROM sensor_reading
    WINDOW win AS (PARTITION BY sensor_id ORDER BY reading_at
                   RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), f AS (
    SELECT *,
           CASE WHEN n > 0 THEN sign(s4) * ((2 * abs(s4) + n) // (2 * n)) END AS mean4,
           CASE WHEN n >= 2 THEN round(sqrt(greatest(CAST(n * q8 - s4 * s4 AS DOUBLE), 0)
                                            / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE)) / 1e8), 4) END AS std
    FROM w
)
SELECT reading_id, sensor_id, reading_at, reading_value,
       CAST(CAST(mean4 AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4)) AS baseline_mean,
       CAST(std AS DECIMAL(18, 4)) AS baseline_std,
       coalesce(std > 0 AND abs(v4 - mean4) > 3 * CAST(round(std * 10000) AS HUGEINT), false) AS is_anomaly
FROM f
