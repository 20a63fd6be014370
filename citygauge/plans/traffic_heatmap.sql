-- Traffic readings of the 30 days before 2024-05-01 by UTC weekday, hour and city name:
-- mean and peak rounded half away from zero to whole numbers (integer arithmetic), sample count, period of day.
WITH traffic AS (
    SELECT r.reading_at AT TIME ZONE 'UTC' AS t, CAST(r.reading_value * 10000 AS HUGEINT) AS v4, r.reading_value,
           rtrim(c.city_name) AS city_name
    FROM sensor_reading r
    JOIN sensor s ON r.sensor_id = s.sensor_id
    JOIN sensor_type ty ON s.sensor_type_id = ty.sensor_type_id
    JOIN city c ON s.city_id = c.city_id
    WHERE ty.type_code = 'TRAFFIC' AND r.reading_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), grouped AS (
    SELECT dayname(t) AS day_of_week, CAST(dayofweek(t) + 1 AS INTEGER) AS day_num, CAST(hour(t) AS INTEGER) AS hour_of_day,
           city_name, sum(v4) AS s4, count(*) AS sample_count, max(reading_value) AS peak
    FROM traffic GROUP BY 1, 2, 3, 4
)
SELECT day_of_week, day_num, hour_of_day, city_name,
       CAST(sign(s4) * ((2 * abs(s4) + sample_count * 10000) // (2 * sample_count * 10000)) AS DECIMAL(18, 0)) AS avg_traffic,
       CAST(round(peak, 0) AS DECIMAL(18, 0)) AS peak_traffic,
       sample_count,
       CASE WHEN hour_of_day BETWEEN 6 AND 9 THEN 'MORNING_PEAK'
            WHEN hour_of_day BETWEEN 16 AND 19 THEN 'EVENING_PEAK'
            WHEN hour_of_day >= 22 OR hour_of_day <= 5 THEN 'OFF_PEAK'
            ELSE 'SHOULDER' END AS period_type
FROM grouped
ORDER BY day_num, hour_of_day, city_name
