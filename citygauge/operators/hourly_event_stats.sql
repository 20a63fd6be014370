-- Event documents of the 24 hours before 2024-05-01 per city, type and UTC hour, rounded half to even.
SELECT metadata.city AS city, metadata.type AS sensor_type,
       date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       round_even(avg(value), 2) AS avg_value, round_even(min(value), 2) AS min_value,
       round_even(max(value), 2) AS max_value, count(*) AS reading_count,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       round_even(100.0 * count(*) FILTER (WHERE is_anomaly) / count(*), 2) AS anomaly_rate_pct
FROM sensor_event
WHERE "timestamp" >= TIMESTAMPTZ '2024-04-30 00:00:00+00'
GROUP BY 1, 2, 3
ORDER BY city NULLS FIRST, sensor_type NULLS FIRST, hour DESC
