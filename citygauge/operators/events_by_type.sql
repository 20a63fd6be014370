-- Event documents of the 7 days before 2024-05-01 per sensor type: count and anomalies.
SELECT metadata.type AS type, count(*) AS count, count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
GROUP BY 1 ORDER BY anomalies DESC
