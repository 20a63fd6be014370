-- Totals of the event documents of the 7 days before 2024-05-01; no row when none match.
SELECT count(*) AS total_readings, count(*) FILTER (WHERE is_anomaly) AS total_anomalies, avg(value) AS overall_avg
FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
HAVING count(*) > 0
