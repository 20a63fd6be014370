-- Event documents of the 7 days before 2024-05-01 per city code: count and mean value.
SELECT metadata.city AS city, count(*) AS count, avg(value) AS avg
FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
GROUP BY 1 ORDER BY count DESC
