-- Daily figures per city, sensor type and measurement, with the engine's own interpolated percentiles.
WITH v AS (
    SELECT metadata.city AS city, metadata.type AS sensor_type, (timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
           unnest(map_entries(raw)) AS e
    FROM sensor_event
)
SELECT city, sensor_type, event_date, e.key AS measure, count(*) AS value_count, avg(e.value) AS avg_value,
       min(e.value) AS min_value, max(e.value) AS max_value, quantile_cont(e.value, 0.5) AS median,
       quantile_cont(e.value, 0.95) AS p95
FROM v WHERE isfinite(e.value) GROUP BY ALL
