-- Four facets of the event documents of the 7 days before 2024-05-01, in one row: by city (busiest first),
-- by type (most anomalies first), the value histogram and the summary (empty when nothing matches).
WITH e AS (
    SELECT metadata.city AS city, metadata.type AS type, value, coalesce(is_anomaly, false) AS anom
    FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
), c AS (
    SELECT list({'city': city, 'count': n, 'avg': a} ORDER BY n DESC, city NULLS FIRST) AS by_city
    FROM (SELECT city, count(*) AS n, avg(value) AS a FROM e GROUP BY city)
), t AS (
    SELECT list({'type': type, 'count': n, 'anomalies': k} ORDER BY k DESC, type NULLS FIRST) AS by_type
    FROM (SELECT type, count(*) AS n, count(*) FILTER (WHERE anom) AS k FROM e GROUP BY type)
), h AS (
    SELECT list({'bucket': bucket, 'count': n}
                ORDER BY CASE WHEN bucket = '500+' THEN 1e9 ELSE CAST(bucket AS DOUBLE) END) AS value_histogram
    FROM (SELECT CASE WHEN value >= 0 AND value < 50 THEN '0' WHEN value >= 50 AND value < 100 THEN '50'
                      WHEN value >= 100 AND value < 150 THEN '100' WHEN value >= 150 AND value < 200 THEN '150'
                      WHEN value >= 200 AND value < 300 THEN '200' WHEN value >= 300 AND value < 500 THEN '300'
                      ELSE '500+' END AS bucket, count(*) AS n
          FROM e GROUP BY 1)
), s AS (
    SELECT CASE WHEN count(*) > 0
                THEN [{'total_readings': count(*), 'total_anomalies': count(*) FILTER (WHERE anom),
                       'overall_avg': avg(value)}]
                ELSE [] END AS summary
    FROM e
)
SELECT coalesce(c.by_city, []) AS by_city, coalesce(t.by_type, []) AS by_type,
       coalesce(h.value_histogram, []) AS value_histogram, s.summary
FROM c, t, h, s
