-- Values of the 7 days before 2024-05-01 in buckets [0,50), [50,100), [100,150), [150,200), [200,300), [300,500);
-- everything else, including negative and null values, in '500+'.
WITH b AS (
    SELECT CASE WHEN value >= 0 AND value < 50 THEN '0' WHEN value >= 50 AND value < 100 THEN '50'
                WHEN value >= 100 AND value < 150 THEN '100' WHEN value >= 150 AND value < 200 THEN '150'
                WHEN value >= 200 AND value < 300 THEN '200' WHEN value >= 300 AND value < 500 THEN '300'
                ELSE '500+' END AS bucket
    FROM sensor_event WHERE "timestamp" >= TIMESTAMPTZ '2024-04-24 00:00:00+00'
)
SELECT bucket, count(*) AS count FROM b GROUP BY 1
ORDER BY CASE WHEN bucket = '500+' THEN 1e9 ELSE CAST(bucket AS DOUBLE) END
