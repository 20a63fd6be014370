-- Bulk ingest element by element: successful elements (code and value present, active sensor) are scored
-- against the stored readings plus all other successful elements at their device time (else receive time).
WITH shredded AS (
    WITH arrays AS (
        SELECT payload_id, body FROM bulk_payload
        WHERE json_valid(body) AND json_type(body) = 'ARRAY'
    ), elements AS (
        SELECT payload_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM arrays
    ), e AS (
        SELECT payload_id, CAST(position AS INTEGER) AS position, json_extract(body, '$[' || position || ']') AS el
        FROM elements
    ), f AS (
        SELECT payload_id, position, el,
               json_extract(el, '$.sensor_code') AS code_json, json_extract(el, '$.value') AS value_json,
               json_extract(el, '$.timestamp') AS time_json
        FROM e
    )
    SELECT payload_id, position,
           CASE WHEN json_type(code_json) = 'VARCHAR' THEN json_extract_string(code_json, '$') END AS sensor_code,
           CASE WHEN json_type(value_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN try_cast(round(try_cast(CAST(value_json AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(18, 4))
                WHEN json_type(value_json) = 'VARCHAR'
                     THEN try_cast(round(try_cast(json_extract_string(value_json, '$') AS DECIMAL(38, 12)), 4)
                                   AS DECIMAL(18, 4)) END AS value,
           CASE WHEN json_type(time_json) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(time_json, '$'),
                     '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
                THEN try_cast(json_extract_string(time_json, '$') AS TIMESTAMPTZ) END AS device_at,
           CAST(el AS VARCHAR) AS raw_element
    FROM f
), elements AS (
    SELECT s.*, coalesce(s.device_at, b.received_at) AS reading_at,
           2305843009213693952 + s.payload_id * 1048576 + s.position AS row_key
    FROM shredded s JOIN bulk_payload b ON s.payload_id = b.payload_id
    WHERE b.body IS NOT NULL AND trim(b.body) <> ''
), active_codes AS (
    SELECT upper(rtrim(sensor_code)) AS code, min(sensor_id) AS sensor_id FROM sensor WHERE is_active GROUP BY 1
), labelled AS (
    SELECT e.*, a.sensor_id AS resolved_id,
           CASE WHEN e.sensor_code IS NULL OR e.value IS NULL THEN 'skipped'
                WHEN a.sensor_id IS NULL THEN 'failed' ELSE 'success' END AS outcome
    FROM elements e LEFT JOIN active_codes a ON upper(rtrim(e.sensor_code)) = a.code
), accepted AS (
    SELECT row_key, resolved_id AS sensor_id, reading_at, value AS reading_value FROM labelled
    WHERE outcome = 'success'
), pool AS (
    SELECT NULL::BIGINT AS row_key, sensor_id, reading_at, CAST(reading_value * 10000 AS HUGEINT) AS v4
    FROM sensor_reading
    UNION ALL
    SELECT row_key, sensor_id, reading_at, CAST(reading_value * 10000 AS HUGEINT) FROM accepted
), w AS (
    SELECT row_key, sensor_id, v4, count(*) OVER win AS n, sum(v4) OVER win AS s4, sum(v4 * v4) OVER win AS q8
    FROM pool
    WINDOW win AS (PARTITION BY sensor_id ORDER BY reading_at
                   RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), f AS (
    SELECT *,
           CASE WHEN n > 0 THEN sign(s4) * ((2 * abs(s4) + n) // (2 * n)) END AS mean4,
           CASE WHEN n >= 2 THEN round(sqrt(greatest(CAST(n * q8 - s4 * s4 AS DOUBLE), 0)
                                            / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE)) / 1e8), 4) END AS std
    FROM w
), flags AS (
    SELECT row_key, sensor_id,
           coalesce(std > 0 AND abs(v4 - mean4) > 3 * CAST(round(std * 10000) AS HUGEINT), false) AS is_anomaly
    FROM f WHERE row_key IS NOT NULL
), kind AS (
    SELECT min(alert_type_id) AS alert_type_id FROM alert_type WHERE upper(rtrim(type_name)) = 'ANOMALY_DETECTED'
)
SELECT l.payload_id, l.position, l.outcome,
       CASE WHEN l.outcome = 'success' THEN l.row_key END AS reading_id,
       fl.sensor_id, l.reading_at, fl.is_anomaly,
       coalesce(fl.is_anomaly AND k.alert_type_id IS NOT NULL, false) AS alert_raised
FROM labelled l LEFT JOIN flags fl ON l.row_key = fl.row_key CROSS JOIN kind k
