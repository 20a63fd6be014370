-- Accepted decoded readings shaped like the reading table: reading_id is bit 62 set on the message id,
-- the UTC hour and date are derived, is_anomaly starts false, raw_payload is the body.
WITH decoded AS (
    WITH parsed AS (
        SELECT message_id, enqueued_at, body,
               CASE WHEN json_valid(body) THEN json_type(body) END AS kind,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
        FROM reading_message
    ), keyed AS (
        SELECT *,
               list_filter(keys, lambda k: lower(k) IN ('sensor_code', 'sensorcode'))[1] AS code_key,
               list_filter(keys, lambda k: lower(k) = 'value')[1] AS value_key,
               list_filter(keys, lambda k: lower(k) = 'timestamp')[1] AS time_key
        FROM parsed
    ), fields AS (
        SELECT *,
               json_extract_string(body, '$."' || code_key || '"') AS code,
               json_extract(body, '$."' || value_key || '"') AS value_json,
               json_extract(body, '$."' || time_key || '"') AS time_json
        FROM keyed
    ), typed AS (
        SELECT *,
               value_json IS NULL OR json_type(value_json) = 'NULL' AS value_absent,
               time_json IS NULL OR json_type(time_json) = 'NULL' AS time_absent,
               json_type(value_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS value_number,
               CASE WHEN json_type(time_json) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(time_json, '$'),
                         '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
                    THEN try_cast(json_extract_string(time_json, '$') AS TIMESTAMPTZ) END AS device_at
        FROM fields
    )
    SELECT message_id,
           CASE WHEN kind = 'OBJECT' THEN upper(rtrim(code)) END AS sensor_code,
           CASE WHEN kind = 'OBJECT' AND NOT value_absent AND value_number
                THEN CAST(round(try_cast(CAST(value_json AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(18, 4)) END
               AS reading_value,
           CASE WHEN kind = 'OBJECT' THEN CASE WHEN time_absent THEN enqueued_at ELSE device_at END END AS reading_at,
           body AS raw_payload,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (NOT value_absent AND NOT value_number) OR (NOT time_absent AND device_at IS NULL) THEN 'malformed'
                WHEN value_absent THEN 'missing_value' END AS reject_reason
    FROM typed
    WHERE kind IS DISTINCT FROM 'NULL'
      AND NOT (coalesce(kind = 'OBJECT', false) AND (code IS NULL OR trim(code) = ''))
), active AS (
    SELECT upper(rtrim(sensor_code)) AS code, min(sensor_id) AS sensor_id FROM sensor WHERE is_active GROUP BY 1
)
SELECT d.message_id, d.message_id + 4611686018427387904 AS reading_id, a.sensor_id, d.reading_value, d.reading_at,
       CAST(hour(d.reading_at AT TIME ZONE 'UTC') AS INTEGER) AS reading_hour,
       CAST(d.reading_at AT TIME ZONE 'UTC' AS DATE) AS reading_date, d.raw_payload, false AS is_anomaly
FROM decoded d JOIN active a ON d.sensor_code = a.code
WHERE d.reject_reason IS NULL
