-- One row per element of each bulk body that is a JSON array: code when it is a string, value as
-- decimal(18,4) from a number or a numeric string, ISO-8601 device time, and the element's JSON.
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
