-- Per bulk payload: successful, failed and skipped elements and the status. Blank bodies are rejected;
-- an element is skipped without a code or value, failed when no active sensor has its code
-- (upper-cased, trailing spaces removed), else successful.
WITH arrays AS (
    SELECT payload_id, body FROM bulk_payload
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), elements AS (
    SELECT payload_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM arrays
), f AS (
    SELECT payload_id, json_extract(body, '$[' || position || '].sensor_code') AS code_json,
           json_extract(body, '$[' || position || '].value') AS value_json
    FROM elements
), parsed AS (
    SELECT payload_id,
           CASE WHEN json_type(code_json) = 'VARCHAR' THEN json_extract_string(code_json, '$') END AS code,
           CASE WHEN json_type(value_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN try_cast(round(try_cast(CAST(value_json AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(18, 4))
                WHEN json_type(value_json) = 'VARCHAR'
                     THEN try_cast(round(try_cast(json_extract_string(value_json, '$') AS DECIMAL(38, 12)), 4)
                                   AS DECIMAL(18, 4)) END AS value
    FROM f
), active AS (
    SELECT DISTINCT upper(rtrim(sensor_code)) AS code FROM sensor WHERE is_active
), outcomes AS (
    SELECT p.payload_id,
           CASE WHEN p.code IS NULL OR p.value IS NULL THEN 'skipped'
                WHEN a.code IS NULL THEN 'failed' ELSE 'success' END AS outcome
    FROM parsed p LEFT JOIN active a ON upper(rtrim(p.code)) = a.code
), counts AS (
    SELECT payload_id, count(*) FILTER (WHERE outcome = 'success') AS s,
           count(*) FILTER (WHERE outcome = 'failed') AS f, count(*) FILTER (WHERE outcome = 'skipped') AS k
    FROM outcomes GROUP BY 1
)
SELECT b.payload_id,
       CASE WHEN b.body IS NULL OR trim(b.body) = '' THEN 0 ELSE coalesce(c.s, 0) END AS success_count,
       CASE WHEN b.body IS NULL OR trim(b.body) = '' THEN 0 ELSE coalesce(c.f, 0) END AS failed_count,
       CASE WHEN b.body IS NULL OR trim(b.body) = '' THEN 0 ELSE coalesce(c.k, 0) END AS skipped_count,
       CASE WHEN b.body IS NULL OR trim(b.body) = '' THEN 'rejected'
            WHEN coalesce(c.f, 0) > 0 THEN 'partial' ELSE 'ok' END AS status
FROM bulk_payload b LEFT JOIN counts c ON b.payload_id = c.payload_id
