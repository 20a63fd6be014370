-- Every alert after the requests: an open alert's first request resolves it at the request time,
-- taking the request's notes when given.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY requested_at, request_id) AS rn
    FROM alert_resolution
), firsts AS (
    SELECT alert_id, requested_at, notes, request_id FROM ordered WHERE rn = 1
)
SELECT a.alert_id, a.sensor_id, a.alert_type_id, a.alert_raised_at,
       CASE WHEN NOT a.is_resolved AND f.request_id IS NOT NULL THEN f.requested_at ELSE a.alert_resolved_at END
           AS alert_resolved_at,
       a.is_resolved OR f.request_id IS NOT NULL AS is_resolved,
       CASE WHEN NOT a.is_resolved AND f.request_id IS NOT NULL THEN coalesce(f.notes, a.notes) ELSE a.notes END
           AS notes
FROM alert a LEFT JOIN firsts f ON a.alert_id = f.alert_id
