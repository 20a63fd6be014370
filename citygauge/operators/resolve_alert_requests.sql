-- Per resolution request, in (requested_at, request_id) order: confirmed (first request of an open alert),
-- already_resolved or not_found, with confirmation details.
WITH firsts AS (
    SELECT alert_id, arg_min(request_id, (requested_at, request_id)) AS first_request FROM alert_resolution GROUP BY 1
)
SELECT q.request_id, q.alert_id,
       CASE WHEN a.alert_id IS NULL THEN 'not_found'
            WHEN a.is_resolved OR q.request_id <> f.first_request THEN 'already_resolved'
            ELSE 'confirmed' END AS outcome,
       CASE WHEN a.alert_id IS NOT NULL AND NOT a.is_resolved AND q.request_id = f.first_request THEN true END
           AS is_resolved,
       CASE WHEN a.alert_id IS NOT NULL AND NOT a.is_resolved AND q.request_id = f.first_request
            THEN q.requested_at END AS alert_resolved_at,
       CASE WHEN a.alert_id IS NOT NULL AND NOT a.is_resolved AND q.request_id = f.first_request
            THEN s.sensor_code END AS sensor_code,
       CASE WHEN a.alert_id IS NOT NULL AND NOT a.is_resolved AND q.request_id = f.first_request
            THEN t.type_name END AS type_name
FROM alert_resolution q
LEFT JOIN alert a ON q.alert_id = a.alert_id
LEFT JOIN firsts f ON q.alert_id = f.alert_id
LEFT JOIN sensor s ON a.sensor_id = s.sensor_id
LEFT JOIN alert_type t ON a.alert_type_id = t.alert_type_id
