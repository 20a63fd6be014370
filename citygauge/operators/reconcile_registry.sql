-- Issues between sensors and registry documents, compared pair by pair.
WITH s AS (
    SELECT upper(rtrim(sensor_code, ' ')) AS code, type_code, is_active, upper(rtrim(city_name, ' ')) AS city
    FROM sensor LEFT JOIN sensor_type USING (sensor_type_id) LEFT JOIN city USING (city_id)
), d AS (
    SELECT upper(rtrim(sensor_code, ' ')) AS code, sensor_type, is_active, upper(rtrim(city.name, ' ')) AS city
    FROM sensor_registry
), sn AS (SELECT code, count(*) AS n FROM s GROUP BY code
), dn AS (SELECT code, count(*) AS n FROM d GROUP BY code
), codes AS (
    SELECT coalesce(sn.code, dn.code) AS code, coalesce(sn.n, 0) AS sensors, coalesce(dn.n, 0) AS documents
    FROM sn FULL JOIN dn ON sn.code = dn.code
), issues AS (
    SELECT code, 'no_document' AS issue FROM codes WHERE documents = 0
    UNION ALL SELECT code, 'no_sensor' FROM codes WHERE sensors = 0
    UNION ALL SELECT code, 'repeated_sensor' FROM codes WHERE sensors > 1
    UNION ALL SELECT code, 'repeated_document' FROM codes WHERE documents > 1
    UNION ALL SELECT DISTINCT s.code, 'type' FROM s JOIN d ON s.code = d.code WHERE s.type_code <> d.sensor_type
    UNION ALL SELECT DISTINCT s.code, 'active' FROM s JOIN d ON s.code = d.code WHERE s.is_active <> d.is_active
    UNION ALL SELECT DISTINCT s.code, 'city' FROM s JOIN d ON s.code = d.code WHERE s.city <> d.city
)
SELECT i.code AS sensor_code, i.issue, c.sensors AS sensor_count, c.documents AS document_count
FROM issues i JOIN codes c ON i.code IS NOT DISTINCT FROM c.code
