-- Every violation of the relational schema's constraints: not null, primary key, unique (text ignoring case
-- and trailing spaces), foreign key, text length and severity range; row_id is the row's first column.
SELECT col0 AS table_name, col1 AS constraint_name, col2 AS column_name, col3 AS row_id FROM (
SELECT 'country', 'not_null', 'country_id', CAST(country_id AS BIGINT) FROM country WHERE country_id IS NULL
UNION
SELECT 'country', 'not_null', 'country_code', CAST(country_id AS BIGINT) FROM country WHERE country_code IS NULL
UNION
SELECT 'country', 'not_null', 'country_name', CAST(country_id AS BIGINT) FROM country WHERE country_name IS NULL
UNION
SELECT 'country', 'primary_key', 'country_id', CAST(country_id AS BIGINT) FROM country WHERE country_id IN (SELECT country_id FROM country WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1)
UNION
SELECT 'city', 'not_null', 'city_id', CAST(city_id AS BIGINT) FROM city WHERE city_id IS NULL
UNION
SELECT 'city', 'not_null', 'city_name', CAST(city_id AS BIGINT) FROM city WHERE city_name IS NULL
UNION
SELECT 'city', 'not_null', 'country_id', CAST(city_id AS BIGINT) FROM city WHERE country_id IS NULL
UNION
SELECT 'city', 'not_null', 'latitude', CAST(city_id AS BIGINT) FROM city WHERE latitude IS NULL
UNION
SELECT 'city', 'not_null', 'longitude', CAST(city_id AS BIGINT) FROM city WHERE longitude IS NULL
UNION
SELECT 'city', 'not_null', 'created_at', CAST(city_id AS BIGINT) FROM city WHERE created_at IS NULL
UNION
SELECT 'city', 'primary_key', 'city_id', CAST(city_id AS BIGINT) FROM city WHERE city_id IN (SELECT city_id FROM city WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1)
UNION
SELECT 'sensor_type', 'not_null', 'sensor_type_id', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE sensor_type_id IS NULL
UNION
SELECT 'sensor_type', 'not_null', 'type_code', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE type_code IS NULL
UNION
SELECT 'sensor_type', 'not_null', 'type_description', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE type_description IS NULL
UNION
SELECT 'sensor_type', 'not_null', 'unit', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE unit IS NULL
UNION
SELECT 'sensor_type', 'primary_key', 'sensor_type_id', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE sensor_type_id IN (SELECT sensor_type_id FROM sensor_type WHERE sensor_type_id IS NOT NULL GROUP BY sensor_type_id HAVING count(*) > 1)
UNION
SELECT 'alert_type', 'not_null', 'alert_type_id', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE alert_type_id IS NULL
UNION
SELECT 'alert_type', 'not_null', 'type_name', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE type_name IS NULL
UNION
SELECT 'alert_type', 'not_null', 'severity', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE severity IS NULL
UNION
SELECT 'alert_type', 'primary_key', 'alert_type_id', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE alert_type_id IN (SELECT alert_type_id FROM alert_type WHERE alert_type_id IS NOT NULL GROUP BY alert_type_id HAVING count(*) > 1)
UNION
SELECT 'sensor', 'not_null', 'sensor_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_id IS NULL
UNION
SELECT 'sensor', 'not_null', 'sensor_code', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_code IS NULL
UNION
SELECT 'sensor', 'not_null', 'sensor_type_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_type_id IS NULL
UNION
SELECT 'sensor', 'not_null', 'city_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE city_id IS NULL
UNION
SELECT 'sensor', 'not_null', 'is_active', CAST(sensor_id AS BIGINT) FROM sensor WHERE is_active IS NULL
UNION
SELECT 'sensor', 'not_null', 'created_at', CAST(sensor_id AS BIGINT) FROM sensor WHERE created_at IS NULL
UNION
SELECT 'sensor', 'not_null', 'updated_at', CAST(sensor_id AS BIGINT) FROM sensor WHERE updated_at IS NULL
UNION
SELECT 'sensor', 'primary_key', 'sensor_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_id IN (SELECT sensor_id FROM sensor WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) > 1)
UNION
SELECT 'sensor_reading', 'not_null', 'reading_id', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE reading_id IS NULL
UNION
SELECT 'sensor_reading', 'not_null', 'sensor_id', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE sensor_id IS NULL
UNION
SELECT 'sensor_reading', 'not_null', 'reading_value', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE reading_value IS NULL
UNION
SELECT 'sensor_reading', 'not_null', 'reading_at', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE reading_at IS NULL
UNION
SELECT 'sensor_reading', 'not_null', 'is_anomaly', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE is_anomaly IS NULL
UNION
SELECT 'sensor_reading', 'not_null', 'reading_hour', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE reading_hour IS NULL
UNION
SELECT 'sensor_reading', 'primary_key', 'reading_id', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE reading_id IN (SELECT reading_id FROM sensor_reading WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) > 1)
UNION
SELECT 'alert', 'not_null', 'alert_id', CAST(alert_id AS BIGINT) FROM alert WHERE alert_id IS NULL
UNION
SELECT 'alert', 'not_null', 'sensor_id', CAST(alert_id AS BIGINT) FROM alert WHERE sensor_id IS NULL
UNION
SELECT 'alert', 'not_null', 'alert_type_id', CAST(alert_id AS BIGINT) FROM alert WHERE alert_type_id IS NULL
UNION
SELECT 'alert', 'not_null', 'trigger_value', CAST(alert_id AS BIGINT) FROM alert WHERE trigger_value IS NULL
UNION
SELECT 'alert', 'not_null', 'threshold_value', CAST(alert_id AS BIGINT) FROM alert WHERE threshold_value IS NULL
UNION
SELECT 'alert', 'not_null', 'alert_raised_at', CAST(alert_id AS BIGINT) FROM alert WHERE alert_raised_at IS NULL
UNION
SELECT 'alert', 'not_null', 'is_resolved', CAST(alert_id AS BIGINT) FROM alert WHERE is_resolved IS NULL
UNION
SELECT 'alert', 'primary_key', 'alert_id', CAST(alert_id AS BIGINT) FROM alert WHERE alert_id IN (SELECT alert_id FROM alert WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1)
UNION
SELECT 'country', 'unique', 'country_code', CAST(country_id AS BIGINT) FROM country WHERE country_code IS NOT NULL AND (upper(rtrim(country_code))) IN (SELECT (upper(rtrim(country_code))) FROM country WHERE country_code IS NOT NULL GROUP BY upper(rtrim(country_code)) HAVING count(*) > 1)
UNION
SELECT 'sensor_type', 'unique', 'type_code', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE type_code IS NOT NULL AND (upper(rtrim(type_code))) IN (SELECT (upper(rtrim(type_code))) FROM sensor_type WHERE type_code IS NOT NULL GROUP BY upper(rtrim(type_code)) HAVING count(*) > 1)
UNION
SELECT 'sensor', 'unique', 'sensor_code', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_code IS NOT NULL AND (upper(rtrim(sensor_code))) IN (SELECT (upper(rtrim(sensor_code))) FROM sensor WHERE sensor_code IS NOT NULL GROUP BY upper(rtrim(sensor_code)) HAVING count(*) > 1)
UNION
SELECT 'city', 'unique', 'city_name', CAST(city_id AS BIGINT) FROM city WHERE city_name IS NOT NULL AND country_id IS NOT NULL AND (upper(rtrim(city_name)), country_id) IN (SELECT (upper(rtrim(city_name)), country_id) FROM city WHERE city_name IS NOT NULL AND country_id IS NOT NULL GROUP BY upper(rtrim(city_name)), country_id HAVING count(*) > 1)
UNION
SELECT 'city', 'foreign_key', 'country_id', CAST(city_id AS BIGINT) FROM city WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM country WHERE country_id IS NOT NULL)
UNION
SELECT 'sensor', 'foreign_key', 'sensor_type_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE sensor_type_id IS NOT NULL AND sensor_type_id NOT IN (SELECT sensor_type_id FROM sensor_type WHERE sensor_type_id IS NOT NULL)
UNION
SELECT 'sensor', 'foreign_key', 'city_id', CAST(sensor_id AS BIGINT) FROM sensor WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION
SELECT 'sensor_reading', 'foreign_key', 'sensor_id', CAST(reading_id AS BIGINT) FROM sensor_reading WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor WHERE sensor_id IS NOT NULL)
UNION
SELECT 'alert', 'foreign_key', 'sensor_id', CAST(alert_id AS BIGINT) FROM alert WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensor WHERE sensor_id IS NOT NULL)
UNION
SELECT 'alert', 'foreign_key', 'alert_type_id', CAST(alert_id AS BIGINT) FROM alert WHERE alert_type_id IS NOT NULL AND alert_type_id NOT IN (SELECT alert_type_id FROM alert_type WHERE alert_type_id IS NOT NULL)
UNION
SELECT 'country', 'length', 'country_code', CAST(country_id AS BIGINT) FROM country WHERE length(country_code) > 2
UNION
SELECT 'country', 'length', 'country_name', CAST(country_id AS BIGINT) FROM country WHERE length(country_name) > 100
UNION
SELECT 'city', 'length', 'city_name', CAST(city_id AS BIGINT) FROM city WHERE length(city_name) > 150
UNION
SELECT 'sensor_type', 'length', 'type_code', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE length(type_code) > 50
UNION
SELECT 'sensor_type', 'length', 'type_description', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE length(type_description) > 255
UNION
SELECT 'sensor_type', 'length', 'unit', CAST(sensor_type_id AS BIGINT) FROM sensor_type WHERE length(unit) > 30
UNION
SELECT 'alert_type', 'length', 'type_name', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE length(type_name) > 100
UNION
SELECT 'alert_type', 'length', 'description', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE length(description) > 500
UNION
SELECT 'sensor', 'length', 'sensor_code', CAST(sensor_id AS BIGINT) FROM sensor WHERE length(sensor_code) > 50
UNION
SELECT 'sensor', 'length', 'location_desc', CAST(sensor_id AS BIGINT) FROM sensor WHERE length(location_desc) > 255
UNION
SELECT 'alert', 'length', 'notes', CAST(alert_id AS BIGINT) FROM alert WHERE length(notes) > 1000
UNION
SELECT 'alert_type', 'range', 'severity', CAST(alert_type_id AS BIGINT) FROM alert_type WHERE severity NOT BETWEEN 1 AND 5
) AS v(col0, col1, col2, col3)
