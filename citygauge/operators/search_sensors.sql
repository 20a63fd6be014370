-- Registry documents matching any term of 'ring road traffic' in description or city name, scored per field
-- and term as 0.5 + 0.5 * occurrences / tokens; tokens are lower-cased runs of letters or digits.
WITH docs AS (
    SELECT row_number() OVER () AS doc, sensor_code, description,
           regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{Nd}]+') AS d_tokens,
           regexp_extract_all(lower(coalesce(city.name, '')), '[\p{L}\p{Nd}]+') AS c_tokens
    FROM sensor_registry
), terms AS (
    SELECT DISTINCT unnest(regexp_extract_all(lower('ring road traffic'), '[\p{L}\p{Nd}]+')) AS term
), scored AS (
    SELECT d.doc, d.sensor_code, d.description,
           sum(CASE WHEN len(list_filter(d.d_tokens, lambda x: x = t.term)) > 0
                    THEN 0.5 + 0.5 * len(list_filter(d.d_tokens, lambda x: x = t.term)) / len(d.d_tokens) ELSE 0 END
               + CASE WHEN len(list_filter(d.c_tokens, lambda x: x = t.term)) > 0
                    THEN 0.5 + 0.5 * len(list_filter(d.c_tokens, lambda x: x = t.term)) / len(d.c_tokens) ELSE 0 END)
               AS score
    FROM docs d CROSS JOIN terms t
    GROUP BY 1, 2, 3
)
SELECT sensor_code, description, score FROM scored WHERE score > 0
ORDER BY score DESC, sensor_code
