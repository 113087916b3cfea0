-- Attempts, failures, items and body bytes landed per UTC hour.
WITH d AS (
    SELECT DISTINCT * FROM search_pages
),
o AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
    FROM d
),
j AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract(body, '$.items') END AS items_json,
           CASE WHEN is_obj THEN json_exists(body, '$.items') ELSE false END AS has_items,
           CASE WHEN is_obj AND json_type(body, '$.total_count') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(body, '$.total_count') AS BIGINT) END AS total_count
    FROM o
),
k AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'lost'
                WHEN status = 422 THEN 'capped'
                WHEN status >= 400 THEN 'http_error'
                WHEN NOT has_items THEN 'invalid'
                WHEN json_type(items_json) = 'NULL'
                     OR (json_type(items_json) = 'ARRAY' AND json_array_length(items_json) = 0) THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM j
)
SELECT date_trunc('hour', landed_at) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE outcome IN ('lost', 'http_error')) AS failed,
       CAST(coalesce(sum(CASE WHEN outcome = 'ok' THEN json_array_length(items_json) ELSE 0 END), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(octet_length(encode(body))), 0) AS BIGINT) AS body_bytes
FROM k
GROUP BY 1
